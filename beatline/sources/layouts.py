"""Column layouts of the incident export and of the lookup tables."""

from pyspark.sql import types as T

# The 28 fields of an incident export, in file order, with their stored types.
EXPORT_LAYOUT = (
    ("dr_no", T.StringType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.StringType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.StringType()),
    ("part_1_2", T.StringType()),
    ("crm_cd", T.StringType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.StringType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.StringType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.StringType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.StringType()),
    ("crm_cd_2", T.StringType()),
    ("crm_cd_3", T.StringType()),
    ("crm_cd_4", T.StringType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
)

EXPORT_COLUMNS = tuple(name for name, _ in EXPORT_LAYOUT)
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_LAYOUT])

# The same 28 fields as raw text, as they appear in an export line.
EXPORT_TEXT_DDL = ", ".join(f"{n} string" for n in EXPORT_COLUMNS)

# Field positions (0-based) inside an export line.
FIELD_POSITION = {name: i for i, name in enumerate(EXPORT_COLUMNS)}

# Columns of the typed incident table produced by ingest.
TYPED_COLUMNS = (
    "incident_id", "reported_on", "occurred_on", "time_hhmm", "area_id", "victim_age",
    "descent_code", "premise", "weapon_code", "lat", "lon",
)

GEOCODE_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("zip_raw", T.StringType()),
])

INCOME_SCHEMA = T.StructType([
    T.StructField("zip", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("income_raw", T.StringType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("fid", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("area", T.IntegerType()),
])

ARREST_SCHEMA = T.StructType([
    T.StructField("arrest_id", T.LongType()),
    T.StructField("dr_no", T.StringType()),
    T.StructField("arrest_date", T.StringType()),
    T.StructField("arrest_type", T.StringType()),
    T.StructField("suspect_age", T.IntegerType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
