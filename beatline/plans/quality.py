"""Data-quality jobs: profiling, repeats, revised records, validity rules, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions import parse_date, parse_int
from beatline.plans._duckdb import ALL_INCIDENTS, date_sql, int_sql
from beatline.plans._inputs import all_incidents, newer_incidents, older_incidents, table
from beatline.sources.layouts import EXPORT_COLUMNS
from beatline.sources.lines import count_fields, header_row, header_texts
from beatline.sources.readers import NEWER_EXPORT, OLDER_EXPORT
from beatline.workspace import fresh_dir

EXPORT_WIDTH = len(EXPORT_COLUMNS)
VALID_AREAS = (1, 21)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values for every column of every table.

    All columns are unpivoted into (column, text value, numeric value) rows and
    de-duplicated per column in one aggregation (map-side combined), instead of
    one distinct count per column.
    """
    parts = []
    for name, df in tables.items():
        cells = []
        for f in df.schema.fields:
            numeric = isinstance(f.dataType, T.NumericType)
            cells.append(F.struct(
                F.lit(f.name).alias("column_name"),
                (F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")).alias("s"),
                (F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")).alias("d"),
            ))
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("c"))
                       .select("table_name", "c.*"))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    values = cells.groupBy("table_name", "column_name", "s", "d").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("s").isNull() & F.col("d").isNull()
    out = values.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(F.length(F.trim(F.col("s"))) == 0, F.col("n")).otherwise(0)).cast("long").alias("empty_count"),
        F.count_if(~is_null).alias("distinct_count"))
    return out


def area_name_variants(incidents: DataFrame) -> DataFrame:
    out = incidents.groupBy("area", "area_name").agg(F.count(F.lit(1)).alias("row_count"))
    return out.select("area", "area_name", F.lower(F.trim(F.col("area_name"))).alias("name_key"), "row_count")


def drop_repeated_rows(incidents: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns equal, NULLs equal)."""
    return incidents.distinct()


def report_number_conflicts(incidents: DataFrame) -> DataFrame:
    """Report numbers on more than one row: rows, distinct versions and statuses.

    Rows are first collapsed to distinct versions with their multiplicity
    (map-side combined), then grouped per report number.
    """
    versions = incidents.groupBy(*incidents.columns).agg(F.count(F.lit(1)).alias("__n"))
    out = versions.groupBy("dr_no").agg(
        F.sum("__n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
    return out.where(F.col("row_count") > 1)


RULES = ("bad_area", "bad_date_occ", "bad_date_rptd", "bad_time", "not_located", "reported_before_occurred")


def with_rule_failures(incidents: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the failed validity rules, sorted ascending."""
    occ, rep = parse_date("date_occ"), parse_date("date_rptd")
    t = parse_int("time_occ")
    lat, lon = F.col("lat"), F.col("lon")
    checks = {
        "bad_area": F.col("area").isNull() | (F.col("area") < VALID_AREAS[0]) | (F.col("area") > VALID_AREAS[1]),
        "bad_date_occ": occ.isNull(),
        "bad_date_rptd": rep.isNull(),
        "bad_time": t.isNull() | (t < 0) | (t > 2359) | (t % 100 >= 60),
        "not_located": lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0),
        "reported_before_occurred": F.coalesce(rep < occ, F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return incidents.withColumn("reasons", reasons)


def quarantine_invalid_incidents(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows failing at least one validity rule, with their source table and reasons."""
    parts = [with_rule_failures(df).select(F.col("dr_no").alias("incident_id"),
                                           F.lit(name).alias("source"), "reasons")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.size("reasons") > 0)


def split_valid(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with reasons) of one table."""
    checked = with_rule_failures(incidents)
    return (checked.where(F.size("reasons") == 0).drop("reasons"),
            checked.where(F.size("reasons") > 0))


def write_quarantine(tables: dict[str, DataFrame], clean_path: str, quarantine_path: str) -> None:
    """Write passing rows to a new clean table and failing rows with reasons to a new quarantine table."""
    clean_parts, bad_parts = [], []
    for name, df in tables.items():
        clean, bad = split_valid(df)
        clean_parts.append(clean.withColumn("source", F.lit(name)))
        bad_parts.append(bad.withColumn("source", F.lit(name)))
    for parts, path in ((clean_parts, clean_path), (bad_parts, quarantine_path)):
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.mode("errorifexists").parquet(path)


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str = "dr_no") -> DataFrame:
    """Every update row, plus every target row whose key never occurs in the updates.

    Idempotent: applying the same updates to the result gives the result.
    """
    keys = updates.select(key).distinct()
    kept = target.join(keys, on=key, how="left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def write_upsert(target: DataFrame, updates: DataFrame, path: str, key: str = "dr_no") -> None:
    """Write the merge of ``updates`` into ``target`` as a new table at ``path``."""
    upsert_by_key(target, updates, key).write.mode("errorifexists").parquet(path)


def export_file_checks(lines: DataFrame, width: int = EXPORT_WIDTH) -> DataFrame:
    """Per export file: header, data, short and long lines, and the last line number."""
    # Counted per file and header text first, so a large file is few rows in the shuffle.
    nth = F.coalesce(F.array_position("__headers", F.col("value")), F.lit(0))
    n = count_fields("value")
    parts = (lines.crossJoin(header_row(header_texts(lines)))
             .select("file_name", "line_no", nth.alias("__nth"), n.alias("__fields"))
             .groupBy("file_name", "__nth").agg(
                 F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("max_line_no"),
                 F.count_if(F.col("__fields") < width).alias("short"), F.count_if(F.col("__fields") > width).alias("long"),
                 F.coalesce(F.bool_or(F.col("line_no") == 1) & (F.col("__nth") > 0), F.lit(False)).alias("header")))
    headers, data = F.col("header"), ~F.col("header")
    total = lambda rows, value: F.sum(F.when(rows, F.col(value)).otherwise(0))
    return parts.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"), total(headers, "lines").alias("header_lines"),
        total(data, "lines").alias("data_lines"), total(data, "short").alias("short_lines"),
        total(data, "long").alias("long_lines"), F.max("max_line_no").alias("max_line_no"))


# ---- job entry points -----------------------------------------------------

def _exports(spark, base_dir):
    return {OLDER_EXPORT: older_incidents(spark, base_dir), NEWER_EXPORT: newer_incidents(spark, base_dir)}


def column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile(_exports(spark, base_dir))


def area_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_name_variants(all_incidents(spark, base_dir))


def drop_repeated_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_repeated_rows(all_incidents(spark, base_dir))


def report_number_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_number_conflicts(all_incidents(spark, base_dir))


def quarantine_invalid_incidents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the clean and quarantine tables under the shared checkpoint folder; returns the quarantine."""
    out = fresh_dir(spark, "quarantine")
    write_quarantine(_exports(spark, base_dir), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(
        F.col("dr_no").alias("incident_id"), "source", "reasons")


def upsert_recent_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the merged incident table under the shared checkpoint folder and returns it read back."""
    path = fresh_dir(spark, "merged_incidents")
    write_upsert(older_incidents(spark, base_dir), newer_incidents(spark, base_dir), path)
    return spark.read.parquet(path)


def export_file_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_file_checks(table(spark, base_dir, "incident_lines"))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

INCIDENT_ROW_COUNT_SQL = "SELECT (SELECT count(*) FROM incidents_2010s) + (SELECT count(*) FROM incidents_2020s) AS row_count"

DROP_REPEATED_ROWS_SQL = f"SELECT DISTINCT * FROM {ALL_INCIDENTS}"

UPSERT_RECENT_EXPORT_SQL = """
SELECT * FROM incidents_2020s
UNION ALL
SELECT * FROM incidents_2010s o WHERE NOT EXISTS (SELECT 1 FROM incidents_2020s n WHERE n.dr_no = o.dr_no)
"""

AREA_NAME_VARIANTS_SQL = f"""
SELECT area, area_name, lower(trim(area_name)) AS name_key, count(*) AS row_count FROM {ALL_INCIDENTS} GROUP BY 1, 2
"""

REPORT_NUMBER_CONFLICTS_SQL = f"""
SELECT dr_no, count(*) AS row_count, count(DISTINCT to_json(i)) AS version_count,
       coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL), []) AS statuses
FROM {ALL_INCIDENTS} i GROUP BY dr_no HAVING count(*) > 1
"""

QUARANTINE_INVALID_INCIDENTS_SQL = " UNION ALL ".join(f"""
SELECT dr_no AS incident_id, '{t}' AS source, reasons FROM (
  SELECT dr_no, list_filter([
      CASE WHEN area IS NULL OR area < 1 OR area > 21 THEN 'bad_area' END,
      CASE WHEN o IS NULL THEN 'bad_date_occ' END,
      CASE WHEN r IS NULL THEN 'bad_date_rptd' END,
      CASE WHEN tm IS NULL OR tm < 0 OR tm > 2359 OR tm % 100 >= 60 THEN 'bad_time' END,
      CASE WHEN lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0 THEN 'not_located' END,
      CASE WHEN r < o THEN 'reported_before_occurred' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *, {date_sql('date_occ')} AS o, {date_sql('date_rptd')} AS r, {int_sql('time_occ')} AS tm FROM {t}))
WHERE len(reasons) > 0""" for t in ("incidents_2010s", "incidents_2020s"))

EXPORT_FILE_CHECKS_SQL = """
WITH h AS (SELECT file_name, list(DISTINCT value) AS headers FROM incident_lines WHERE line_no = 1 GROUP BY 1),
     l AS (SELECT l.*, coalesce(list_contains(h.headers, l.value), false) AS is_header,
                  len(string_split(regexp_replace(l.value, '"(?:[^"]|"")*"', '', 'g'), ',')) AS n
           FROM incident_lines l LEFT JOIN h USING (file_name))
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header) AS data_lines,
       count(*) FILTER (WHERE NOT is_header AND n < 28) AS short_lines,
       count(*) FILTER (WHERE NOT is_header AND n > 28) AS long_lines, max(line_no) AS max_line_no
FROM l GROUP BY 1
"""


def _column_profile_sql() -> str:
    parts = []
    for t in ("incidents_2010s", "incidents_2020s"):
        for c in EXPORT_COLUMNS:
            numeric = c in ("area", "lat", "lon")
            empty = "0" if numeric else f"count(*) FILTER (WHERE length(trim({c}, ' ')) = 0)"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({c}) AS null_count, CAST({empty} AS BIGINT) AS empty_count, "
                         f"count(DISTINCT {c}) AS distinct_count FROM {t}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
