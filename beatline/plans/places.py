"""Place reports: reverse geocoding, ZIP counts, hot places and density grids.

Coordinates are matched exactly (no rounding): a point 0.0001 degrees off is
a different place. Where a report only needs counts, incidents are first
aggregated per place, so a place with very many incidents is one row before
it meets the geocode lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import is_located, zip5
from beatline.plans._duckdb import ALL_INCIDENTS, LOCATED, date_sql
from beatline.plans._inputs import all_incidents, occurred_on, table


def reverse_geocode(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Inner join on exact (lat, lon); each matching lookup row yields a row, with its 5-digit ZIP."""
    lookup = geocodes.select("lat", "lon", zip5("zip_raw").alias("zip"))
    return incidents.join(lookup, ["lat", "lon"], "inner")


def reverse_geocode_incidents(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    rows = reverse_geocode(incidents.select("dr_no", "lat", "lon"), geocodes)
    return rows.select(F.col("dr_no").alias("incident_id"), "lat", "lon", "zip")


def clean_geocode_lookup(geocodes: DataFrame) -> DataFrame:
    """Distinct (lat, lon, 5-digit ZIP) with the number of lookup rows behind each."""
    return (geocodes.where(F.col("zip_raw").isNotNull())
                    .groupBy("lat", "lon", zip5("zip_raw").alias("zip"))
                    .agg(F.count(F.lit(1)).alias("rows")))


def geocode_zip_conflicts(geocodes: DataFrame) -> DataFrame:
    """Coordinates mapped to two or more distinct 5-digit ZIPs."""
    per_zip = clean_geocode_lookup(geocodes)
    out = (per_zip.groupBy("lat", "lon")
                  .agg(F.count(F.lit(1)).alias("zip_count"),
                       F.array_sort(F.collect_list("zip")).alias("zips"),
                       F.sum("rows").cast("long").alias("row_count")))
    return out.where(F.col("zip_count") >= 2)


def geocode_match_rate(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per occurrence year: located rows and rows whose exact coordinates are in the lookup."""
    places = geocodes.select("lat", "lon").distinct().withColumn("__hit", F.lit(True))
    rows = (incidents.where(is_located("lat", "lon"))
            .groupBy(F.year(occurred_on()).alias("year"), "lat", "lon")
            .agg(F.count(F.lit(1)).alias("n")))
    joined = rows.join(places, ["lat", "lon"], "left")
    out = joined.groupBy("year").agg(
        F.sum("n").cast("long").alias("located"),
        F.sum(F.when(F.col("__hit"), F.col("n")).otherwise(0)).cast("long").alias("matched"))
    return out.withColumn("match_share", F.col("matched") / F.col("located"))


def incidents_per_zip(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Incident rows and distinct places per 5-digit ZIP, through the exact lookup."""
    places = incidents.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    lookup = geocodes.where(F.col("zip_raw").isNotNull()).select("lat", "lon", zip5("zip_raw").alias("zip"))
    joined = places.join(lookup, ["lat", "lon"])
    return joined.groupBy("zip").agg(F.sum("n").cast("long").alias("incident_count"),
                                     F.count_distinct("lat", "lon").alias("place_count"))


def hot_locations(incidents: DataFrame, min_rows: int = 100) -> DataFrame:
    """Exact coordinates with at least ``min_rows`` rows, with their span of occurrence days."""
    rows = incidents.where(is_located("lat", "lon")).withColumn("__d", occurred_on())
    out = (rows.groupBy("lat", "lon")
               .agg(F.count(F.lit(1)).alias("incident_count"),
                    F.count_distinct("dr_no").alias("report_numbers"),
                    F.min("__d").alias("first_occurred"),
                    F.max("__d").alias("last_occurred")))
    return out.where(F.col("incident_count") >= min_rows)


def incident_density_grid(incidents: DataFrame, cell_degrees_inverse: int = 100) -> DataFrame:
    """Located rows per occurrence year on a grid of 1/``cell_degrees_inverse``-degree cells."""
    rows = incidents.where(is_located("lat", "lon"))
    return (rows.groupBy(F.year(occurred_on()).alias("year"),
                         F.floor(F.col("lat") * cell_degrees_inverse).cast("int").alias("cell_y"),
                         F.floor(F.col("lon") * cell_degrees_inverse).cast("int").alias("cell_x"))
                .agg(F.count(F.lit(1)).alias("incident_count")))


def approx_distinct_places_by_area(incidents: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct exact places per area."""
    rows = incidents.where(is_located("lat", "lon"))
    out = rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.approx_count_distinct(F.struct("lat", "lon"), relative_sd).alias("__est"))
    return out.select("area", "incident_count",
                      F.greatest(F.col("__est"), F.lit(1)).cast("long").alias("place_estimate"))


def near_repeat_share_by_year(incidents: DataFrame, days: int = 7) -> DataFrame:
    """Share of events followed, within ``days`` days at the same place, by another report.

    An event is a distinct (dr_no, place, occurrence day). It is a near repeat
    when some event with a different dr_no sits at exactly the same place on
    the same day or up to ``days`` days before.

    No pairs are formed: events are windowed per (place, time bucket of
    ``days + 1`` days), and every event is also copied into the next bucket so
    that each window sees the whole trailing range. Inside a window, "another
    report number in the trailing range" is simply min(dr_no) != max(dr_no)
    over a range frame. A busy place is thereby split across many buckets.
    """
    width = days + 1
    events = (incidents.where(is_located("lat", "lon"))
              .select("dr_no", "lat", "lon", F.unix_date(occurred_on()).alias("day"))
              .where(F.col("day").isNotNull())
              .distinct()
              .withColumn("bucket", F.floor(F.col("day") / width)))
    own = events.withColumn("own", F.lit(True))
    carried = events.withColumn("bucket", F.col("bucket") + 1).withColumn("own", F.lit(False))
    w = (Window.partitionBy("lat", "lon", "bucket").orderBy("day").rangeBetween(-days, 0))
    flagged = (own.unionByName(carried)
               .withColumn("near", F.min("dr_no").over(w) != F.max("dr_no").over(w))
               .where(F.col("own")))
    out = flagged.groupBy(F.year(F.date_from_unix_date("day")).alias("year")).agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if("near").alias("near_repeat_count"))
    return out.withColumn("near_repeat_share", F.col("near_repeat_count") / F.col("event_count"))


# ---- job entry points -----------------------------------------------------

def reverse_geocode_incidents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reverse_geocode_incidents(all_incidents(spark, base_dir), table(spark, base_dir, "geocodes"))


def clean_geocode_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_geocode_lookup(table(spark, base_dir, "geocodes"))


def geocode_zip_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode_zip_conflicts(table(spark, base_dir, "geocodes"))


def geocode_match_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode_match_rate(all_incidents(spark, base_dir), table(spark, base_dir, "geocodes"))


def incidents_per_zip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return incidents_per_zip(all_incidents(spark, base_dir), table(spark, base_dir, "geocodes"))


def hot_locations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_locations(all_incidents(spark, base_dir))


def incident_density_grid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_density_grid(all_incidents(spark, base_dir))


def approx_distinct_places_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_places_by_area(all_incidents(spark, base_dir))


def near_repeat_share_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_repeat_share_by_year(all_incidents(spark, base_dir))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

REVERSE_GEOCODE_INCIDENTS_SQL = f"""
SELECT i.dr_no AS incident_id, i.lat, i.lon, substr(g.zip_raw, 1, 5) AS zip
FROM {ALL_INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
"""

INCIDENTS_PER_ZIP_SQL = f"""
SELECT substr(g.zip_raw, 1, 5) AS zip, count(*) AS incident_count, count(DISTINCT (i.lat, i.lon)) AS place_count
FROM {ALL_INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
WHERE g.zip_raw IS NOT NULL GROUP BY 1
"""

HOT_LOCATIONS_SQL = f"""
SELECT lat, lon, count(*) AS incident_count, count(DISTINCT dr_no) AS report_numbers,
       min({date_sql('date_occ')}) AS first_occurred, max({date_sql('date_occ')}) AS last_occurred
FROM {ALL_INCIDENTS} WHERE {LOCATED} GROUP BY 1, 2 HAVING count(*) >= 100
"""

GEOCODE_MATCH_RATE_SQL = f"""
SELECT year, count(*) AS located, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_share
FROM (SELECT CAST(year({date_sql('date_occ')}) AS INTEGER) AS year,
             EXISTS (SELECT 1 FROM geocodes g WHERE g.lat = i.lat AND g.lon = i.lon) AS hit
      FROM {ALL_INCIDENTS} i WHERE {LOCATED})
GROUP BY 1
"""

CLEAN_GEOCODE_LOOKUP_SQL = """
SELECT lat, lon, substr(zip_raw, 1, 5) AS zip, count(*) AS rows FROM geocodes WHERE zip_raw IS NOT NULL GROUP BY 1, 2, 3
"""

NEAR_REPEAT_SHARE_BY_YEAR_SQL = f"""
WITH e AS (SELECT DISTINCT dr_no, lat, lon, {date_sql('date_occ')} AS day FROM {ALL_INCIDENTS}
           WHERE {LOCATED} AND {date_sql('date_occ')} IS NOT NULL),
     f AS (SELECT e.*, EXISTS (SELECT 1 FROM e AS o WHERE o.lat = e.lat AND o.lon = e.lon AND o.dr_no <> e.dr_no
                               AND o.day BETWEEN e.day - 7 AND e.day) AS near FROM e)
SELECT CAST(year(day) AS INTEGER) AS year, count(*) AS event_count, count(*) FILTER (WHERE near) AS near_repeat_count,
       count(*) FILTER (WHERE near) / count(*) AS near_repeat_share
FROM f GROUP BY 1
"""

INCIDENT_DENSITY_GRID_SQL = f"""
SELECT CAST(year({date_sql('date_occ')}) AS INTEGER) AS year, CAST(floor(lat * 100) AS INTEGER) AS cell_y,
       CAST(floor(lon * 100) AS INTEGER) AS cell_x, count(*) AS incident_count
FROM {ALL_INCIDENTS} WHERE {LOCATED} GROUP BY 1, 2, 3
"""

GEOCODE_ZIP_CONFLICTS_SQL = """
SELECT lat, lon, count(DISTINCT substr(zip_raw, 1, 5)) AS zip_count,
       list(DISTINCT substr(zip_raw, 1, 5) ORDER BY substr(zip_raw, 1, 5)) AS zips, count(*) AS row_count
FROM geocodes WHERE zip_raw IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT substr(zip_raw, 1, 5)) >= 2
"""
