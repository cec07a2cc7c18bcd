"""Tables that complete the incident records: ZIP codes, stations and coordinates attached to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import haversine_km, is_located, part_of_day, zip5
from beatline.functions.parsing import WHITE_SPACE
from beatline.operators.nearest_points import nearest_value
from beatline.plans._duckdb import ALL_INCIDENTS, LOCATED, date_sql, haversine_sql, int_sql, part_sql
from beatline.plans._inputs import all_incidents, occurred_on, reported_on, table, time_hhmm
from beatline.sources.layouts import EXPORT_COLUMNS
from beatline.workspace import fresh_dir


def enriched_incidents(incidents: DataFrame, geocodes: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per distinct incident record with dates, part of day, ZIP codes, division and distance to its station.

    Each lookup is reduced to one row per key before it is joined, so it can't
    multiply records.
    """
    zips = geocodes.where(F.col("zip_raw").isNotNull()).groupBy("lat", "lon").agg(
        F.array_sort(F.collect_set(zip5("zip_raw"))).alias("zips"))
    handling = stations.groupBy("area").agg(F.min(F.struct("x", "y", "division")).alias("station"))
    distance = F.when(is_located(), haversine_km("lat", "lon", "station.y", "station.x"))
    return (incidents.distinct().join(zips, ["lat", "lon"], "left").join(handling, "area", "left")
            .select(*incidents.columns, reported_on().alias("reported_on"), occurred_on().alias("occurred_on"),
                    part_of_day(time_hhmm()).alias("part_of_day"),
                    F.coalesce("zips", F.array().cast("array<string>")).alias("zips"),
                    F.col("station.division").alias("division"), distance.alias("distance_km")))


def fill_missing_zips(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """ZIP code and distance of the nearest lookup point for each incident place that the lookup lacks."""
    points = geocodes.where(F.col("zip_raw").isNotNull()).select("lat", "lon", zip5("zip_raw").alias("zip")).distinct()
    places = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("incident_count"))
    missing = places.join(points.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti")
    return nearest_value(missing, points, "zip").select("lat", "lon", "incident_count", "zip", "distance_km")


def address_key(location: Column | str) -> Column:
    """An address without regard to case and white space; null if there is nothing else."""
    text = F.col(location) if isinstance(location, str) else location
    return F.nullif(F.lower(F.btrim(F.regexp_replace(text, r"\s+", " "), F.lit(WHITE_SPACE))), F.lit(""))


def recover_missing_coordinates(incidents: DataFrame) -> DataFrame:
    """All incidents; those without coordinates get the most frequent ones of their address.

    Addresses are counted by their coordinates before they meet the incidents, so a busy address is one row there.
    Only incidents without coordinates are joined; the others stay where they were read.
    """
    columns = [c for c in incidents.columns if c not in ("lat", "lon")]
    own = F.coalesce(is_located(), F.lit(False))
    located, missing = incidents.where(own), incidents.where(~own).withColumn("__address", address_key("location"))
    counts = (located.groupBy(address_key("location").alias("__address"), "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("__address").isNotNull()))
    usual = counts.groupBy("__address").agg(F.min(F.struct((-F.col("n")).alias("n"), "lat", "lon")).alias("__usual"))
    recovered = missing.join(usual, "__address", "left").select(
        *columns, "__usual.lat", "__usual.lon", F.when(F.col("__usual").isNotNull(), "address").alias("coordinates_from"))
    return located.select(*columns, "lat", "lon", F.lit("record").alias("coordinates_from")).unionByName(recovered)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- job entry points -----------------------------------------------------

def enriched_incidents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the enriched table under the shared checkpoint folder and reads it back."""
    rows = enriched_incidents(all_incidents(spark, base_dir), table(spark, base_dir, "geocodes"), table(spark, base_dir, "stations"))
    return _written(rows, fresh_dir(spark, "enriched_incidents"))


def fill_missing_zips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_missing_zips(all_incidents(spark, base_dir), table(spark, base_dir, "geocodes"))


def recover_missing_coordinates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the completed table under the shared checkpoint folder and reads it back."""
    return _written(recover_missing_coordinates(all_incidents(spark, base_dir)), fresh_dir(spark, "completed_incidents"))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

ENRICHED_INCIDENTS_SQL = f"""
WITH z AS (SELECT lat, lon, list(DISTINCT substr(zip_raw, 1, 5) ORDER BY substr(zip_raw, 1, 5)) AS zips
           FROM geocodes WHERE zip_raw IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT area, division, x, y FROM stations QUALIFY row_number() OVER (PARTITION BY area ORDER BY x) = 1)
SELECT {', '.join(f'i.{c}' for c in EXPORT_COLUMNS)}, {date_sql('date_rptd')} AS reported_on, {date_sql('date_occ')} AS occurred_on,
       {part_sql(int_sql('time_occ'))} AS part_of_day, coalesce(zips, []) AS zips, division,
       CASE WHEN i.lat <> 0 AND i.lon <> 0 THEN {haversine_sql('i.lat', 'i.lon', 's.y', 's.x')} END AS distance_km
FROM (SELECT DISTINCT * FROM {ALL_INCIDENTS}) i LEFT JOIN z ON i.lat = z.lat AND i.lon = z.lon LEFT JOIN s ON i.area = s.area
"""

FILL_MISSING_ZIPS_SQL = f"""
WITH g AS (SELECT DISTINCT lat, lon, substr(zip_raw, 1, 5) AS zip FROM geocodes WHERE zip_raw IS NOT NULL),
     p AS (SELECT lat, lon, count(*) AS incident_count FROM {ALL_INCIDENTS} i WHERE {LOCATED}
           AND NOT EXISTS (SELECT 1 FROM g WHERE g.lat = i.lat AND g.lon = i.lon) GROUP BY 1, 2),
     d AS (SELECT p.*, g.zip, {haversine_sql('p.lat', 'p.lon', 'g.lat', 'g.lon')} AS km FROM p, g),
     m AS (SELECT *, min(km) OVER (PARTITION BY lat, lon) AS distance_km FROM d)
SELECT lat, lon, incident_count, min(zip) AS zip, distance_km FROM m WHERE km < distance_km + 0.000001 GROUP BY ALL
"""

RECOVER_MISSING_COORDINATES_SQL = f"""
WITH i AS (SELECT *, nullif(lower(trim(regexp_replace(location, '\\s+', ' ', 'g'))), '') AS address,
                  coalesce({LOCATED}, false) AS located FROM {ALL_INCIDENTS}),
     c AS (SELECT address, lat, lon, count(*) AS n FROM i WHERE located AND address IS NOT NULL GROUP BY 1, 2, 3
           QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, lat, lon) = 1)
SELECT {', '.join(f'i.{c}' for c in EXPORT_COLUMNS if c not in ('lat', 'lon'))},
       CASE WHEN located THEN i.lat ELSE c.lat END AS lat, CASE WHEN located THEN i.lon ELSE c.lon END AS lon,
       CASE WHEN located THEN 'record' WHEN c.address IS NOT NULL THEN 'address' END AS coordinates_from
FROM i LEFT JOIN c USING (address)
"""
