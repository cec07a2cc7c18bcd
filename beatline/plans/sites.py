"""Sites for a further station, rated by how much nearer it would be to firearm incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import haversine_km, is_firearm, is_located
from beatline.functions.geo import EARTH_RADIUS_KM
from beatline.operators.nearest_points import TIE_KM, nearest_value
from beatline.plans._duckdb import ALL_INCIDENTS, LOCATED, haversine_sql
from beatline.plans._inputs import all_incidents, table

#: Map cells a degree.
CELLS = 100


def new_station_sites(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per map cell with firearm incidents, the incidents to which a station there would be nearer, and the km saved.

    Incidents are counted per place, and each place's nearest station is found
    once. A site can only help places that lie nearer to it than that station.
    So a place is handed on to the rows of cells within that distance, and from
    there to the sites among them.
    """
    places = incidents.where(is_firearm("weapon_used_cd") & is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    cell = lambda c: F.floor(F.col(c) * CELLS).cast("int")
    sites = places.select(cell("lat").alias("cell_y"), cell("lon").alias("cell_x")).distinct()
    points = stations.select(F.col("y").alias("lat"), F.col("x").alias("lon"), "division").where("lat is not null and lon is not null")
    known = nearest_value(places, points, "division").drop("division")

    degrees = F.degrees(F.col("distance_km") / EARTH_RADIUS_KM)
    rows = F.sequence(F.floor((F.col("lat") - degrees) * CELLS).cast("int") - 1, F.floor((F.col("lat") + degrees) * CELLS).cast("int") + 1)
    y, x = (F.col("cell_y") + 0.5) / CELLS, (F.col("cell_x") + 0.5) / CELLS
    gain = F.col("distance_km") - haversine_km("lat", "lon", y, x)
    gains = (known.withColumn("cell_y", F.explode(rows)).join(sites, "cell_y").withColumn("gain", gain).where(F.col("gain") > TIE_KM)
             .groupBy("cell_y", "cell_x").agg(F.sum("n").alias("nearer_count"), F.sum(F.col("n") * F.col("gain")).alias("saved_km")))
    any_station = points.select(F.lit(True).alias("any")).limit(1)
    return (sites.join(gains, ["cell_y", "cell_x"], "left").join(any_station, F.lit(True), "left_semi")
            .select("cell_y", "cell_x", F.coalesce("nearer_count", F.lit(0).cast("long")).alias("nearer_count"),
                    F.coalesce("saved_km", F.lit(0.0)).alias("saved_km")))


# ---- job entry points -----------------------------------------------------

def new_station_sites_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_station_sites(all_incidents(spark, base_dir), table(spark, base_dir, "stations"))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

NEW_STATION_SITES_SQL = f"""
WITH p AS (SELECT lat, lon, CAST(floor(lat * 100) AS INTEGER) AS cell_y, CAST(floor(lon * 100) AS INTEGER) AS cell_x, count(*) AS n
           FROM {ALL_INCIDENTS} WHERE weapon_used_cd LIKE '1%' AND {LOCATED} GROUP BY ALL),
     d AS (SELECT p.lat, p.lon, n, min({haversine_sql('p.lat', 'p.lon', 's.y', 's.x')}) AS km FROM p, stations s GROUP BY ALL),
     c AS (SELECT DISTINCT cell_y, cell_x FROM p),
     g AS (SELECT cell_y, cell_x, n, km - {haversine_sql('d.lat', 'd.lon', '((cell_y + 0.5) / 100)', '((cell_x + 0.5) / 100)')} AS gain
           FROM c, d)
SELECT cell_y, cell_x, coalesce(sum(n) FILTER (WHERE gain > 0.000001), 0) AS nearer_count,
       coalesce(sum(n * gain) FILTER (WHERE gain > 0.000001), 0) AS saved_km FROM g GROUP BY 1, 2
"""
