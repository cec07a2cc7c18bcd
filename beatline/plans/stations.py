"""Station reports: distance to the handling station and to the nearest station.

Stations are a fixed-size dimension (one per area), broadcast after a
row-count check. The assigned-station join is a broadcast hash join on area.
Nearest-station search (``beatline.operators.nearest``) pairs distinct places,
not rows, with the stations and joins the rows back on exact coordinates, so
incident rows are never multiplied by the station count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import haversine_km, is_firearm, is_located
from beatline.operators import hinted, nearest_per_place, nearest_sites
from beatline.plans._duckdb import ALL_INCIDENTS, LOCATED, date_sql, haversine_sql
from beatline.plans._inputs import all_incidents, occurred_on, table

STATION_COLS = {"station_area": "area", "division": "division"}


def located(incidents: DataFrame) -> DataFrame:
    return incidents.where(is_located("lat", "lon"))


def firearm_located(incidents: DataFrame, weapon_prefix: str = "1") -> DataFrame:
    return located(incidents).where(is_firearm("weapon_used_cd", weapon_prefix))


def _stations(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("area").alias("station_area"), "division",
                           F.col("y").alias("station_lat"), F.col("x").alias("station_lon"))


def with_assigned_station(incidents: DataFrame, stations: DataFrame, strategy: str | None = None) -> DataFrame:
    """Inner join to the station handling the row's area, with the distance to it.

    Rows whose area is NULL or has no station vanish; a station listed twice
    doubles the row.
    """
    st = _stations(stations)
    st = st if strategy is None else hinted(st, strategy)
    joined = incidents.join(st, incidents["area"] == st["station_area"], "inner")
    return joined.withColumn("distance_km", haversine_km("lat", "lon", "station_lat", "station_lon"))


def with_nearest_station(incidents: DataFrame, stations: DataFrame, per_key: bool = True,
                         strategy: str | None = None) -> DataFrame:
    """Rows joined to their nearest station(s), per report number or per row.

    Per report number (the default), the least distance is taken over all rows
    sharing ``dr_no`` and all stations, and only pairs at that distance stay.
    """
    return nearest_sites(incidents, stations, site_lat="y", site_lon="x", site_cols=STATION_COLS,
                         key=["dr_no"] if per_key else None, strategy=strategy)


def assigned_station_distance(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    rows = with_assigned_station(located(incidents).select("dr_no", "area", "lat", "lon"), stations)
    return rows.select(F.col("dr_no").alias("incident_id"), F.col("area").alias("area_id"),
                       "division", "distance_km")


def incident_station_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every located row paired with every station (rows x stations pairs)."""
    st = _stations(stations)
    pairs = located(incidents).select("dr_no", "lat", "lon").crossJoin(st)
    return pairs.select(F.col("dr_no").alias("incident_id"), "station_area", "division",
                        haversine_km("lat", "lon", "station_lat", "station_lon").alias("distance_km"))


def nearest_station(incidents: DataFrame, stations: DataFrame, per_key: bool = True) -> DataFrame:
    rows = with_nearest_station(located(incidents).select("dr_no", "lat", "lon"), stations, per_key)
    return rows.select(F.col("dr_no").alias("incident_id"), "station_area", "division", "distance_km")


def distance_summary(rows: DataFrame, by: str, digits: int = 3) -> DataFrame:
    """Mean of unrounded distances (rounded half-up) and count of non-NULL report numbers."""
    return rows.groupBy(by).agg(F.round(F.avg("distance_km"), digits).alias("avg_distance_km"),
                                F.count("dr_no").alias("incident_count"))


def station_distance_pairs(incidents: DataFrame, stations: DataFrame, site: str = "assigned",
                           weapon_prefix: str = "1", strategy: str | None = None) -> DataFrame:
    """Firearm rows paired with their assigned or nearest station(s): dr_no, year, division, distance_km."""
    rows = firearm_located(incidents, weapon_prefix).select(
        "dr_no", "area", "lat", "lon", F.year(occurred_on()).alias("year"))
    if site == "assigned":
        paired = with_assigned_station(rows, stations, strategy)
    elif site == "nearest":
        paired = with_nearest_station(rows, stations, per_key=True, strategy=strategy)
    else:
        raise ValueError(f"site must be 'assigned' or 'nearest', not {site!r}")
    return paired.select("dr_no", "year", "division", "distance_km")


def station_distance_report(incidents: DataFrame, stations: DataFrame, site: str = "assigned",
                            by: str = "year", weapon_prefix: str = "1",
                            strategy: str | None = None) -> DataFrame:
    """Firearm incidents and mean distance to the assigned or nearest station, per year or division.

    Years come out ascending; divisions by count descending.
    """
    if by not in ("year", "division"):
        raise ValueError(f"by must be 'year' or 'division', not {by!r}")
    paired = station_distance_pairs(incidents, stations, site, weapon_prefix, strategy)
    out = distance_summary(paired, by)
    if by == "year":
        return out.select("year", "avg_distance_km", "incident_count").orderBy(F.col("year").asc_nulls_first())
    return (out.select("division", "avg_distance_km", "incident_count")
               .orderBy(F.col("incident_count").desc(), F.col("division")))


def distance_summary_by_year_and_division(paired: DataFrame, digits: int = 3) -> DataFrame:
    """Both groupings of one pairing in a single aggregation (grouping sets).

    Output: grouping ('year' or 'division'), group_value (year as text or the
    division), avg_distance_km, incident_count.
    """
    out = paired.groupingSets([["year"], ["division"]], "year", "division").agg(
        F.round(F.avg("distance_km"), digits).alias("avg_distance_km"),
        F.count("dr_no").alias("incident_count"),
        F.grouping("division").alias("__by_year"))
    by_year = F.col("__by_year") == 1
    return out.select(
        F.when(by_year, F.lit("year")).otherwise(F.lit("division")).alias("grouping"),
        F.when(by_year, F.col("year").cast("string")).otherwise(F.col("division")).alias("group_value"),
        "avg_distance_km", "incident_count")


def distance_band_histogram(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    rows = with_assigned_station(located(incidents).select("area", "lat", "lon"), stations)
    return (rows.groupBy("division", F.floor("distance_km").cast("int").alias("band_km"))
                .agg(F.count(F.lit(1)).alias("incident_count")))


def approx_distance_percentiles_by_division(incidents: DataFrame, stations: DataFrame,
                                            accuracy: int = 10_000) -> DataFrame:
    rows = with_assigned_station(firearm_located(incidents).select("area", "lat", "lon", "weapon_used_cd"),
                                 stations)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (rows.groupBy("division")
                .agg(F.count(F.lit(1)).alias("incident_count"), q.alias("__q"))
                .select("division", "incident_count", F.col("__q")[0].alias("p50_km"),
                        F.col("__q")[1].alias("p90_km")))


def nearest_vs_assigned_mismatch(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per handling area: located rows whose own station is not among their nearest.

    No row ids are needed: a row matches when one of its nearest stations is
    its own area's station, so per area the matched rows are the per-row
    nearest hits whose station area equals the row's area.
    """
    rows = located(incidents).select("area", "lat", "lon")
    st = _stations(stations)
    handled = rows.join(st.select("station_area"), rows["area"] == F.col("station_area"))
    located_counts = handled.groupBy("area").agg(F.count(F.lit(1)).alias("located_count"))
    matched = (with_nearest_station(rows, stations, per_key=False)
               .where(F.col("station_area") == F.col("area"))
               .groupBy("area").agg(F.count(F.lit(1)).alias("__matched")))
    out = located_counts.join(matched, "area", "left").select(
        "area", "located_count",
        (F.col("located_count") - F.coalesce("__matched", F.lit(0))).alias("mismatch_count"))
    return out.withColumn("mismatch_share", F.col("mismatch_count") / F.col("located_count"))


def station_load_comparison(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division: rows handled by assignment versus rows for which its station is nearest."""
    rows = located(incidents).select("area", "lat", "lon")
    st = _stations(stations)
    assigned = (rows.groupBy("area").agg(F.count(F.lit(1)).alias("n"))
                    .join(st.select("station_area", "division"),
                          F.col("area") == F.col("station_area"))
                    .groupBy("division").agg(F.sum("n").alias("assigned_count")))
    nearest = (with_nearest_station(rows, stations, per_key=False)
               .groupBy("division").agg(F.count(F.lit(1)).alias("nearest_count")))
    out = (st.select("division").distinct()
             .join(assigned, "division", "left")
             .join(nearest, "division", "left")
             .select("division",
                     F.coalesce("assigned_count", F.lit(0)).cast("long").alias("assigned_count"),
                     F.coalesce("nearest_count", F.lit(0)).cast("long").alias("nearest_count")))
    return out.withColumn("difference", F.col("nearest_count") - F.col("assigned_count"))


def station_reassignment_gain(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per handling area: mean distance to the assigned and to the nearest station, and km saved.

    The nearest distance depends only on the place, so it is computed once per
    distinct place and joined back to the rows on exact coordinates.
    """
    rows = with_assigned_station(located(incidents).select("area", "lat", "lon"), stations)
    places = rows.select("lat", "lon").distinct()
    nearest = (nearest_per_place(places, stations, site_lat="y", site_lon="x", site_cols={})
               .groupBy("lat", "lon").agg(F.min("distance_km").alias("nearest_km")))
    joined = rows.join(nearest, ["lat", "lon"])
    return joined.groupBy("area").agg(
        F.count(F.lit(1)).alias("located_count"),
        F.avg("distance_km").alias("mean_assigned_km"),
        F.avg("nearest_km").alias("mean_nearest_km"),
        F.sum(F.col("distance_km") - F.col("nearest_km")).alias("km_saved"))


def areas_without_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose area is NULL or has no station, per area value."""
    areas = stations.select(F.col("area").alias("station_area")).distinct()
    unmatched = incidents.join(areas, incidents["area"] == areas["station_area"], "left_anti")
    return (unmatched.groupBy("area")
                     .agg(F.count(F.lit(1)).alias("incident_count"),
                          F.count_if(is_firearm("weapon_used_cd")).alias("firearm_count")))


# ---- job entry points -----------------------------------------------------

def _inputs(spark, base_dir):
    return all_incidents(spark, base_dir), table(spark, base_dir, "stations")


def assigned_station_distance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return assigned_station_distance(*_inputs(spark, base_dir))


def incident_station_distances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_station_distances(*_inputs(spark, base_dir))


def nearest_station_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_station(*_inputs(spark, base_dir), per_key=True)


def nearest_station_per_row_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_station(*_inputs(spark, base_dir), per_key=False)


def assigned_distance_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_distance_report(*_inputs(spark, base_dir), site="assigned", by="year")


def assigned_distance_by_division_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_distance_report(*_inputs(spark, base_dir), site="assigned", by="division")


def nearest_distance_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_distance_report(*_inputs(spark, base_dir), site="nearest", by="year")


def nearest_distance_by_division_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_distance_report(*_inputs(spark, base_dir), site="nearest", by="division")


def distance_band_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distance_band_histogram(*_inputs(spark, base_dir))


def approx_distance_percentiles_by_division_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distance_percentiles_by_division(*_inputs(spark, base_dir))


def nearest_vs_assigned_mismatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_vs_assigned_mismatch(*_inputs(spark, base_dir))


def station_load_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_load_comparison(*_inputs(spark, base_dir))


def station_reassignment_gain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_reassignment_gain(*_inputs(spark, base_dir))


def areas_without_station_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas_without_station(*_inputs(spark, base_dir))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

_FIREARM_ROWS = (f"(SELECT dr_no, area, lat, lon, CAST(year({date_sql('date_occ')}) AS INTEGER) AS year "
                 f"FROM {ALL_INCIDENTS} WHERE starts_with(weapon_used_cd, '1') AND {LOCATED})")

_ASSIGNED_PAIRS = (f"(SELECT r.*, s.division, {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS d "
                   f"FROM {_FIREARM_ROWS} r JOIN stations s ON r.area = s.area)")

_NEAREST_PAIRS = f"""(
  WITH p AS (SELECT r.*, s.division, {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS d
             FROM {_FIREARM_ROWS} r CROSS JOIN stations s),
       m AS (SELECT dr_no, min(d) AS md FROM p GROUP BY dr_no)
  SELECT p.* FROM p JOIN m ON p.dr_no IS NOT DISTINCT FROM m.dr_no AND p.d = m.md)"""


def _distance_sql(pairs: str, by: str) -> str:
    return f"SELECT {by}, round(avg(d), 3) AS avg_distance_km, count(dr_no) AS incident_count FROM {pairs} GROUP BY 1"


ASSIGNED_DISTANCE_BY_YEAR_SQL = _distance_sql(_ASSIGNED_PAIRS, "year")
ASSIGNED_DISTANCE_BY_DIVISION_SQL = _distance_sql(_ASSIGNED_PAIRS, "division")
NEAREST_DISTANCE_BY_YEAR_SQL = _distance_sql(_NEAREST_PAIRS, "year")
NEAREST_DISTANCE_BY_DIVISION_SQL = _distance_sql(_NEAREST_PAIRS, "division")

NEAREST_STATION_PER_ROW_COUNT_BY_DIVISION_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, lat, lon FROM {ALL_INCIDENTS} WHERE {LOCATED}),
     p AS (SELECT rid, s.division, {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS d FROM r CROSS JOIN stations s),
     m AS (SELECT rid, min(d) AS md FROM p GROUP BY rid)
SELECT division, count(*) AS nearest_count FROM p JOIN m USING (rid) WHERE p.d = m.md GROUP BY 1
"""

AREAS_WITHOUT_STATION_SQL = f"""
SELECT area, count(*) AS incident_count, count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) AS firearm_count
FROM {ALL_INCIDENTS} WHERE area IS NULL OR area NOT IN (SELECT area FROM stations WHERE area IS NOT NULL)
GROUP BY 1
"""

_LOCATED_ROWS = f"(SELECT dr_no, area, lat, lon FROM {ALL_INCIDENTS} WHERE {LOCATED})"

ASSIGNED_STATION_DISTANCE_SQL = f"""
SELECT r.dr_no AS incident_id, r.area AS area_id, s.division, {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS distance_km
FROM {_LOCATED_ROWS} r JOIN stations s ON r.area = s.area
"""

INCIDENT_STATION_DISTANCES_SQL = f"""
SELECT r.dr_no AS incident_id, s.area AS station_area, s.division,
       {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS distance_km
FROM {_LOCATED_ROWS} r CROSS JOIN stations s
"""

NEAREST_STATION_SQL = f"""
WITH p AS ({INCIDENT_STATION_DISTANCES_SQL}),
     m AS (SELECT incident_id, min(distance_km) AS md FROM p GROUP BY incident_id)
SELECT p.* FROM p JOIN m ON p.incident_id IS NOT DISTINCT FROM m.incident_id AND p.distance_km = m.md
"""

NEAREST_STATION_PER_ROW_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM {_LOCATED_ROWS}),
     p AS (SELECT rid, r.dr_no AS incident_id, s.area AS station_area, s.division,
                  {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS distance_km
           FROM r CROSS JOIN stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
     m AS (SELECT rid, min(distance_km) AS md FROM p GROUP BY rid)
SELECT incident_id, station_area, division, distance_km FROM p JOIN m USING (rid) WHERE p.distance_km = m.md
"""

DISTANCE_BAND_HISTOGRAM_SQL = f"""
SELECT s.division, CAST(floor({haversine_sql('r.lat', 'r.lon', 's.y', 's.x')}) AS INTEGER) AS band_km, count(*) AS incident_count
FROM {_LOCATED_ROWS} r JOIN stations s ON r.area = s.area GROUP BY 1, 2
"""

NEAREST_VS_ASSIGNED_MISMATCH_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM {_LOCATED_ROWS}),
     own AS (SELECT r.rid, r.area, {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS d
             FROM r JOIN stations s ON r.area = s.area),
     best AS (SELECT r.rid, min({haversine_sql('r.lat', 'r.lon', 's.y', 's.x')}) AS md FROM r CROSS JOIN stations s GROUP BY r.rid)
SELECT area, count(*) AS located_count, count(*) FILTER (WHERE d > md) AS mismatch_count,
       count(*) FILTER (WHERE d > md) / count(*) AS mismatch_share
FROM own JOIN best USING (rid) GROUP BY area
"""

STATION_LOAD_COMPARISON_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM {_LOCATED_ROWS}),
     p AS (SELECT rid, s.division, {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS d FROM r CROSS JOIN stations s),
     m AS (SELECT rid, min(d) AS md FROM p GROUP BY rid),
     nearest AS (SELECT division, count(*) AS n FROM p JOIN m USING (rid) WHERE d = md GROUP BY 1),
     assigned AS (SELECT s.division, count(*) AS n FROM r JOIN stations s ON r.area = s.area GROUP BY 1)
SELECT d.division, coalesce(a.n, 0) AS assigned_count, coalesce(n.n, 0) AS nearest_count,
       coalesce(n.n, 0) - coalesce(a.n, 0) AS difference
FROM (SELECT DISTINCT division FROM stations) d LEFT JOIN assigned a USING (division) LEFT JOIN nearest n USING (division)
"""

DISTANCE_BY_STRATEGY_SQL = " UNION ALL ".join(
    f"SELECT '{strategy}' AS strategy, '{site}' AS site, '{by}' AS grouping, CAST({by} AS VARCHAR) AS group_value, "
    f"avg_distance_km, incident_count FROM ({_distance_sql(pairs, by)})"
    for strategy in ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")
    for site, pairs in (("assigned", _ASSIGNED_PAIRS), ("nearest", _NEAREST_PAIRS))
    for by in ("year", "division"))

STATION_REASSIGNMENT_GAIN_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM {_LOCATED_ROWS}),
     own AS (SELECT r.rid, r.area, {haversine_sql('r.lat', 'r.lon', 's.y', 's.x')} AS d FROM r JOIN stations s ON r.area = s.area),
     best AS (SELECT r.rid, min({haversine_sql('r.lat', 'r.lon', 's.y', 's.x')}) AS md
              FROM r CROSS JOIN stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL GROUP BY r.rid)
SELECT area, count(*) AS located_count, avg(d) AS mean_assigned_km, avg(md) AS mean_nearest_km, sum(d - md) AS km_saved
FROM own JOIN best USING (rid) GROUP BY area
"""
