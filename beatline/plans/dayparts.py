"""Part-of-day reports, from typed exports and from raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import at_premise, parse_int, part_of_day
from beatline.functions.labels import DAY_PARTS, DEFAULT_DAY_PART
from beatline.plans._duckdb import ALL_INCIDENTS, date_sql, int_sql, part_sql
from beatline.plans._inputs import all_incidents, occurred_on, table, time_hhmm
from beatline.sources.lines import drop_header_lines, parse_lines

STREET = "STREET"
PART_NAMES = tuple(name for name, _, _ in DAY_PARTS) + (DEFAULT_DAY_PART,)


def count_day_parts(rows: DataFrame, premise_col: str, time_col: str, premise: str = STREET) -> DataFrame:
    """Rows at exactly ``premise`` per part of day, busiest first; rows without a time are left out."""
    t = parse_int(time_col)
    return (rows.where(at_premise(premise_col, premise) & t.isNotNull())
                .select(part_of_day(t).alias("part_of_day"))
                .groupBy("part_of_day").agg(F.count(F.lit(1)).alias("incident_count"))
                .orderBy(F.col("incident_count").desc(), F.col("part_of_day")))


def day_parts(incidents: DataFrame, premise: str = STREET) -> DataFrame:
    return count_day_parts(incidents, "premis_desc", "time_occ", premise)


def day_parts_from_lines(lines: DataFrame, premise: str = STREET, headers: DataFrame | None = None) -> DataFrame:
    """``day_parts`` over raw export lines: drop header lines, split quote-aware, count.

    ``headers`` names the header texts where the lines have no numbers.
    """
    fields = parse_lines(drop_header_lines(lines, headers), keep=())
    return count_day_parts(fields, "premis_desc", "time_occ", premise)


def _with_part(incidents: DataFrame) -> DataFrame:
    return (incidents.withColumn("part_of_day", part_of_day(time_hhmm()))
                     .where(F.col("part_of_day").isNotNull()))


def day_parts_by_premise(incidents: DataFrame) -> DataFrame:
    return (_with_part(incidents)
            .groupBy(F.col("premis_desc").alias("premise"), "part_of_day")
            .agg(F.count(F.lit(1)).alias("incident_count")))


def crime_part_by_part_of_day(incidents: DataFrame) -> DataFrame:
    return (_with_part(incidents)
            .groupBy("part_of_day", F.col("part_1_2").alias("crime_part"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def part_of_day_by_year_pivot(incidents: DataFrame) -> DataFrame:
    """One row per occurrence year, one count column per part of day (0 when none)."""
    rows = _with_part(incidents).withColumn("year", F.year(occurred_on())).where(F.col("year").isNotNull())
    pivoted = rows.groupBy("year").pivot("part_of_day", list(PART_NAMES)).agg(F.count(F.lit(1)))
    return pivoted.select("year", *[F.coalesce(F.col(p), F.lit(0)).cast("long").alias(p.lower())
                                    for p in PART_NAMES])


def counts_rollup_area_year_part(incidents: DataFrame) -> DataFrame:
    """Counts at (area, year, part), (area, year), (area) and grand-total levels.

    Rows are first aggregated at the finest level; the rollup then only
    expands those few group rows, never the incident rows themselves.
    """
    finest = (incidents
              .groupBy("area", F.year(occurred_on()).alias("year"),
                       part_of_day(time_hhmm()).alias("part_of_day"))
              .agg(F.count(F.lit(1)).alias("n")))
    rolled = (finest.rollup("area", "year", "part_of_day")
              .agg(F.sum("n").alias("incident_count"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
              .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "area", "year", "part_of_day",
                         F.col("incident_count").cast("long").alias("incident_count"))


# ---- job entry points -----------------------------------------------------

def day_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_parts(all_incidents(spark, base_dir))


def day_parts_from_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_parts_from_lines(table(spark, base_dir, "incident_lines"))


def day_parts_by_premise_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_parts_by_premise(all_incidents(spark, base_dir))


def crime_part_by_part_of_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crime_part_by_part_of_day(all_incidents(spark, base_dir))


def part_of_day_by_year_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return part_of_day_by_year_pivot(all_incidents(spark, base_dir))


def counts_rollup_area_year_part_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_rollup_area_year_part(all_incidents(spark, base_dir))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

STREET_DAY_PARTS_SQL = f"""
SELECT part_of_day, count(*) AS incident_count FROM (
  SELECT {part_sql(int_sql('time_occ'))} AS part_of_day FROM {ALL_INCIDENTS} WHERE premis_desc = 'STREET')
WHERE part_of_day IS NOT NULL GROUP BY 1
"""

DAY_PARTS_BY_PREMISE_SQL = f"""
SELECT premise, part_of_day, count(*) AS incident_count FROM (
  SELECT premis_desc AS premise, {part_sql(int_sql('time_occ'))} AS part_of_day FROM {ALL_INCIDENTS})
WHERE part_of_day IS NOT NULL GROUP BY 1, 2
"""

CRIME_PART_BY_PART_OF_DAY_SQL = f"""
SELECT part_of_day, crime_part, count(*) AS incident_count FROM (
  SELECT part_1_2 AS crime_part, {part_sql(int_sql('time_occ'))} AS part_of_day FROM {ALL_INCIDENTS})
WHERE part_of_day IS NOT NULL GROUP BY 1, 2
"""

PART_OF_DAY_BY_YEAR_PIVOT_SQL = f"""
SELECT year, count(*) FILTER (WHERE p = 'Morning') AS morning, count(*) FILTER (WHERE p = 'Afternoon') AS afternoon,
       count(*) FILTER (WHERE p = 'Evening') AS evening, count(*) FILTER (WHERE p = 'Night') AS night
FROM (SELECT CAST(year({date_sql('date_occ')}) AS INTEGER) AS year, {part_sql(int_sql('time_occ'))} AS p
      FROM {ALL_INCIDENTS})
WHERE year IS NOT NULL AND p IS NOT NULL GROUP BY 1
"""

COUNTS_ROLLUP_AREA_YEAR_PART_SQL = f"""
SELECT CAST(CASE grouping(area, year, part_of_day) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       area, year, part_of_day, count(*) AS incident_count
FROM (SELECT area, CAST(year({date_sql('date_occ')}) AS INTEGER) AS year, {part_sql(int_sql('time_occ'))} AS part_of_day
      FROM {ALL_INCIDENTS})
GROUP BY ROLLUP (area, year, part_of_day)
"""
