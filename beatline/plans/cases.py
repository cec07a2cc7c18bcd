"""Reports on cases and arrests: clearance, leads for open cases, and where arrest register and exports disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import parse_date
from beatline.operators.similarity import most_similar_sets
from beatline.plans._duckdb import ALL_INCIDENTS, date_sql
from beatline.plans._inputs import all_incidents, reported_on, table
from beatline.plans.codes import ARREST_STATUSES
from beatline.workspace import fresh_dir

OPEN_STATUS = "IC"


def clearance_by_crime(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Per crime code: reports, those with an arrest, their share, and the median days to the first arrest.

    A report is a distinct (report number, crime code). Arrests are reduced to
    one row per report number first, so several arrests count once. The median
    is exact: reports are counted per number of days, which is bounded by the
    calendar, and the middle is found in the running total of these counts.
    """
    reports = incidents.groupBy("dr_no", "crm_cd").agg(F.min(reported_on()).alias("reported"))
    first = arrests.where(F.col("dr_no").isNotNull()).groupBy("dr_no").agg(
        F.min(parse_date("arrest_date")).alias("arrested"), F.lit(True).alias("cleared"))
    days = (reports.join(first, "dr_no", "left")
            .groupBy("crm_cd", F.datediff("arrested", "reported").alias("days"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("cleared").alias("cleared")))
    crime = Window.partitionBy("crm_cd")
    known = F.when(F.col("days").isNotNull(), F.col("n")).otherwise(0)
    days = days.withColumn("upto", F.sum(known).over(crime.orderBy("days"))).withColumn("known", F.sum(known).over(crime))

    def at(rank):
        return F.min(F.when(F.col("days").isNotNull() & (F.col("upto") >= rank), F.col("days")))

    middle = (at(F.floor((F.col("known") + 1) / 2)) + at(F.floor((F.col("known") + 2) / 2))) / 2
    return days.groupBy("crm_cd").agg(
        F.sum("n").alias("report_count"), F.sum("cleared").alias("cleared_count"),
        (F.sum("cleared") / F.sum("n")).alias("cleared_share"), middle.alias("median_days"))


def link_open_cases_by_mo(incidents: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """For each open case, the solved case of the same crime with the most similar modus-operandi codes.

    A case is a distinct (report number, crime code) with the codes of all its
    rows; an arrest on any row solves it. Similarity is the share of codes in
    common. Cases with equal codes are looked up once, as one set of codes.
    The cases are written once under the shared checkpoint folder.
    """
    codes = F.split(F.array_join(F.collect_set("mocodes"), " "), " +")
    cases = incidents.groupBy("dr_no", "crm_cd").agg(
        F.array_sort(F.array_distinct(F.filter(codes, lambda c: c != ""))).alias("codes"),
        F.max(F.when(F.col("status").isin(*ARREST_STATUSES), 2).when(F.col("status") == OPEN_STATUS, 1)).alias("state"))
    cases = cases.where((F.size("codes") > 0) & F.col("state").isNotNull())
    path = fresh_dir(incidents.sparkSession, "cases")  # several steps read them
    cases.write.parquet(path)
    cases = incidents.sparkSession.read.schema(cases.schema).parquet(path)
    unsolved, solved = cases.where("state = 1"), cases.where("state = 2")
    best = most_similar_sets(unsolved, solved.withColumnRenamed("dr_no", "match_id"), "crm_cd", "codes", "match_id",
                             min_similarity)
    return unsolved.join(best, ["crm_cd", "codes"]).select(
        F.col("dr_no").alias("incident_id"), F.col("crm_cd").alias("crime_code"), "match_id", "similarity")


def reconcile_arrests(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Report numbers on which the exports' status and the arrest register disagree, and how.

    Both sides are reduced to one row per report number before they meet.
    """
    reports = incidents.groupBy("dr_no").agg(F.array_sort(F.collect_set("status")).alias("statuses"),
                                             F.lit(True).alias("reported"))
    register = arrests.where(F.col("dr_no").isNotNull()).groupBy("dr_no").agg(F.count(F.lit(1)).alias("arrest_count"))
    marked = F.arrays_overlap("statuses", F.array(*map(F.lit, ARREST_STATUSES)))
    problem = (F.when(F.col("reported").isNull(), "missing_report")
               .when(marked & F.col("arrest_count").isNull(), "missing_arrest")
               .when(~marked & F.col("arrest_count").isNotNull(), "missing_status"))
    return (reports.join(register, "dr_no", "full").withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(F.col("dr_no").alias("incident_id"), "problem",
                    F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses"),
                    F.coalesce("arrest_count", F.lit(0).cast("long")).alias("arrest_count")))


# ---- job entry points -----------------------------------------------------

def clearance_by_crime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clearance_by_crime(all_incidents(spark, base_dir), table(spark, base_dir, "arrests"))


def link_open_cases_by_mo_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_open_cases_by_mo(all_incidents(spark, base_dir))


def reconcile_arrests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_arrests(all_incidents(spark, base_dir), table(spark, base_dir, "arrests"))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

CLEARANCE_BY_CRIME_SQL = f"""
WITH r AS (SELECT dr_no, crm_cd, min({date_sql('date_rptd')}) AS reported FROM {ALL_INCIDENTS} GROUP BY 1, 2),
     a AS (SELECT dr_no, min({date_sql('arrest_date')}) AS arrested FROM arrests WHERE dr_no IS NOT NULL GROUP BY 1)
SELECT crm_cd, count(*) AS report_count, count(a.dr_no) AS cleared_count, count(a.dr_no) / count(*) AS cleared_share,
       CAST(median(date_diff('day', reported, arrested)) AS DOUBLE) AS median_days
FROM r LEFT JOIN a USING (dr_no) GROUP BY 1
"""

LINK_OPEN_CASES_BY_MO_SQL = f"""
WITH c AS (SELECT dr_no, crm_cd,
                  list_distinct(flatten(list(list_filter(string_split_regex(coalesce(mocodes, ''), ' +'), lambda x: x <> '')))) AS codes,
                  coalesce(bool_or(status IN ('AA', 'JA')), false) AS solved, coalesce(bool_or(status = 'IC'), false) AS is_open
           FROM {ALL_INCIDENTS} GROUP BY 1, 2),
     p AS (SELECT o.dr_no AS incident_id, o.crm_cd AS crime_code, s.dr_no AS match_id,
                  len(list_intersect(o.codes, s.codes)) / len(list_distinct(o.codes || s.codes)) AS similarity
           FROM c o JOIN c s ON o.crm_cd = s.crm_cd AND s.solved AND o.is_open AND NOT o.solved
           WHERE len(o.codes) > 0 AND len(s.codes) > 0)
SELECT * FROM p WHERE similarity >= 0.6
QUALIFY row_number() OVER (PARTITION BY incident_id, crime_code ORDER BY similarity DESC, match_id) = 1
"""

RECONCILE_ARRESTS_SQL = f"""
WITH r AS (SELECT dr_no, coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL), []) AS statuses
           FROM {ALL_INCIDENTS} GROUP BY 1),
     a AS (SELECT dr_no, count(*) AS n FROM arrests WHERE dr_no IS NOT NULL GROUP BY 1),
     b AS (SELECT coalesce(r.dr_no, a.dr_no) AS incident_id,
                  CASE WHEN r.dr_no IS NULL THEN 'missing_report'
                       WHEN list_has_any(statuses, ['AA', 'JA']) AND n IS NULL THEN 'missing_arrest'
                       WHEN NOT list_has_any(statuses, ['AA', 'JA']) AND n IS NOT NULL THEN 'missing_status' END AS problem,
                  coalesce(statuses, []) AS statuses, coalesce(n, 0) AS arrest_count
           FROM r FULL JOIN a ON r.dr_no = a.dr_no)
SELECT * FROM b WHERE problem IS NOT NULL
"""
