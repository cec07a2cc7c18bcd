"""Reports for planning patrols: the periodic comparison, weekly alerts, and how well hotspot maps foretell the next year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.ranking import top_k_per_group
from beatline.plans._duckdb import ALL_INCIDENTS, LOCATED, date_sql
from beatline.plans._inputs import all_incidents, occurred_on
from beatline.plans.places import incident_density_grid

DAYS, WEEKS = 28, 52


def dated_incidents(incidents: DataFrame) -> DataFrame:
    """Distinct (report number, area, crime code, occurrence day); repeats and status revisions count once."""
    return (incidents.select("dr_no", "area", "crm_cd", occurred_on().alias("day")).where(F.col("day").isNotNull())
            .distinct())


def compstat_report(incidents: DataFrame) -> DataFrame:
    """Per area and crime code: the latest 28 days and this year so far, each against the period before.

    All periods end with or follow from the latest occurrence day, which stays
    a subquery of the plan. Rows older than the periods are dropped before repeats are looked for.
    """
    days = incidents.select("dr_no", "area", "crm_cd", occurred_on().alias("day"))
    end = days.agg(F.max("day")).scalar()
    # 28 days twice never begin before the year before, and 29 February becomes 28 February
    year, last_year = F.trunc(end, "year"), F.add_months(F.trunc(end, "year"), -12)
    day = F.col("day")
    counts = days.where(day >= last_year).distinct().groupBy("area", "crm_cd").agg(
        F.count_if(day > F.date_sub(end, DAYS)).alias("last_28"),
        F.count_if((day <= F.date_sub(end, DAYS)) & (day > F.date_sub(end, 2 * DAYS))).alias("prior_28"),
        F.count_if(day >= year).alias("year_to_date"),
        F.count_if(day <= F.add_months(end, -12)).alias("prior_year_to_date"))
    change = lambda now, before: F.when(F.col(before) > 0, (F.col(now) - F.col(before)) / F.col(before))
    return counts.where("last_28 + prior_28 + year_to_date + prior_year_to_date > 0").select(
        "area", "crm_cd", "last_28", "prior_28", change("last_28", "prior_28").alias("change_28"),
        "year_to_date", "prior_year_to_date", change("year_to_date", "prior_year_to_date").alias("change_year"))


def weekly_spike_alerts(incidents: DataFrame, least: int = 3, deviations: float = 3.0) -> DataFrame:
    """Weeks in which an area has far more incidents of a crime code than in the 52 weeks before.

    Each week's count is handed on to the 52 weeks that look back on it, where
    sums and sums of squares give mean and deviation; weeks without incidents
    add nothing to either. So no task needs the whole series of an area.
    """
    weekly = dated_incidents(incidents).groupBy("area", "crm_cd", F.trunc("day", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"))
    first = weekly.agg(F.min("week_start")).scalar()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WEEKS)))
    history = weekly.select("area", "crm_cd", "week_start", "n", ahead.alias("weeks")).groupBy(
        "area", "crm_cd", F.expr("date_add(week_start, 7 * weeks)").alias("week_start")).agg(
            F.sum(F.when(F.col("weeks") == 0, F.col("n"))).alias("incident_count"),
            F.sum(F.when(F.col("weeks") > 0, F.col("n")).otherwise(0)).alias("total"),
            F.sum(F.when(F.col("weeks") > 0, F.col("n") * F.col("n")).otherwise(0)).alias("squares"))
    # whole numbers up to the root, so that a count equal to the limit is never taken for more
    spread = F.col("squares") * WEEKS - F.col("total") * F.col("total")
    found = history.where((F.col("incident_count") >= least) & (F.col("week_start") >= F.date_add(first, 7 * WEEKS))).select(
        "area", "crm_cd", "week_start", "incident_count", (F.col("total") / WEEKS).alias("usual_count"),
        (F.sqrt(spread) / WEEKS).alias("deviation"), (F.col("incident_count") * WEEKS - F.col("total")).alias("above"), spread.alias("spread"))
    return found.where((F.col("above") > 0) & (F.col("above") * F.col("above") > deviations ** 2 * F.col("spread"))).drop(
        "above", "spread")


def hotspot_hit_rate(incidents: DataFrame, hotspots: int = 100) -> DataFrame:
    """Per year, how many incidents fall in the busiest map cells of the year before, and at best could have."""
    cells = incident_density_grid(incidents).where(F.col("year").isNotNull())
    ranked = top_k_per_group(cells, ["year"], [F.desc("incident_count"), F.asc("cell_y"), F.asc("cell_x")], hotspots)
    foretold = ranked.select((F.col("year") + 1).alias("year"), "cell_y", "cell_x", F.lit(True).alias("hit"))
    own = ranked.select("year", "cell_y", "cell_x", F.lit(True).alias("best"))
    total = lambda flag: F.sum(F.when(F.col(flag), F.col("incident_count")).otherwise(0))
    years = cells.join(foretold, ["year", "cell_y", "cell_x"], "left").join(own, ["year", "cell_y", "cell_x"], "left").groupBy(
        "year").agg(F.sum("incident_count").alias("incident_count"), total("hit").alias("hit_count"), total("best").alias("best_count"))
    before = foretold.select("year").distinct()
    return years.join(before, "year", "left_semi").select(
        "*", (F.col("hit_count") / F.col("incident_count")).alias("hit_share"),
        (F.col("best_count") / F.col("incident_count")).alias("best_share"))


# ---- job entry points -----------------------------------------------------

def compstat_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compstat_report(all_incidents(spark, base_dir))


def weekly_spike_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_spike_alerts(all_incidents(spark, base_dir))


def hotspot_hit_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspot_hit_rate(all_incidents(spark, base_dir))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

_DATED = f"""i AS (SELECT DISTINCT dr_no, area, crm_cd, {date_sql('date_occ')} AS day FROM {ALL_INCIDENTS}
               WHERE {date_sql('date_occ')} IS NOT NULL)"""

COMPSTAT_REPORT_SQL = f"""
WITH {_DATED}, e AS (SELECT max(day) AS e FROM i),
     c AS (SELECT area, crm_cd, count(*) FILTER (WHERE day > e - 28) AS last_28,
                  count(*) FILTER (WHERE day <= e - 28 AND day > e - 56) AS prior_28,
                  count(*) FILTER (WHERE year(day) = year(e)) AS year_to_date,
                  count(*) FILTER (WHERE year(day) = year(e) - 1 AND day <= e - INTERVAL 1 YEAR) AS prior_year_to_date
           FROM i, e GROUP BY 1, 2)
SELECT area, crm_cd, last_28, prior_28, CASE WHEN prior_28 > 0 THEN (last_28 - prior_28) / prior_28 END AS change_28,
       year_to_date, prior_year_to_date,
       CASE WHEN prior_year_to_date > 0 THEN (year_to_date - prior_year_to_date) / prior_year_to_date END AS change_year
FROM c WHERE last_28 + prior_28 + year_to_date + prior_year_to_date > 0
"""

WEEKLY_SPIKE_ALERTS_SQL = f"""
WITH {_DATED}, w AS (SELECT area, crm_cd, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS n FROM i GROUP BY 1, 2, 3),
     h AS (SELECT a.area, a.crm_cd, a.week_start, a.n AS incident_count, coalesce(sum(b.n), 0) / 52 AS usual_count,
                  sqrt(greatest(coalesce(sum(b.n * b.n), 0) * 52 - pow(coalesce(sum(b.n), 0), 2), 0)) / 52 AS deviation
           FROM w a LEFT JOIN w b ON a.area IS NOT DISTINCT FROM b.area AND a.crm_cd = b.crm_cd
                AND b.week_start < a.week_start AND b.week_start >= a.week_start - 364
           GROUP BY 1, 2, 3, 4)
SELECT area, crm_cd, week_start, incident_count, usual_count, deviation FROM h
WHERE incident_count >= 3 AND incident_count > usual_count + 3 * deviation + 1e-12
      AND week_start >= (SELECT min(week_start) FROM w) + 364
"""

HOTSPOT_HIT_RATE_SQL = f"""
WITH c AS (SELECT CAST(year({date_sql('date_occ')}) AS INTEGER) AS year, floor(lat * 100) AS y, floor(lon * 100) AS x, count(*) AS n
           FROM {ALL_INCIDENTS} WHERE {LOCATED} AND {date_sql('date_occ')} IS NOT NULL GROUP BY 1, 2, 3),
     h AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY year ORDER BY n DESC, y, x) <= 100)
SELECT c.year, sum(c.n) AS incident_count, coalesce(sum(c.n) FILTER (WHERE p.n IS NOT NULL), 0) AS hit_count,
       sum(c.n) FILTER (WHERE o.n IS NOT NULL) AS best_count, hit_count / incident_count AS hit_share,
       best_count / incident_count AS best_share
FROM c LEFT JOIN h p ON p.year = c.year - 1 AND p.y = c.y AND p.x = c.x LEFT JOIN h o ON o.year = c.year AND o.y = c.y AND o.x = c.x
WHERE c.year - 1 IN (SELECT year FROM c) GROUP BY 1
"""
