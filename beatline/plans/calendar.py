"""Calendar reports: busiest months, monthly and daily series, report delays."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.parsing import EXPORT_DATE_SHAPE
from beatline.operators import top_k_per_group, trailing_sum
from beatline.plans._duckdb import ALL_INCIDENTS, date_sql, int_sql
from beatline.plans._inputs import (
    all_incidents, newer_incidents, occurred_on, older_incidents, reported_on, time_hhmm,
)


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Incident rows per occurrence (year, month); NULL dates form one NULL group."""
    d = occurred_on()
    return (incidents.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
                     .agg(F.count(F.lit(1)).alias("incident_count")))


def top_months(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest months of each year; ties go to the lower month."""
    ranked = top_k_per_group(monthly_counts(incidents), ["year"],
                             [F.col("incident_count").desc(), F.col("month").asc()], k)
    return ranked.select("year", "month", "incident_count", "rank").orderBy("year", "rank")


def top_months_sql(spark: SparkSession, older: DataFrame, newer: DataFrame, k: int = 3) -> DataFrame:
    """``top_months`` as chained SQL over named views, counting non-NULL report numbers."""
    older.select("dr_no", "date_occ").createOrReplaceTempView("beatline_older_export")
    newer.select("dr_no", "date_occ").createOrReplaceTempView("beatline_newer_export")
    script = (resources.files("beatline.plans").joinpath("top_months.sql").read_text()
              .replace("{EXPORT_DATE_SHAPE}", EXPORT_DATE_SHAPE.replace("\\", "\\\\")))
    statements = [_without_comments(s) for s in script.split(";") if s.strip()]
    for stmt in statements[:-1]:
        spark.sql(stmt)
    return spark.sql(statements[-1], args={"k": k})


def _without_comments(statement: str) -> str:
    return "\n".join(line for line in statement.splitlines() if not line.lstrip().startswith("--")).strip()


def area_month_counts(incidents: DataFrame) -> DataFrame:
    d = occurred_on()
    return (incidents.groupBy(F.col("area"), F.year(d).alias("year"), F.month(d).alias("month"))
                     .agg(F.count(F.lit(1)).alias("incident_count")))


def _dated_with_area(incidents: DataFrame) -> DataFrame:
    return (incidents.where(F.col("area").isNotNull())
                     .withColumn("__d", occurred_on())
                     .where(F.col("__d").isNotNull()))


def top_months_per_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    counts = (_dated_with_area(incidents)
              .groupBy("area", F.year("__d").alias("year"), F.month("__d").alias("month"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    return top_k_per_group(counts, ["area", "year"],
                           [F.col("incident_count").desc(), F.col("month").asc()], k)


def yearly_change_by_area(incidents: DataFrame) -> DataFrame:
    """Per (area, year): count, previous calendar year's count and the change."""
    counts = (_dated_with_area(incidents)
              .groupBy("area", F.year("__d").alias("year"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    prev = counts.select("area", (F.col("year") + 1).alias("year"),
                         F.col("incident_count").alias("prev_count"))
    out = counts.join(prev, ["area", "year"], "left")
    change = F.col("incident_count") - F.col("prev_count")
    return out.select("area", "year", "incident_count", "prev_count",
                      change.alias("change"),
                      (change / F.col("prev_count")).cast("double").alias("change_share"))


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def rolling_12_month_by_area(incidents: DataFrame) -> DataFrame:
    """Trailing twelve-month totals per area for each month that has incidents."""
    monthly = (_dated_with_area(incidents)
               .groupBy("area", _month_index("__d").alias("month_index"))
               .agg(F.count(F.lit(1)).alias("month_count")))
    rolled = trailing_sum(monthly, ["area"], "month_index", "month_count", 12, "trailing_12")
    return rolled.select(
        "area",
        F.floor(F.col("month_index") / 12).cast("int").alias("year"),
        (F.col("month_index") % 12 + 1).cast("int").alias("month"),
        "month_count", "trailing_12",
        (F.col("trailing_12") / 12.0).alias("trailing_avg"),
    )


def daily_counts_moving_average(incidents: DataFrame, days: int = 7) -> DataFrame:
    """Incidents per occurrence day with a trailing ``days``-day sum and average."""
    daily = (incidents.withColumn("__d", occurred_on()).where(F.col("__d").isNotNull())
             .groupBy(F.unix_date("__d").alias("day_index"))
             .agg(F.count(F.lit(1)).alias("day_count")))
    rolled = trailing_sum(daily, [], "day_index", "day_count", days, "trailing_7")
    return rolled.select(F.date_from_unix_date("day_index").alias("day"), "day_count",
                         "trailing_7", (F.col("trailing_7") / float(days)).alias("trailing_avg"))


def hour_weekday_counts(incidents: DataFrame) -> DataFrame:
    """Counts by ISO weekday (1 Monday..7 Sunday) and hour of occurrence."""
    t = time_hhmm()
    rows = (incidents.select(occurred_on().alias("d"), t.alias("t"))
            .where(F.col("d").isNotNull() & (F.col("t") >= 0) & (F.col("t") <= 2359)
                   & (F.col("t") % 100 < 60)))
    weekday = ((F.dayofweek("d") + 5) % 7 + 1).alias("weekday")
    return (rows.groupBy(weekday, (F.col("t") / 100).cast("int").alias("hour"))
                .agg(F.count(F.lit(1)).alias("incident_count")))


def _with_delay(incidents: DataFrame) -> DataFrame:
    return (incidents.select("*", occurred_on().alias("__occ"), reported_on().alias("__rep"))
                     .where(F.col("__occ").isNotNull() & F.col("__rep").isNotNull())
                     .withColumn("delay_days", F.datediff("__rep", "__occ")))


def report_delay_by_year(incidents: DataFrame) -> DataFrame:
    rows = _with_delay(incidents)
    return (rows.groupBy(F.year("__occ").alias("year"))
                .agg(F.count(F.lit(1)).alias("incident_count"),
                     F.avg((F.col("delay_days") == 0).cast("double")).alias("same_day_share"),
                     F.avg("delay_days").cast("double").alias("mean_delay_days"),
                     F.max("delay_days").cast("int").alias("max_delay_days"),
                     F.count_if(F.col("delay_days") > 365).alias("over_year_count")))


def late_reports_by_area(incidents: DataFrame, min_days: int = 365) -> DataFrame:
    rows = _with_delay(incidents).where(F.col("delay_days") > min_days)
    return (rows.groupBy("area", F.year("__rep").alias("report_year"))
                .agg(F.count(F.lit(1)).alias("late_count"),
                     F.max("delay_days").cast("int").alias("max_delay_days")))


# Reporting-delay bands in days, inclusive bounds; the last band is open-ended.
DELAY_BANDS = (("same_day", 0, 0), ("1-7", 1, 7), ("8-30", 8, 30), ("31-365", 31, 365))
LONGEST_DELAY_BAND = "over_365"


def delay_band(days):
    expr = F.when(days < 0, F.lit("negative"))
    for name, lo, hi in DELAY_BANDS:
        expr = expr.when((days >= lo) & (days <= hi), F.lit(name))
    return expr.otherwise(F.lit(LONGEST_DELAY_BAND))


def report_delay_buckets_by_area(incidents: DataFrame) -> DataFrame:
    """Rows per area and reporting-delay band, with the band's share of the area's rows.

    Only rows whose occurrence and report dates both parse count; a report
    dated before the occurrence falls in the 'negative' band. NULL area is a group.
    """
    counts = (_with_delay(incidents)
              .groupBy("area", delay_band(F.col("delay_days")).alias("delay_band"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    totals = counts.groupBy(F.col("area").alias("__area")).agg(F.sum("incident_count").alias("__total"))
    return (counts.join(totals, F.col("area").eqNullSafe(F.col("__area")))
                  .select("area", "delay_band", "incident_count",
                          (F.col("incident_count") / F.col("__total")).alias("share_of_area")))


def approx_median_report_delay_by_area(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile delay per area (mergeable sketches, one pass)."""
    rows = _with_delay(incidents)
    q = F.percentile_approx("delay_days", [0.5, 0.95], accuracy)
    return (rows.groupBy("area")
                .agg(F.count(F.lit(1)).alias("incident_count"), q.alias("__q"))
                .select("area", "incident_count",
                        F.col("__q")[0].cast("int").alias("p50_delay_days"),
                        F.col("__q")[1].cast("int").alias("p95_delay_days")))


def report_lags(reports: DataFrame) -> DataFrame:
    """Distinct reports per occurrence month (a number) and how many months later they were made: (month, lag, n)."""
    months = lambda day: F.year(day) * 12 + F.month(day) - 1
    return (reports.select("dr_no", reported_on().alias("reported"), occurred_on().alias("occurred"), "date_rptd", "date_occ")
            .distinct().select(months(F.col("occurred")).alias("month"), (months(F.col("reported")) - months(F.col("occurred"))).alias("lag"))
            .where("lag >= 0").groupBy("month", "lag").agg(F.count(F.lit(1)).alias("n")))


def nowcast_monthly_counts(lags: DataFrame) -> DataFrame:
    """Per occurrence month, its reports so far and how many to expect in the end (chain ladder).

    ``lags`` comes from ``report_lags``: a few rows per month, however many
    reports there are. For each lag, the months that are old enough show by which factor
    counts grow in the month after it. Recent months grow by all factors still ahead of them.
    """
    latest = lags.agg(F.max(F.col("month") + F.col("lag"))).scalar()
    ages = F.sequence(F.col("lag"), latest - F.col("month") - 1)
    upto = lags.where(F.col("lag") < latest - F.col("month")).select(F.explode(ages).alias("age"), "n").groupBy("age").agg(
        F.sum("n").alias("before"))
    later = lags.where("lag > 0").groupBy((F.col("lag") - 1).alias("age")).agg(F.sum("n").alias("more"))
    growth = upto.join(later, "age").select("age", (1 + F.col("more") / F.col("before")).alias("factor"))
    months = lags.groupBy("month").agg(F.sum("n").alias("reported_count"))
    # both sides are as long as the calendar
    ahead = months.join(growth, F.col("age") >= latest - F.col("month"), "left").groupBy("month", "reported_count").agg(
        F.coalesce(F.product("factor"), F.lit(1.0)).alias("factor"))
    return ahead.select(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
                        "reported_count", (F.col("reported_count") * F.col("factor")).alias("expected_count"))


# ---- job entry points -----------------------------------------------------

def monthly_incident_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_counts(all_incidents(spark, base_dir))


def top_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_months(all_incidents(spark, base_dir))


def top_months_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_months_sql(spark, older_incidents(spark, base_dir), newer_incidents(spark, base_dir))


def area_month_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_month_counts(all_incidents(spark, base_dir))


def top_months_per_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_months_per_area(all_incidents(spark, base_dir))


def yearly_change_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_change_by_area(all_incidents(spark, base_dir))


def rolling_12_month_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_12_month_by_area(all_incidents(spark, base_dir))


def daily_counts_moving_average_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_counts_moving_average(all_incidents(spark, base_dir))


def hour_weekday_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hour_weekday_counts(all_incidents(spark, base_dir))


def report_delay_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_delay_by_year(all_incidents(spark, base_dir))


def late_reports_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_reports_by_area(all_incidents(spark, base_dir))


def report_delay_buckets_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_delay_buckets_by_area(all_incidents(spark, base_dir))


def approx_median_report_delay_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_median_report_delay_by_area(all_incidents(spark, base_dir))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

MONTHLY_INCIDENT_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incident_count
FROM (SELECT {date_sql('date_occ')} AS d FROM {ALL_INCIDENTS})
GROUP BY 1, 2
"""

TOP_MONTHS_SQL = f"""
SELECT year, month, incident_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month ASC) AS rank
  FROM ({MONTHLY_INCIDENT_COUNTS_SQL}))
WHERE rank <= 3
"""

TOP_MONTHS_NON_NULL_IDS_SQL = f"""
SELECT year, month, incident_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month ASC) AS rank
  FROM (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(dr_no) AS incident_count
        FROM (SELECT dr_no, {date_sql('date_occ')} AS d FROM {ALL_INCIDENTS}) GROUP BY 1, 2))
WHERE rank <= 3
"""

AREA_MONTH_COUNTS_SQL = f"""
SELECT area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incident_count
FROM (SELECT area, {date_sql('date_occ')} AS d FROM {ALL_INCIDENTS})
GROUP BY 1, 2, 3
"""

REPORT_DELAY_BY_YEAR_SQL = f"""
SELECT CAST(year(o) AS INTEGER) AS year, count(*) AS incident_count,
       avg(CASE WHEN r - o = 0 THEN 1.0 ELSE 0.0 END) AS same_day_share,
       avg(r - o) AS mean_delay_days, CAST(max(r - o) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE r - o > 365) AS over_year_count
FROM (SELECT {date_sql('date_occ')} AS o, {date_sql('date_rptd')} AS r FROM {ALL_INCIDENTS})
WHERE o IS NOT NULL AND r IS NOT NULL
GROUP BY 1
"""

YEARLY_CHANGE_BY_AREA_SQL = f"""
WITH c AS (SELECT area, CAST(year(d) AS INTEGER) AS year, count(*) AS incident_count
           FROM (SELECT area, {date_sql('date_occ')} AS d FROM {ALL_INCIDENTS})
           WHERE area IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)
SELECT c.area, c.year, c.incident_count, p.incident_count AS prev_count,
       c.incident_count - p.incident_count AS change,
       (c.incident_count - p.incident_count) / p.incident_count AS change_share
FROM c LEFT JOIN c AS p ON p.area = c.area AND p.year = c.year - 1
"""

DAILY_COUNTS_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT d AS day, count(*) AS day_count
           FROM (SELECT {date_sql('date_occ')} AS d FROM {ALL_INCIDENTS}) WHERE d IS NOT NULL GROUP BY 1)
SELECT a.day, a.day_count, sum(b.day_count) AS trailing_7, sum(b.day_count) / 7.0 AS trailing_avg
FROM d AS a JOIN d AS b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.day_count
"""

TOP_MONTHS_PER_AREA_SQL = f"""
SELECT area, year, month, incident_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incident_count,
         row_number() OVER (PARTITION BY area, year(d) ORDER BY count(*) DESC, month(d)) AS rank
  FROM (SELECT area, {date_sql('date_occ')} AS d FROM {ALL_INCIDENTS})
  WHERE area IS NOT NULL AND d IS NOT NULL GROUP BY area, year(d), month(d))
WHERE rank <= 3
"""

ROLLING_12_MONTH_BY_AREA_SQL = f"""
WITH m AS (SELECT area, year(d) * 12 + month(d) - 1 AS mi, count(*) AS month_count
           FROM (SELECT area, {date_sql('date_occ')} AS d FROM {ALL_INCIDENTS})
           WHERE area IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)
SELECT a.area, CAST(floor(a.mi / 12) AS INTEGER) AS year, CAST(a.mi % 12 + 1 AS INTEGER) AS month, a.month_count,
       CAST(sum(b.month_count) AS BIGINT) AS trailing_12, sum(b.month_count) / 12.0 AS trailing_avg
FROM m a JOIN m b ON a.area = b.area AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY a.area, a.mi, a.month_count
"""

HOUR_WEEKDAY_COUNTS_SQL = f"""
SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(t // 100 AS INTEGER) AS hour, count(*) AS incident_count
FROM (SELECT {date_sql('date_occ')} AS d, {int_sql('time_occ')} AS t FROM {ALL_INCIDENTS})
WHERE d IS NOT NULL AND t BETWEEN 0 AND 2359 AND t % 100 < 60
GROUP BY 1, 2
"""

LATE_REPORTS_BY_AREA_SQL = f"""
SELECT area, CAST(year(r) AS INTEGER) AS report_year, count(*) AS late_count, CAST(max(r - o) AS INTEGER) AS max_delay_days
FROM (SELECT area, {date_sql('date_occ')} AS o, {date_sql('date_rptd')} AS r FROM {ALL_INCIDENTS})
WHERE o IS NOT NULL AND r IS NOT NULL AND r - o > 365
GROUP BY 1, 2
"""

REPORT_DELAY_BUCKETS_BY_AREA_SQL = f"""
SELECT area, delay_band, count(*) AS incident_count,
       count(*) / sum(count(*)) OVER (PARTITION BY area) AS share_of_area
FROM (SELECT area, CASE WHEN r - o < 0 THEN 'negative' WHEN r - o = 0 THEN 'same_day' WHEN r - o <= 7 THEN '1-7'
                        WHEN r - o <= 30 THEN '8-30' WHEN r - o <= 365 THEN '31-365' ELSE 'over_365' END AS delay_band
      FROM (SELECT area, {date_sql('date_occ')} AS o, {date_sql('date_rptd')} AS r FROM {ALL_INCIDENTS})
      WHERE o IS NOT NULL AND r IS NOT NULL)
GROUP BY 1, 2
"""
