"""Income reports: ZIP incomes, income extremes, and victims by descent in them.

The incidents are aggregated per (place, code, ...) before they meet the
geocode lookup, so a place with many incidents becomes one row before any
join shuffle; the geocode lookup is first narrowed to the chosen ZIPs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import descent_label, in_year, is_firearm, is_known_descent, parse_money, zip5
from beatline.operators import hinted, hinted_join, top_k
from beatline.plans._duckdb import ALL_INCIDENTS, DESCENT_SQL, date_sql, money_sql
from beatline.plans._inputs import all_incidents, occurred_on, older_incidents, table

CITY = "Los Angeles"
REPORT_YEAR = 2015


def parse_incomes(incomes: DataFrame, city: str = CITY) -> DataFrame:
    """Typed incomes: integer income and whether the community belongs to the city."""
    return incomes.select("zip", "community", parse_money("income_raw").alias("income"),
                          F.col("community").contains(city).alias("in_city"))


def city_incomes(incomes: DataFrame, city: str = CITY) -> DataFrame:
    return parse_incomes(incomes, city).where(F.col("in_city")).drop("in_city")


def income_extremes(incomes: DataFrame, k: int = 3, highest: bool = True, city: str = CITY) -> DataFrame:
    """The k city income rows of highest (NULLs last) or lowest (NULLs first) income.

    Ties go to the lower ZIP, then the lower community; a ZIP on two rows may
    take two places.
    """
    inc = F.col("income").desc_nulls_last() if highest else F.col("income").asc_nulls_first()
    return top_k(city_incomes(incomes, city), [inc, F.col("zip").asc(), F.col("community").asc()], k,
                 rank_col="rank")


def zip_income_extremes(incomes: DataFrame, k: int = 3) -> DataFrame:
    hi = income_extremes(incomes, k, True).withColumn("tier", F.lit("highest"))
    lo = income_extremes(incomes, k, False).withColumn("tier", F.lit("lowest"))
    return hi.unionByName(lo).select("tier", F.col("rank").cast("int"), "zip", "community", "income")


def geocode_zips(geocodes: DataFrame) -> DataFrame:
    return geocodes.select("lat", "lon", zip5("zip_raw").alias("zip"))


def _victims(incidents: DataFrame) -> DataFrame:
    return incidents.where(is_known_descent("vict_descent"))


def _place_counts(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy("lat", "lon", *keys).agg(F.count(F.lit(1)).alias("n"))


def descent_by_income(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                      year: int = REPORT_YEAR, k: int = 3, highest: bool = True,
                      strategy: str | None = None) -> DataFrame:
    """Victims per descent, pooled over the k highest- or lowest-income city ZIP rows.

    ``strategy`` (a join hint) is put on the right side of every join; it
    changes the physical plan, never the rows.
    """
    zips = income_extremes(incomes, k, highest).select("zip")
    lookup = geocode_zips(geocodes).join(hinted(zips, strategy), "zip")
    victims = _victims(incidents).where(in_year(occurred_on(), year))
    places = _place_counts(victims, "vict_descent")
    joined = hinted_join(places, lookup, ["lat", "lon"], strategy)
    return (joined.groupBy(descent_label("vict_descent").alias("descent"))
                  .agg(F.sum("n").cast("long").alias("incident_count"))
                  .orderBy(F.col("incident_count").desc(), F.col("descent").asc_nulls_last()))


def descent_by_income_tiers(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                            year: int = REPORT_YEAR, k: int = 3, strategy: str | None = None) -> DataFrame:
    """Both tiers ('highest', 'lowest') in one pass: the chosen ZIPs carry their tier."""
    tiers = (income_extremes(incomes, k, True).select("zip", F.lit("highest").alias("tier"))
             .unionByName(income_extremes(incomes, k, False).select("zip", F.lit("lowest").alias("tier"))))
    lookup = geocode_zips(geocodes).join(hinted(tiers, strategy), "zip")
    victims = _victims(incidents).where(in_year(occurred_on(), year))
    joined = hinted_join(_place_counts(victims, "vict_descent"), lookup, ["lat", "lon"], strategy)
    return (joined.groupBy("tier", descent_label("vict_descent").alias("descent"))
                  .agg(F.sum("n").cast("long").alias("incident_count")))


def descent_high_income(incidents, geocodes, incomes, year: int = REPORT_YEAR, k: int = 3, strategy=None):
    return descent_by_income(incidents, geocodes, incomes, year, k, True, strategy)


def descent_low_income(incidents, geocodes, incomes, year: int = REPORT_YEAR, k: int = 3, strategy=None):
    return descent_by_income(incidents, geocodes, incomes, year, k, False, strategy)


def descent_income_extremes_by_year(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                                    k: int = 3) -> DataFrame:
    """For every occurrence year, victims per descent in both income tiers."""
    tiers = (income_extremes(incomes, k, True).select("zip", F.lit("highest").alias("tier"))
             .unionByName(income_extremes(incomes, k, False).select("zip", F.lit("lowest").alias("tier"))))
    lookup = geocode_zips(geocodes).join(tiers, "zip")
    victims = _victims(incidents).withColumn("year", F.year(occurred_on())).where(F.col("year").isNotNull())
    places = _place_counts(victims, "year", "vict_descent")
    joined = places.join(lookup, ["lat", "lon"])
    return (joined.groupBy("year", "tier", descent_label("vict_descent").alias("descent"))
                  .agg(F.sum("n").cast("long").alias("incident_count")))


def income_quintiles(incomes: DataFrame, buckets: int = 5) -> DataFrame:
    """City income rows split into near-equal income groups, 1 lowest.

    The income table has a few hundred rows whatever the number of incidents,
    so one ordered window over it is enough.
    """
    rows = city_incomes(incomes).where(F.col("income").isNotNull())
    w = Window.orderBy(F.col("income").asc(), F.col("zip").asc(), F.col("community").asc())
    return rows.select("zip", F.ntile(buckets).over(w).alias("quintile"))


def income_quintile_descent_mix(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    lookup = geocode_zips(geocodes).join(income_quintiles(incomes), "zip")
    places = _place_counts(_victims(incidents), "vict_descent")
    joined = places.join(lookup, ["lat", "lon"])
    return (joined.groupBy("quintile", descent_label("vict_descent").alias("descent"))
                  .agg(F.sum("n").cast("long").alias("victim_count")))


def firearm_by_income_quintile(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    lookup = geocode_zips(geocodes).join(income_quintiles(incomes), "zip")
    places = (incidents.groupBy("lat", "lon")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(is_firearm("weapon_used_cd")).alias("nf")))
    joined = places.join(lookup, ["lat", "lon"])
    out = joined.groupBy("quintile").agg(F.sum("n").cast("long").alias("incident_count"),
                                         F.sum("nf").cast("long").alias("firearm_count"))
    return out.withColumn("firearm_share", F.col("firearm_count") / F.col("incident_count"))


# ---- job entry points -----------------------------------------------------

def _geo(spark, base_dir):
    return table(spark, base_dir, "geocodes"), table(spark, base_dir, "incomes")


def parse_incomes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_incomes(table(spark, base_dir, "incomes"))


def zip_income_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_income_extremes(table(spark, base_dir, "incomes"))


def descent_high_income_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return descent_high_income(older_incidents(spark, base_dir), *_geo(spark, base_dir))


def descent_low_income_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return descent_low_income(older_incidents(spark, base_dir), *_geo(spark, base_dir))


def descent_income_extremes_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return descent_income_extremes_by_year(all_incidents(spark, base_dir), *_geo(spark, base_dir))


def income_quintile_descent_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return income_quintile_descent_mix(all_incidents(spark, base_dir), *_geo(spark, base_dir))


def firearm_by_income_quintile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return firearm_by_income_quintile(all_incidents(spark, base_dir), *_geo(spark, base_dir))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

def _income_rows_sql() -> str:
    return (f"(SELECT zip, community, {money_sql('income_raw')} AS income FROM incomes "
            f"WHERE contains(community, 'Los Angeles'))")


def _descent_tier_sql(highest: bool) -> str:
    order = "income DESC NULLS LAST" if highest else "income ASC NULLS FIRST"
    return f"""
WITH z AS (SELECT zip FROM {_income_rows_sql()} ORDER BY {order}, zip, community LIMIT 3),
     g AS (SELECT lat, lon, substr(zip_raw, 1, 5) AS zip FROM geocodes),
     v AS (SELECT lat, lon, vict_descent FROM incidents_2010s
           WHERE vict_descent IS NOT NULL AND vict_descent NOT IN ('', 'X')
             AND year({date_sql('date_occ')}) = 2015)
SELECT {DESCENT_SQL} AS descent, count(*) AS incident_count
FROM v JOIN g ON v.lat = g.lat AND v.lon = g.lon JOIN z ON g.zip = z.zip
GROUP BY 1
"""


DESCENT_HIGH_INCOME_SQL = _descent_tier_sql(True)
DESCENT_LOW_INCOME_SQL = _descent_tier_sql(False)

ZIP_INCOME_EXTREMES_SQL = f"""
SELECT 'highest' AS tier, CAST(row_number() OVER (ORDER BY income DESC NULLS LAST, zip, community) AS INTEGER) AS rank,
       zip, community, income FROM {_income_rows_sql()} QUALIFY rank <= 3
UNION ALL
SELECT 'lowest' AS tier, CAST(row_number() OVER (ORDER BY income ASC NULLS FIRST, zip, community) AS INTEGER) AS rank,
       zip, community, income FROM {_income_rows_sql()} QUALIFY rank <= 3
"""

PARSE_INCOMES_SQL = f"""
SELECT zip, community, {money_sql('income_raw')} AS income, contains(community, 'Los Angeles') AS in_city FROM incomes
"""

INCOME_QUINTILE_DESCENT_MIX_SQL = f"""
WITH q AS (SELECT zip, CAST(ntile(5) OVER (ORDER BY income, zip, community) AS INTEGER) AS quintile
           FROM {_income_rows_sql()} WHERE income IS NOT NULL),
     g AS (SELECT lat, lon, substr(zip_raw, 1, 5) AS zip FROM geocodes)
SELECT quintile, {DESCENT_SQL} AS descent, count(*) AS victim_count
FROM {ALL_INCIDENTS} v JOIN g ON v.lat = g.lat AND v.lon = g.lon JOIN q ON g.zip = q.zip
WHERE vict_descent IS NOT NULL AND vict_descent NOT IN ('', 'X')
GROUP BY 1, 2
"""

DESCENT_INCOME_EXTREMES_BY_YEAR_SQL = f"""
WITH t AS (SELECT zip, 'highest' AS tier FROM (SELECT zip FROM {_income_rows_sql()}
                                               ORDER BY income DESC NULLS LAST, zip, community LIMIT 3)
           UNION ALL
           SELECT zip, 'lowest' FROM (SELECT zip FROM {_income_rows_sql()}
                                      ORDER BY income ASC NULLS FIRST, zip, community LIMIT 3)),
     g AS (SELECT lat, lon, substr(zip_raw, 1, 5) AS zip FROM geocodes),
     v AS (SELECT lat, lon, vict_descent, CAST(year({date_sql('date_occ')}) AS INTEGER) AS year FROM {ALL_INCIDENTS}
           WHERE vict_descent IS NOT NULL AND vict_descent NOT IN ('', 'X'))
SELECT year, tier, {DESCENT_SQL} AS descent, count(*) AS incident_count
FROM v JOIN g ON v.lat = g.lat AND v.lon = g.lon JOIN t ON g.zip = t.zip
WHERE year IS NOT NULL GROUP BY 1, 2, 3
"""

FIREARM_BY_INCOME_QUINTILE_SQL = f"""
WITH q AS (SELECT zip, CAST(ntile(5) OVER (ORDER BY income, zip, community) AS INTEGER) AS quintile
           FROM {_income_rows_sql()} WHERE income IS NOT NULL),
     g AS (SELECT lat, lon, substr(zip_raw, 1, 5) AS zip FROM geocodes)
SELECT quintile, count(*) AS incident_count, count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) AS firearm_count,
       count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) / count(*) AS firearm_share
FROM {ALL_INCIDENTS} v JOIN g ON v.lat = g.lat AND v.lon = g.lon JOIN q ON g.zip = q.zip
GROUP BY 1
"""

DESCENT_BY_STRATEGY_SQL = " UNION ALL ".join(
    f"SELECT '{strategy}' AS strategy, '{tier}' AS tier, descent, incident_count FROM ({sql})"
    for strategy in ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")
    for tier, sql in (("highest", DESCENT_HIGH_INCOME_SQL), ("lowest", DESCENT_LOW_INCOME_SQL)))
