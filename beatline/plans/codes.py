"""Code reports: crime codes, premises, modus-operandi codes, victims, weapons, outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import (
    age_band, descent_label, is_firearm, is_known_descent, parse_int, weapon_category,
)
from beatline.functions.parsing import WHITE_SPACE
from beatline.operators import top_k, top_k_per_group
from beatline.plans._duckdb import ALL_INCIDENTS, DESCENT_SQL, date_sql, int_sql
from beatline.plans._inputs import all_incidents, occurred_on

ARREST_STATUSES = ("AA", "JA")


def _mocode_list(c="mocodes"):
    """Codes of a row: split on runs of spaces, empty pieces dropped; NULL gives none."""
    return F.array_remove(F.split(F.coalesce(F.col(c), F.lit("")), " +"), "")


def _code_lists(incidents: DataFrame, distinct_codes: bool) -> DataFrame:
    """Distinct code lists with the number of rows carrying each (``c``, ``n``).

    Codes come in recurring bundles, so identical lists collapse map-side and
    all later expansion is done once per distinct list instead of once per row.
    """
    codes = _mocode_list()
    if distinct_codes:
        codes = F.array_sort(F.array_distinct(codes))
    return (incidents.select(codes.alias("c")).where(F.size("c") > 0)
                     .groupBy("c").agg(F.count(F.lit(1)).alias("n")))


def mocode_frequencies(incidents: DataFrame) -> DataFrame:
    """Occurrences of each code and rows containing it.

    Each code occurrence is one exploded entry; it also counts for the row
    when it is the code's first position in that row, so no row identity is
    needed and repeated codes within a row count once for incident_count.
    """
    entries = _code_lists(incidents, distinct_codes=False).select(
        "c", "n", F.posexplode("c").alias("pos", "mocode"))
    first = F.array_position("c", F.col("mocode")) == F.col("pos") + 1
    return entries.groupBy("mocode").agg(
        F.sum("n").cast("long").alias("code_count"),
        F.sum(F.when(first, F.col("n")).otherwise(0)).cast("long").alias("incident_count"))


def mocode_pairs(incidents: DataFrame, min_rows: int = 50) -> DataFrame:
    """Pairs of distinct codes recorded on the same row, kept when on >= ``min_rows`` rows.

    Pairs are formed inside each distinct code list (at most 13 codes, so at
    most 78 pairs) and weighted by the number of rows carrying that list.
    """
    lists = _code_lists(incidents, distinct_codes=True).where(F.size("c") >= 2)
    firsts = lists.select("c", "n", F.posexplode("c").alias("i", "code_a"))
    pairs = firsts.select("code_a", "n", F.explode(F.slice("c", F.col("i") + 2, F.size("c"))).alias("code_b"))
    out = pairs.groupBy("code_a", "code_b").agg(F.sum("n").cast("long").alias("pair_count"))
    return out.where(F.col("pair_count") >= min_rows)


def crime_code_slots(incidents: DataFrame) -> DataFrame:
    slots = incidents.select(F.explode(F.array(*[
        F.struct(F.col(f"crm_cd_{i}").alias("code"), F.lit(i == 1).alias("first"))
        for i in range(1, 5)])).alias("s")).select("s.*").where(F.col("code").isNotNull())
    out = slots.groupBy("code").agg(F.count(F.lit(1)).alias("total_count"),
                                    F.count_if("first").alias("slot1_count"))
    return out.withColumn("secondary_count", F.col("total_count") - F.col("slot1_count"))


def top_crimes_per_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    rows = incidents.where(F.col("area").isNotNull() & F.col("crm_cd").isNotNull())
    counts = rows.groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("incident_count"))
    top = top_k_per_group(counts, ["area"], [F.col("incident_count").desc(), F.col("crm_cd").asc()], k)
    desc_counts = (incidents.where(F.col("crm_cd").isNotNull() & F.col("crm_cd_desc").isNotNull())
                   .groupBy("crm_cd", "crm_cd_desc").agg(F.count(F.lit(1)).alias("n")))
    best_desc = desc_counts.groupBy("crm_cd").agg(
        F.min_by("crm_cd_desc", F.struct((-F.col("n")).alias("neg_n"), F.col("crm_cd_desc"))).alias("description"))
    return (top.join(best_desc, "crm_cd", "left")
               .select("area", "crm_cd", "description", "incident_count", "rank"))


def top_premises_per_area(incidents: DataFrame, k: int = 5) -> DataFrame:
    rows = incidents.where(F.col("area").isNotNull() & F.col("premis_desc").isNotNull())
    counts = rows.groupBy("area", F.col("premis_desc").alias("premise")).agg(
        F.count(F.lit(1)).alias("incident_count"))
    return top_k_per_group(counts, ["area"], [F.col("incident_count").desc(), F.col("premise").asc()], k)


def normalised_street(c: str):
    """Street text trimmed of white space, inner runs of spaces collapsed to one, upper-cased."""
    return F.upper(F.regexp_replace(F.btrim(F.col(c), F.lit(WHITE_SPACE)), " {2,}", " "))


def has_text(c: str):
    """True when the text holds a non-white-space character (so it stays non-empty once trimmed).

    Filtering on the raw column keeps the normalisation from being evaluated
    again inside the filter.
    """
    return F.col(c).rlike(r"\S")


def top_addresses(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with most rows after trimming, collapsing spaces and upper-casing."""
    counts = (incidents.where(has_text("location"))
              .select(normalised_street("location").alias("address"))
              .groupBy("address").agg(F.count(F.lit(1)).alias("incident_count")))
    return top_k(counts, [F.col("incident_count").desc(), F.col("address").asc()], k, rank_col="rank")


def top_intersections(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The k (location, cross street) pairs with most rows, both normalised like addresses.

    Rows without a cross street (NULL or blank) are not at an intersection and
    are left out. Ties go to the pair that sorts first.
    """
    pairs = (incidents.where(has_text("location") & has_text("cross_street"))
             .select(normalised_street("location").alias("location"),
                     normalised_street("cross_street").alias("cross_street"))
             .groupBy("location", "cross_street").agg(F.count(F.lit(1)).alias("incident_count")))
    return top_k(pairs, [F.col("incident_count").desc(), F.col("location"), F.col("cross_street")], k,
                 rank_col="rank")


def victim_sex_by_crime(incidents: DataFrame) -> DataFrame:
    counts = (incidents.where(F.col("crm_cd").isNotNull())
              .groupBy("crm_cd", F.col("vict_sex").alias("sex")).agg(F.count(F.lit(1)).alias("victim_count")))
    totals = counts.groupBy("crm_cd").agg(F.sum("victim_count").alias("__total"))
    return (counts.join(totals, "crm_cd")
                  .select("crm_cd", "sex", "victim_count",
                          (F.col("victim_count") / F.col("__total")).alias("share_of_code")))


def victim_age_bands_by_descent(incidents: DataFrame) -> DataFrame:
    rows = (incidents.where(is_known_descent("vict_descent"))
            .withColumn("__age", parse_int("vict_age")).where(F.col("__age") >= 1))
    return (rows.groupBy(descent_label("vict_descent").alias("descent"), age_band("__age").alias("age_band"))
                .agg(F.count(F.lit(1)).alias("victim_count")))


def case_status_by_crime(incidents: DataFrame) -> DataFrame:
    """Rows per (crime code, case status) and the status's share of the code's rows.

    Status is taken as stored (NULL is its own status); rows without a crime
    code are left out.
    """
    counts = (incidents.where(F.col("crm_cd").isNotNull())
              .groupBy("crm_cd", "status").agg(F.count(F.lit(1)).alias("incident_count")))
    totals = counts.groupBy("crm_cd").agg(F.sum("incident_count").alias("__total"))
    return (counts.join(totals, "crm_cd")
                  .select("crm_cd", "status", "incident_count",
                          (F.col("incident_count") / F.col("__total")).alias("share_of_code")))


def descent_by_year(incidents: DataFrame) -> DataFrame:
    rows = (incidents.where(is_known_descent("vict_descent"))
            .withColumn("year", F.year(occurred_on())).where(F.col("year").isNotNull()))
    return (rows.groupBy("year", descent_label("vict_descent").alias("descent"))
                .agg(F.count(F.lit(1)).alias("victim_count")))


def weapon_category_by_area(incidents: DataFrame) -> DataFrame:
    return (incidents.groupBy("area", weapon_category("weapon_used_cd").alias("category"))
                     .agg(F.count(F.lit(1)).alias("incident_count")))


def _area_year(incidents: DataFrame) -> DataFrame:
    return (incidents.where(F.col("area").isNotNull())
                     .withColumn("year", F.year(occurred_on())).where(F.col("year").isNotNull()))


def firearm_share_by_area_year(incidents: DataFrame) -> DataFrame:
    out = _area_year(incidents).groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(is_firearm("weapon_used_cd")).alias("firearm_count"))
    return out.withColumn("firearm_share", F.col("firearm_count") / F.col("incident_count"))


def arrest_rate_by_area_year(incidents: DataFrame) -> DataFrame:
    out = _area_year(incidents).groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(F.col("status").isin(*ARREST_STATUSES)).alias("arrest_count"))
    return out.withColumn("arrest_share", F.col("arrest_count") / F.col("incident_count"))


# ---- job entry points -----------------------------------------------------

def mocode_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mocode_frequencies(all_incidents(spark, base_dir))


def mocode_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mocode_pairs(all_incidents(spark, base_dir))


def crime_code_slots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crime_code_slots(all_incidents(spark, base_dir))


def top_crimes_per_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_crimes_per_area(all_incidents(spark, base_dir))


def top_premises_per_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_premises_per_area(all_incidents(spark, base_dir))


def top_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_addresses(all_incidents(spark, base_dir))


def top_intersections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_intersections(all_incidents(spark, base_dir))


def victim_sex_by_crime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return victim_sex_by_crime(all_incidents(spark, base_dir))


def victim_age_bands_by_descent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return victim_age_bands_by_descent(all_incidents(spark, base_dir))


def case_status_by_crime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return case_status_by_crime(all_incidents(spark, base_dir))


def descent_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return descent_by_year(all_incidents(spark, base_dir))


def weapon_category_by_area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weapon_category_by_area(all_incidents(spark, base_dir))


def firearm_share_by_area_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return firearm_share_by_area_year(all_incidents(spark, base_dir))


def arrest_rate_by_area_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrest_rate_by_area_year(all_incidents(spark, base_dir))


# ---- reference SQL (DuckDB, over the tables as views) ---------------------

MOCODE_FREQUENCIES_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, unnest(regexp_split_to_array(mocodes, ' +')) AS mocode
           FROM {ALL_INCIDENTS} WHERE mocodes IS NOT NULL)
SELECT mocode, count(*) AS code_count, count(DISTINCT rid) AS incident_count FROM c WHERE mocode <> '' GROUP BY 1
"""

TOP_ADDRESSES_SQL = f"""
SELECT address, incident_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT address, count(*) AS incident_count,
         row_number() OVER (ORDER BY count(*) DESC, address) AS rank
  FROM (SELECT upper(regexp_replace(regexp_replace(location, '^\\s+|\\s+$', '', 'g'), ' +', ' ', 'g')) AS address
        FROM {ALL_INCIDENTS})
  WHERE address IS NOT NULL AND address <> '' GROUP BY 1)
WHERE rank <= 20
"""

FIREARM_SHARE_BY_AREA_YEAR_SQL = f"""
SELECT area, year, count(*) AS incident_count, count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) AS firearm_count,
       count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) / count(*) AS firearm_share
FROM (SELECT *, CAST(year({date_sql('date_occ')}) AS INTEGER) AS year FROM {ALL_INCIDENTS})
WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
"""

ARREST_RATE_BY_AREA_YEAR_SQL = f"""
SELECT area, year, count(*) AS incident_count, count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrest_count,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*) AS arrest_share
FROM (SELECT *, CAST(year({date_sql('date_occ')}) AS INTEGER) AS year FROM {ALL_INCIDENTS})
WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
"""

DESCENT_BY_YEAR_SQL = f"""
SELECT CAST(year({date_sql('date_occ')}) AS INTEGER) AS year, {DESCENT_SQL} AS descent, count(*) AS victim_count
FROM {ALL_INCIDENTS}
WHERE vict_descent IS NOT NULL AND vict_descent NOT IN ('', 'X') AND {date_sql('date_occ')} IS NOT NULL
GROUP BY 1, 2
"""

CRIME_CODE_SLOTS_SQL = f"""
WITH s AS (SELECT crm_cd_1 AS code, 1 AS first FROM {ALL_INCIDENTS} UNION ALL
           SELECT crm_cd_2, 0 FROM {ALL_INCIDENTS} UNION ALL
           SELECT crm_cd_3, 0 FROM {ALL_INCIDENTS} UNION ALL
           SELECT crm_cd_4, 0 FROM {ALL_INCIDENTS})
SELECT code, count(*) AS total_count, CAST(sum(first) AS BIGINT) AS slot1_count,
       count(*) - CAST(sum(first) AS BIGINT) AS secondary_count
FROM s WHERE code IS NOT NULL GROUP BY 1
"""

TOP_PREMISES_PER_AREA_SQL = f"""
SELECT area, premise, incident_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT area, premis_desc AS premise, count(*) AS incident_count,
         row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, premis_desc) AS rank
  FROM {ALL_INCIDENTS} WHERE area IS NOT NULL AND premis_desc IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5
"""

TOP_CRIMES_PER_AREA_SQL = f"""
WITH d AS (SELECT crm_cd, crm_cd_desc, count(*) AS n FROM {ALL_INCIDENTS}
           WHERE crm_cd IS NOT NULL AND crm_cd_desc IS NOT NULL GROUP BY 1, 2),
     best AS (SELECT crm_cd, crm_cd_desc AS description FROM (
                SELECT *, row_number() OVER (PARTITION BY crm_cd ORDER BY n DESC, crm_cd_desc) AS k FROM d) WHERE k = 1),
     c AS (SELECT area, crm_cd, count(*) AS incident_count,
                  row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, crm_cd) AS rank
           FROM {ALL_INCIDENTS} WHERE area IS NOT NULL AND crm_cd IS NOT NULL GROUP BY 1, 2)
SELECT c.area, c.crm_cd, best.description, c.incident_count, CAST(c.rank AS INTEGER) AS rank
FROM c LEFT JOIN best USING (crm_cd) WHERE c.rank <= 3
"""

VICTIM_SEX_BY_CRIME_SQL = f"""
SELECT crm_cd, vict_sex AS sex, count(*) AS victim_count,
       count(*) / sum(count(*)) OVER (PARTITION BY crm_cd) AS share_of_code
FROM {ALL_INCIDENTS} WHERE crm_cd IS NOT NULL GROUP BY 1, 2
"""

VICTIM_AGE_BANDS_BY_DESCENT_SQL = f"""
SELECT {DESCENT_SQL} AS descent,
       CASE WHEN age <= 17 THEN '1-17' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS victim_count
FROM (SELECT vict_descent, {int_sql('vict_age')} AS age FROM {ALL_INCIDENTS})
WHERE age >= 1 AND vict_descent IS NOT NULL AND vict_descent NOT IN ('', 'X') GROUP BY 1, 2
"""

WEAPON_CATEGORY_BY_AREA_SQL = f"""
SELECT area, CASE WHEN weapon_used_cd IS NULL THEN 'none' WHEN weapon_used_cd LIKE '1%' THEN 'firearm'
                  WHEN weapon_used_cd LIKE '2%' THEN 'blade' WHEN weapon_used_cd LIKE '3%' THEN 'blunt'
                  WHEN weapon_used_cd LIKE '4%' THEN 'bodily_force' WHEN weapon_used_cd LIKE '5%' THEN 'other'
                  ELSE 'unknown' END AS category, count(*) AS incident_count
FROM {ALL_INCIDENTS} GROUP BY 1, 2
"""

MOCODE_PAIRS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, mocodes FROM {ALL_INCIDENTS} WHERE mocodes IS NOT NULL),
     c AS (SELECT DISTINCT rid, code FROM (SELECT rid, unnest(regexp_split_to_array(mocodes, ' +')) AS code FROM r)
           WHERE code <> '')
SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_count
FROM c a JOIN c b ON a.rid = b.rid AND a.code < b.code GROUP BY 1, 2 HAVING count(*) >= 50
"""

FIREARM_COUNTS_BY_AREA_YEAR_SQL = f"""
SELECT area, year, count(*) AS incident_count, count(*) FILTER (WHERE starts_with(weapon_used_cd, '1')) AS firearm_count
FROM (SELECT *, CAST(year({date_sql('date_occ')}) AS INTEGER) AS year FROM {ALL_INCIDENTS})
WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
"""

TOP_INTERSECTIONS_SQL = f"""
SELECT location, cross_street, incident_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT location, cross_street, count(*) AS incident_count,
         row_number() OVER (ORDER BY count(*) DESC, location, cross_street) AS rank
  FROM (SELECT upper(regexp_replace(regexp_replace(location, '^\\s+|\\s+$', '', 'g'), ' +', ' ', 'g')) AS location,
               upper(regexp_replace(regexp_replace(cross_street, '^\\s+|\\s+$', '', 'g'), ' +', ' ', 'g')) AS cross_street
        FROM {ALL_INCIDENTS})
  WHERE location <> '' AND cross_street <> '' GROUP BY 1, 2)
WHERE rank <= 20
"""

CASE_STATUS_BY_CRIME_SQL = f"""
SELECT crm_cd, status, count(*) AS incident_count, count(*) / sum(count(*)) OVER (PARTITION BY crm_cd) AS share_of_code
FROM {ALL_INCIDENTS} WHERE crm_cd IS NOT NULL GROUP BY 1, 2
"""
