"""The income and station reports under each join strategy.

Every strategy must give the same rows; only the physical join changes
(broadcast hash, sort-merge, shuffled hash, nested loop). ``profile_strategies``
also records each strategy's physical plan and wall time.
"""

from __future__ import annotations

import contextlib
import io
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import JOIN_STRATEGIES
from beatline.plans._inputs import all_incidents, older_incidents, table
from beatline.plans.income import descent_by_income_tiers
from beatline.plans.stations import distance_summary_by_year_and_division, station_distance_pairs
from beatline.workspace import fresh_dir

SITES = ("assigned", "nearest")


def descent_by_strategy(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                        strategies=JOIN_STRATEGIES, year: int = 2015, k: int = 3) -> DataFrame:
    """Both income tiers under each strategy; per strategy one pass serves both tiers."""
    parts = [
        descent_by_income_tiers(incidents, geocodes, incomes, year, k, strategy)
        .select(F.lit(strategy).alias("strategy"), "tier", "descent", "incident_count")
        for strategy in strategies
    ]
    return _union(parts)


def distance_by_strategy(incidents: DataFrame, stations: DataFrame, strategies=JOIN_STRATEGIES) -> DataFrame:
    """The four station reports under each strategy; each pairing is aggregated both ways at once."""
    parts = []
    for strategy in strategies:
        for site in SITES:
            paired = station_distance_pairs(incidents, stations, site=site, strategy=strategy)
            parts.append(distance_summary_by_year_and_division(paired).select(
                F.lit(strategy).alias("strategy"), F.lit(site).alias("site"), "grouping", "group_value",
                "avg_distance_km", "incident_count"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def physical_plan(df: DataFrame) -> str:
    """The formatted physical plan text of ``df``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def run_strategies(spark: SparkSession, build: Callable[[str], DataFrame],
                   strategies=JOIN_STRATEGIES) -> tuple[DataFrame, DataFrame]:
    """Run ``build(strategy)`` for each strategy: (all rows, one record per strategy).

    The reports are a few rows, so they are fetched, which computes every column.
    A record holds the wall time of that run and the plan that adaptive
    execution ended with.
    """
    rows, records, schema = [], [], None
    for strategy in strategies:
        df = build(strategy)
        start = time.perf_counter()
        found = df.collect()
        seconds = time.perf_counter() - start
        rows, schema = rows + found, df.schema
        records.append((strategy, len(found), seconds, physical_plan(df)))
    return spark.createDataFrame(rows, schema), spark.createDataFrame(
        records, "strategy string, result_rows long, wall_seconds double, plan string")


def profile_strategies(build: Callable[[str], DataFrame], strategies=JOIN_STRATEGIES) -> DataFrame:
    """Rows, final physical plan and wall time of ``build(strategy)`` for each strategy."""
    return run_strategies(SparkSession.active(), build, strategies)[1]


# ---- job entry points -----------------------------------------------------

def _recorded(spark: SparkSession, name: str, build: Callable[[str], DataFrame]) -> DataFrame:
    """The rows of all strategies; their plans and times are written under the shared checkpoint folder."""
    rows, records = run_strategies(spark, build)
    records.write.json(fresh_dir(spark, name))
    return rows


def descent_by_strategy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    inc, geo, incomes = (older_incidents(spark, base_dir), table(spark, base_dir, "geocodes"),
                         table(spark, base_dir, "incomes"))
    return _recorded(spark, "descent_strategies", lambda s: descent_by_strategy(inc, geo, incomes, strategies=(s,)))


def distance_by_strategy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    inc, st = all_incidents(spark, base_dir), table(spark, base_dir, "stations")
    return _recorded(spark, "distance_strategies", lambda s: distance_by_strategy(inc, st, strategies=(s,)))


def descent_strategy_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical plan and wall time of the income reports under each join strategy."""
    inc, geo, incomes = (older_incidents(spark, base_dir), table(spark, base_dir, "geocodes"),
                         table(spark, base_dir, "incomes"))
    return profile_strategies(lambda s: descent_by_strategy(inc, geo, incomes, strategies=(s,)))


def distance_strategy_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical plan and wall time of the station reports under each join strategy."""
    inc, st = all_incidents(spark, base_dir), table(spark, base_dir, "stations")
    return profile_strategies(lambda s: distance_by_strategy(inc, st, strategies=(s,)))
