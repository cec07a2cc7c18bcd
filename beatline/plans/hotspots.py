"""Firearm hotspot centres by k-means, started from the station positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.operators.kmeans import kmeans_fixed_rounds
from beatline.plans._inputs import all_incidents, table
from beatline.plans.stations import firearm_located

ROUNDS = 20


def kmeans_firearm_hotspots(incidents: DataFrame, stations: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One centre per station (labelled by its area), moved for ``rounds`` rounds."""
    starts = stations.select("area", "y", "x").collect()
    start = [(int(r["area"]), float(r["y"]), float(r["x"])) for r in starts]
    points = firearm_located(incidents).select("lat", "lon")
    _, result = kmeans_fixed_rounds(points, start, rounds)
    return result


def kmeans_firearm_hotspots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kmeans_firearm_hotspots(all_incidents(spark, base_dir), table(spark, base_dir, "stations"))
