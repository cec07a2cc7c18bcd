"""Lloyd's k-means on planar points with fixed starting centres and a fixed round count.

Points are first collapsed to distinct coordinates with a weight, so repeated
places cost one row. Each round is one distributed aggregate: every point
picks its centre from a small literal array (ties to the lower label), and the
new centres are weighted means per label. Only the k centres (a bounded list)
travel to the driver between rounds, as in Spark ML's own k-means.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _assign(points: DataFrame, centres: list[tuple[int, float, float]]) -> DataFrame:
    """Label of the nearest centre per point; ties go to the lower label.

    The centres of a round are literals, so the choice is one ``array_min``
    over (squared distance, label) structs, compiled with the rest of the stage.
    """
    py, px = F.col("py"), F.col("px")
    candidates = [F.struct((F.pow(py - F.lit(cy), 2) + F.pow(px - F.lit(cx), 2)).alias("d"), F.lit(lbl).alias("label"))
                  for lbl, cy, cx in centres]
    return points.withColumn("label", F.array_min(F.array(*candidates))["label"])


def kmeans_fixed_rounds(points: DataFrame, start: list[tuple[int, float, float]], rounds: int,
                        y: str = "lat", x: str = "lon") -> tuple[list[tuple[int, float, float]], DataFrame]:
    """Run exactly ``rounds`` rounds (assign, then move) from ``start`` (label, y, x) centres.

    Returns the final centres and a DataFrame (cluster, center_lat, center_lon,
    member_count), where member_count is the number of points assigned in the
    last round. A centre without points keeps its position.
    """
    weighted = (points.groupBy(F.col(y).alias("py"), F.col(x).alias("px"))
                      .agg(F.count(F.lit(1)).alias("w"))
                      .persist(StorageLevel.MEMORY_AND_DISK))
    centres = sorted(start)
    counts: dict[int, int] = {}
    try:
        for _ in range(rounds):
            sums = (_assign(weighted, centres).groupBy("label")
                    .agg(F.sum(F.col("w") * F.col("py")).alias("sy"),
                         F.sum(F.col("w") * F.col("px")).alias("sx"),
                         F.sum("w").alias("n"))
                    .collect())
            moved = {r["label"]: (r["sy"] / r["n"], r["sx"] / r["n"]) for r in sums}
            counts = {r["label"]: int(r["n"]) for r in sums}
            centres = [(lbl, *moved.get(lbl, (cy, cx))) for lbl, cy, cx in centres]
    finally:
        weighted.unpersist()
    result = points.sparkSession.createDataFrame(
        [(lbl, cy, cx, counts.get(lbl, 0)) for lbl, cy, cx in centres],
        "cluster int, center_lat double, center_lon double, member_count bigint")
    return centres, result
