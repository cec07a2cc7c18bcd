"""Exact nearest-neighbour search among points that grow with the data.

The points lie in square cells, which lie in larger cells, and so on. The search
goes from large cells to small ones. For each place it keeps the cells that could
hold its nearest point: those no farther away than the nearest point known so
far, as each cell brings one of its points along. Few cells stay at each level,
wherever the place lies, so the work follows the number of places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions import haversine_km
from beatline.functions.geo import EARTH_RADIUS_KM

#: Side of the smallest cells in degrees. Each larger cell has SPLIT times the side of the one inside it.
SMALLEST, SPLIT, LEVELS = 0.0005, 8, 6
#: Distances that differ by less, in km, are equal; bounds are widened by as much again for rounding.
TIE_KM = 1e-6


def _cell(coordinate: str, level: int) -> Column:
    """Number of the cell in one direction; a cell of one level holds whole cells of the level below."""
    return F.floor(F.floor(F.col(coordinate) / SMALLEST) / SPLIT ** level)


def _least_km(level: int) -> Column:
    """No point of the cell (y, x) is nearer to (lat, lon) than this."""
    side = SMALLEST * SPLIT ** level
    low, high = F.col("y") * side, (F.col("y") + 1) * side
    up = F.greatest(low - F.col("lat"), F.col("lat") - high, F.lit(0.0))
    across = F.abs(F.col("lon") - (F.col("x") + 0.5) * side)
    across = F.greatest(F.least(across, 360 - across) - side / 2, F.lit(0.0))
    # the widest parallel of the cell's ends is the shorter of both
    narrow = F.greatest(F.least(F.cos(F.radians(low)), F.cos(F.radians(high))), F.lit(0.0))
    a = (F.pow(F.sin(F.radians(F.least(up, F.lit(180.0))) / 2), 2)
         + F.cos(F.radians("lat")) * narrow * F.pow(F.sin(F.radians(across) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def nearest_value(places: DataFrame, points: DataFrame, value: str) -> DataFrame:
    """Each of ``places`` with the ``value`` of its nearest point and ``distance_km``, however far.

    ``places`` have distinct, non-null (lat, lon), ``points`` non-null (lat, lon)
    in degrees. Of points at an equal distance, the least value wins. Without
    points the result is empty.
    """
    columns = places.columns
    # text keys, as Spark normalises floating-point keys anew for each operator and then shuffles again
    found = places.withColumn("__place", F.concat_ws(",", "lat", "lon"))
    by_place = Window.partitionBy("__place")
    # at most two by three of the largest cells cover the earth
    found = found.withColumn("y", F.explode(F.sequence(F.lit(-1), F.lit(0)))).withColumn(
        "x", F.explode(F.sequence(F.lit(-2), F.lit(1))))
    for level in range(LEVELS - 1, -1, -1):
        cells = points.groupBy(_cell("lat", level).alias("__y"), _cell("lon", level).alias("__x")).agg(
            F.min(F.struct("lat", "lon")).alias("__one")).withColumns({
                "y": F.floor(F.col("__y") / SPLIT), "x": F.floor(F.col("__x") / SPLIT)})
        inner = found.join(cells, ["y", "x"]).drop("y", "x").withColumnsRenamed({"__y": "y", "__x": "x"})
        known = F.min(haversine_km("lat", "lon", "__one.lat", "__one.lon")).over(by_place)
        found = inner.withColumn("__known", known).where(_least_km(level) <= F.col("__known") + 2 * TIE_KM).drop("__one", "__known")
    last = points.select(_cell("lat", 0).alias("y"), _cell("lon", 0).alias("x"), F.col("lat").alias("__lat"),
                         F.col("lon").alias("__lon"), value)
    near = (found.join(last, ["y", "x"]).withColumn("distance_km", haversine_km("lat", "lon", "__lat", "__lon"))
            .withColumn("__least", F.min("distance_km").over(by_place)).where(F.col("distance_km") < F.col("__least") + TIE_KM))
    best = near.groupBy("__place").agg(*(F.first(c).alias(c) for c in columns), F.min(value).alias(value),
                                       F.min("__least").alias("distance_km"))
    return best.drop("__place")
