"""Nearest-site search: for each point (or each key), the site(s) at least distance.

The nearest site depends only on a point's coordinates, so the search runs on
distinct places, not rows:

1. distinct (lat, lon) places of the points (map-side de-duplicated);
2. every place paired with every site (the planner's choice, or the forced
   strategy), distance computed in generated code;
3. the least distance per place (a window over each place's site pairs, which
   keeps the partitioning that made the places distinct) and the sites at
   exactly that distance (ties all kept);
4. rows joined back to their place's nearest sites - an equi-join the planner broadcasts when the place table is small and splits
   on skewed (busy) places otherwise.

With ``key``, the least distance is then taken over all rows sharing the key,
and only the (row, site) pairs at that distance survive.
Sites with a NULL coordinate are never nearest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions import haversine_km
from beatline.operators.joins import hinted


def _site_frame(sites: DataFrame, site_lat: str, site_lon: str, site_cols: Mapping[str, str]) -> DataFrame:
    return sites.select(
        F.col(site_lat).alias("__s_lat"), F.col(site_lon).alias("__s_lon"),
        *[F.col(src).alias(dst) for dst, src in site_cols.items()],
    )


def site_distances(points: DataFrame, sites: DataFrame, *, site_lat: str, site_lon: str,
                   site_cols: Mapping[str, str], lat: str = "lat", lon: str = "lon",
                   distance_col: str = "distance_km", strategy: str | None = None) -> DataFrame:
    """Every point paired with every site, with the distance between them.

    Without a strategy the planner decides by the size of the site table; a
    forced one is passed to it as a hint.
    """
    s = _site_frame(sites, site_lat, site_lon, site_cols)
    s = s if strategy is None else hinted(s, strategy)
    return (points.crossJoin(s)
                  .withColumn(distance_col, haversine_km(lat, lon, "__s_lat", "__s_lon"))
                  .drop("__s_lat", "__s_lon"))


def _null_safe_on(left: DataFrame, right: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str]):
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def keep_key_minima(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the least non-NULL ``value`` of their key (NULL keys grouped).

    The minimum is a partial + final hash aggregate; the join back is an
    equi-join the planner can broadcast or split on skewed keys.
    """
    renamed = [f"__key{i}" for i in range(len(key))]
    mins = (df.groupBy(*key).agg(F.min(value).alias("__min"))
              .where(F.col("__min").isNotNull())
              .select(*[F.col(k).alias(r) for k, r in zip(key, renamed)], "__min"))
    joined = df.join(mins, _null_safe_on(df, mins, key, renamed), "inner").drop(*renamed)
    return joined.where(F.col(value) == F.col("__min")).drop("__min")


def nearest_per_place(places: DataFrame, sites: DataFrame, *, site_lat: str, site_lon: str,
                      site_cols: Mapping[str, str], lat: str = "lat", lon: str = "lon",
                      distance_col: str = "distance_km", strategy: str | None = None,
                      by: Sequence[str] | None = None) -> DataFrame:
    """For distinct, located places: every site at the place's least distance.

    ``by`` names the columns that tell places apart, by default the coordinates.
    """
    by = by or (lat, lon)
    located_sites = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
    pairs = site_distances(places, located_sites, site_lat=site_lat, site_lon=site_lon,
                           site_cols=site_cols, lat=lat, lon=lon, distance_col=distance_col,
                           strategy=strategy)
    # Places are distinct, so each window holds exactly one place's site
    # pairs: its size is bounded by the site count, never by the data.
    w = Window.partitionBy(*by)
    return (pairs.withColumn("__min", F.min(distance_col).over(w))
                 .where(F.col(distance_col) == F.col("__min")).drop("__min"))


def nearest_sites(points: DataFrame, sites: DataFrame, *, site_lat: str, site_lon: str,
                  site_cols: Mapping[str, str], key: Sequence[str] | None = None,
                  lat: str = "lat", lon: str = "lon", distance_col: str = "distance_km",
                  strategy: str | None = None) -> DataFrame:
    """Points joined to their nearest site(s).

    ``key=None`` decides per point row; with ``key`` the least distance is taken
    over all rows sharing the key and all sites, and only (row, site) pairs at
    that distance survive (rows of the key that are farther disappear).
    Output: the point columns, ``site_cols`` and ``distance_col``.
    """
    point_cols = list(points.columns)
    # Spark normalises floating-point keys anew in each operator and then does not
    # see that rows are already partitioned by them; one text key avoids that.
    place = F.concat_ws(",", F.col(lat) + F.lit(0.0), F.col(lon) + F.lit(0.0))
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    places = (points.where(located).groupBy(place.alias("__place"))
                    .agg(F.first(lat).alias(lat), F.first(lon).alias(lon)))
    hits = nearest_per_place(places, sites, site_lat=site_lat, site_lon=site_lon, site_cols=site_cols,
                             lat=lat, lon=lon, distance_col=distance_col, strategy=strategy, by=["__place"])
    rows = points.where(located).withColumn("__place", place).join(hits.drop(lat, lon), "__place", "inner").select(*point_cols, *site_cols.keys(), distance_col)
    if key is not None:
        rows = keep_key_minima(rows, list(key), distance_col)
    return rows
