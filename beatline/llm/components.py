"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long).

    ``component`` is the smallest node reachable. Alternates two steps until
    nothing changes: every node sends its larger neighbours, then its smaller
    ones, to the smallest neighbour it knows. Paths shorten to stars in a few
    rounds, also long chains. The minimum per node is pre-aggregated and
    written before the edges join it, so that adaptive execution can split a
    node with very many edges. Edges with a null end and loops are ignored.
    """
    current = written(_larger_first(edges), "component-edges")
    state = _state(current)
    while state[0]:
        both = current.union(current.select("b", "a"))
        least = written(_least(both), "component-least")
        outward = _larger_first(both.where(F.col("b") > F.col("a")).join(least, "a").select("b", "least"))
        least = _least(outward)
        inward = outward.join(least, "a").select("b", "least").union(least)
        current = written(_larger_first(inward), "component-edges")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.groupBy(F.col("b").alias("node")).agg(F.min("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _least(edges: DataFrame) -> DataFrame:
    """(a, least): the smallest of a node and its neighbours b."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _larger_first(edges: DataFrame) -> DataFrame:
    """Distinct edges (a, b) with a > b from the first two columns."""
    a, b = (F.col(c) for c in edges.columns)
    return edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free digest of all edges."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())
