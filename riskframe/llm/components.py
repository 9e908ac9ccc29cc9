"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.skew import salted_join
from riskframe.storage import ScratchFolder, write_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of the same orderable type. No step increases the edge count or collects a node's
    neighbours in one task. Each step is checkpointed to the shared directory, replacing the previous checkpoint.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter("high != low")
    previous_dir = None
    for step in cycle([_large_star, _small_star]):
        scratch_dir = ScratchFolder(input_edges.sparkSession, "components")
        edges = write_table(edges.distinct(), scratch_dir / "edges")
        if previous_dir:
            previous_dir.remove()
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges, previous_dir = step(edges), scratch_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return salted_join(edges, min_neighbours, "low", spread="high").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return salted_join(edges, min_neighbours, "high", spread="low").selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(1) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
