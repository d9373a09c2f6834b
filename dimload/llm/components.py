"""Connected components of large graphs, as joins and aggregations over the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimload.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    low = F.least("a", "low")
    return both.join(least, F.col("a") == F.col("node")).filter("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = edges.join(least, F.col("a") == F.col("node")).filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("node", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named for its smallest node.

    Alternates two steps that shorten paths until each node hangs on the smallest of its component. Edges from
    a node to itself and edges with a null end are left out. Each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = state
        current = _small_star(_large_star(current)).checkpoint()
