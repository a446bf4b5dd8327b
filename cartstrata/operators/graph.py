"""Algorithms on undirected graphs, represented as edge lists with node columns ``a`` and ``b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cartstrata.operators.joins import join_on
from cartstrata.operators.skew import find_large_groups
from cartstrata.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank and return ``node``, ``degree`` and ``score``.

    ``edges`` must also have a positive ``weight``. Scores are initialized uniformly, and each node
    distributes its score in proportion to its edge weights.
    """
    directed_edges = materialize(_symmetrize_edges(edges, "weight"))
    nodes = directed_edges.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("total")
    )
    directed_edges = materialize(
        join_on(directed_edges, nodes, ["node"]).select(
            "node", "neighbour", (col("weight") / col("total")).alias("share")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", "degree", lit(uniform_score).alias("score"))
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    # Without high-degree nodes there is no skew to split, and a plain join reuses the last shuffle.
    is_skewed = not find_large_groups(directed_edges, ["node"]).isEmpty()
    for iteration in range(1, iterations + 1):
        contributions = (
            join_on(directed_edges, scores, ["node"])
            if is_skewed
            else directed_edges.join(scores, "node")
        )
        by_destination = contributions.groupBy(col("neighbour").alias("node"))
        scores = by_destination.agg(
            count("*").alias("degree"), new_score.alias("score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest reachable node ID.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a
    logarithmic number of iterations even on a long chain and never collect adjacency lists.
    """
    edges = materialize(
        input_edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.union(edges.select("b", "b")).toDF("node", "component").distinct()


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directed_edges)), *extra_cols)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("a").agg(F.min("b")).toDF("b", "lowest")
    joined = join_on(edges, min_neighbours, ["b"], "left")
    return joined.select("a", coalesce("lowest", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    src = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return (
        join_on(edges, min_neighbours, ["a"])
        .select(src, "lowest")
        .toDF("a", "b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    nodes = nodes.agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    return nodes.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()
