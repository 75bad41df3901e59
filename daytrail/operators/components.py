"""Connected components of a graph using iterative edge contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytrail.operators.lookup import lookup
from daytrail.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Self-loops are ignored. Each iteration maps every node to the lowest-hash node among itself and its
    neighbours, then contracts the edges onto those nodes. Reseeding the hash each iteration shrinks any graph
    by a constant factor in expectation, so even a path graph needs only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings: list[DataFrame] = []
    for seed in count():
        if edges.isEmpty():
            break
        mapping = materialize(_lowest_neighbours(edges, seed))
        edges = materialize(
            _deduplicate_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)

    if not mappings:
        return edges.toDF("node", "component").limit(0)
    labels = mappings.pop()
    while mappings:
        labels = relabel(mappings.pop(), "component", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. Nodes without a label are left unchanged."""
    replacements = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, replacements, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )
