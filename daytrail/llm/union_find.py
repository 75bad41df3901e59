"""Connected components using per-partition union-find, with Spark merging the partial results."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytrail.llm.arrays import mix64
from daytrail.llm.frames import Materializer, stored
from daytrail.llm.shipping import ship_library
from daytrail.operators.components import relabel

EDGES_PER_TASK = 500_000


def union_find(
    edges: DataFrame,
    materializer: Materializer = stored,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Label every ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Each task runs union-find on about ``links_per_task`` edges, so high-degree nodes do not cause skew. Each node is
    assigned its minimum-rank local root, and the edges are contracted onto those roots. Ranks are rehashed in every
    iteration, which shrinks even a path graph by a constant factor. The final iteration runs once the remaining edges
    fit in a single task.
    """
    ship_library(edges.sparkSession)
    edges = materializer(edges.select("a", "b"))
    mappings: list[DataFrame] = []
    while (edge_count := edges.count()) > links_per_task:
        roots = _find_local_roots(
            edges.repartitionByRange(-(-edge_count // links_per_task), "a", "b"),
            seed=len(mappings),
        )
        mappings.append(
            materializer(
                roots.groupBy("node").agg(
                    F.min_by("component", "rank").alias("component")
                )
            )
        )
        contracted = relabel(
            relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        edges = materializer(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = materializer(
        _find_local_roots(edges.coalesce(1), seed=len(mappings)).drop("rank")
    )
    while mappings:
        labels = materializer(relabel(mappings.pop(), "component", labels))
    return labels


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    return edges.mapInArrow(
        partial(_union_find_partition, seed=seed),
        "node long, component long, rank long",
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.hstack(edge_arrays).ravel()
    hashes = mix64(mix64(endpoints) + np.uint64(seed)).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes, parent, (a, b) = (
        endpoints[first_indices],
        np.arange(len(ranks)),
        inverse.reshape(2, -1),
    )
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    yield pa.record_batch(
        {"node": nodes, "component": nodes[parent], "rank": ranks[parent]}
    )
