"""Build evenly sized shards that co-locate linked documents, using balanced label propagation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.llm.frames import (
    Materializer,
    digest,
    select_id_and_text,
    read_table,
    stored,
    with_prefix_sum,
    working_tables,
)
from daytrail.operators.columns import create_report_df
from daytrail.operators.lookup import lookup


def assign_balanced_shards(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int = 8,
    max_imbalance: float = 0.01,
    passes: int = 10,
) -> DataFrame:
    """Add a ``shard`` and a zero-based ``slot`` within that shard to each row of ``nodes`` (``doc_id``, ``size``).

    Linked documents (``links``: ``a``, ``b``) start evenly distributed. For up to ``passes`` iterations, they move to
    the shard containing most of their neighbours, subject to quotas (Ugander and Backstrom, 2013). The assignment with
    the smallest edge cut is used, and unlinked documents then balance the shards. No shard exceeds the average size by
    more than the ``max_imbalance`` fraction plus one document, so a group too large for one shard is split.

    Null and negative sizes count as 0. Linked rows with the same id move together, but each gets its own slot. Rows
    with a null id have no links. Links are deduplicated; self-loops and links to unknown ids are ignored. Existing
    ``shard`` and ``slot`` columns are overwritten. Keep the input narrow, because rows are shuffled several times.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    with working_tables(nodes.sparkSession) as store:
        rows = store(
            nodes.select("doc_id", size.alias("size"), F.struct("*").alias("row"))
        )
        total_size = rows.agg(F.sum("size")).first()[0] or 0
        symmetric_edges = F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
        edges = store(
            links.filter("a != b").select(F.inline(symmetric_edges)).distinct()
        )
        linked_docs, loads = _propagate_labels(
            rows,
            edges,
            num_shards,
            total_size / num_shards * (1 + max_imbalance),
            passes,
            store,
        )

        rows = store(lookup(rows, linked_docs.select("doc_id", "shard"), ["doc_id"]))
        unlinked_rows = _fill_shards(
            rows.filter("shard is null"),
            _compute_load_deficits(loads, total_size),
            store,
        )
        assignments = store(rows.filter("shard is not null").unionByName(unlinked_rows))
        numbered_rows = with_prefix_sum(
            assignments, "slot", F.lit(1), ["doc_id", "size"], by=["shard"]
        )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered_rows.select(output_row.alias("row")).select("row.*")


def build_group_edges(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each group member to the group's minimum ``doc_id``, forming a star graph to avoid all-pairs edges."""
    hubs = (
        docs.groupBy(group_col)
        .agg(F.min("doc_id").alias("b"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup(
        docs.select(group_col, F.col("doc_id").alias("a")), hubs, [group_col], "inner"
    ).select("a", "b")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, co-locating exact duplicates."""
    nodes = stored(
        select_id_and_text(read_table(spark, data_dir, "documents")).select(
            "doc_id",
            (F.octet_length("text").cast("long") + 1).alias("size"),
            F.crc32("text").alias("text_crc32"),
            digest("text").alias("digest"),
        )
    )
    return assign_balanced_shards(
        nodes.drop("digest"), build_group_edges(nodes, "digest")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    passes: int,
    store: Materializer,
) -> tuple[DataFrame, list[int]]:
    """Return the best assignment of linked documents and its shard loads. Only totals per shard pair are collected."""
    doc_sizes = nodes.groupBy("doc_id").agg(F.sum("size").alias("size"))
    linked_docs = store(
        doc_sizes.join(edges.select(F.col("a").alias("doc_id")).distinct(), "doc_id")
    )
    total_size, max_doc_size = (
        value or 0 for value in linked_docs.agg(F.sum("size"), F.max("size")).first()
    )
    assignments = _fill_shards(
        linked_docs, [total_size / num_shards] * num_shards, store
    )

    best_result = (assignments, [0] * num_shards)
    best_cut = None
    best_iteration = 0
    for iteration in range(passes + 1):
        proposals = store(
            _propose_moves(store(assignments), edges, downwards=iteration % 2 == 0)
        )
        loads = [0] * num_shards
        requested_sizes = {}
        edge_cut = 0
        for shard, target, size, cut_endpoints in (
            proposals.groupBy("shard", "target").sum("size", "cut").collect()
        ):
            loads[shard] += size
            edge_cut += cut_endpoints
            if target is not None:
                requested_sizes[shard, target] = size
        if best_cut is None or (
            edge_cut < best_cut and max(loads) <= capacity + max_doc_size
        ):
            best_result = (proposals, loads)
            best_cut = edge_cut
            best_iteration = iteration
        if best_cut == 0 or iteration in (passes, best_iteration + 2):
            break
        assignments = _apply_moves(
            proposals, _compute_move_quotas(requested_sizes, loads, capacity), store
        )
    return best_result


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, downwards: bool
) -> DataFrame:
    """Return each document's ``cut`` edge count and the ``target`` shard, if any, that would reduce it the most.

    Neighbours that move simultaneously would just swap shards. To avoid this oscillation, iterations alternate between
    moving towards neighbours with lower ids and neighbours with higher ids.
    """
    neighbours = lookup(
        edges,
        assignments.select(F.col("doc_id").alias("b"), F.col("shard").alias("there")),
        ["b"],
        "inner",
    )
    matches_direction = (
        F.col("b") < F.col("a") if downwards else F.col("b") > F.col("a")
    )
    neighbour_counts = neighbours.groupBy(F.col("a").alias("doc_id"), "there").agg(
        F.count("*").alias("votes"), F.bool_or(matches_direction).alias("led")
    )
    is_cross_shard = F.col("there") != F.col("shard")
    candidate = F.struct("votes", F.xxhash64("doc_id", "there").alias("lot"), "there")
    edge_stats = (
        assignments.join(neighbour_counts, "doc_id", "left")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.sum(F.when(is_cross_shard, F.col("votes")).otherwise(0)).alias("cut"),
            F.sum(F.when(~is_cross_shard, F.col("votes")).otherwise(0)).alias("uncut"),
            F.max(F.when(is_cross_shard & F.col("led"), candidate)).alias("choice"),
        )
    )
    gain = F.col("choice.votes") - F.col("uncut")
    target = F.when(gain > 0, F.col("choice.there"))
    return edge_stats.select(
        "doc_id", "size", "shard", "cut", gain.alias("gain"), target.alias("target")
    )


def _compute_move_quotas(
    requested_sizes: Mapping[tuple[int, int], int],
    loads: Sequence[int],
    capacity: float,
) -> list[dict[str, float]]:
    """Compute each shard pair's quota: the size offset by reverse moves, plus a share of the target's spare capacity."""
    inflow: Counter[int] = Counter()
    for (_, target), size in requested_sizes.items():
        inflow[target] += size
    quotas = []
    for (shard, target), size in requested_sizes.items():
        swap_size = min(size, requested_sizes.get((target, shard), 0))
        capacity_share = (capacity - loads[target]) * size / max(1, inflow[target])
        quotas.append(
            {"shard": shard, "target": target, "quota": swap_size + capacity_share}
        )
    return quotas


def _apply_moves(
    proposals: DataFrame, quotas: list[dict[str, float]], store: Materializer
) -> DataFrame:
    """Apply moves in descending order of gain per unit size, up to each shard pair's quota."""
    quota_lookup = F.broadcast(
        create_report_df(
            proposals.sparkSession, quotas, "shard int, target int, quota double"
        )
    )
    candidates = proposals.filter("target is not null")
    priority_order = [F.col("size") / F.col("gain"), "doc_id"]
    ranked_moves = with_prefix_sum(
        candidates, "ahead", F.col("size"), priority_order, ["shard", "target"], store
    )
    new_shard = F.when(
        F.col("ahead") + F.col("size") <= F.col("quota"), F.col("target")
    ).otherwise(F.col("shard"))
    updated_assignments = ranked_moves.join(quota_lookup, ["shard", "target"]).select(
        "doc_id", "size", new_shard.alias("shard")
    )
    return (
        proposals.filter("target is null")
        .select("doc_id", "size", "shard")
        .union(updated_assignments)
    )


def _compute_load_deficits(loads: Sequence[int], total_size: int) -> list[float]:
    """Return the size to add to each shard so that the loads sum to ``total_size`` and are as balanced as possible."""
    sorted_loads = sorted(loads)
    target_load = min(
        (total_size - sum(loads) + prefix_sum) / count
        for count, prefix_sum in enumerate(accumulate(sorted_loads), 1)
    )
    return [max(0.0, target_load - load) for load in loads]


def _fill_shards(
    nodes: DataFrame, capacities: Sequence[float], store: Materializer
) -> DataFrame:
    """Fill shards sequentially with rows in hash order. Each row goes to the shard whose range contains its midpoint."""
    node_offsets = with_prefix_sum(
        nodes, "ahead", F.col("size"), [F.xxhash64("doc_id"), "size"], store=store
    )
    midpoint = F.col("ahead") + F.col("size") / 2
    boundaries = F.lit(list(accumulate(capacities))[:-1]).cast("array<double>")
    return node_offsets.withColumn(
        "shard", F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    ).drop("ahead")
