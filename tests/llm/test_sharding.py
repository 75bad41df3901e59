from __future__ import annotations

import random
from collections import Counter, defaultdict

from daytrail.llm.sharding import (
    assign_balanced_shards,
    document_shards,
    build_group_edges,
)
from tests.builders import create_df, values
from tests.comparison import assert_same_rows, run_sql
from tests.llm import corpus


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, shard, slot in assignments:
        shard_sizes[shard] += max(size or 0, 0)
        slots_by_shard[shard].append(slot)
    assert set(shard_sizes) <= set(range(num_shards))
    assert max(shard_sizes.values()) <= 1.01 * shard_sizes.total() / num_shards + max(
        row[1] or 0 for row in assignments
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def place(spark, nodes, edges, num_shards, **options):
    nodes = corpus.with_clashing_columns(
        create_df(spark, nodes, "doc_id long, size long")
    )
    return assign_balanced_shards(
        nodes, create_df(spark, edges, "a long, b long"), num_shards, **options
    )


def test_sharding_communities_cuts_far_fewer_edges_than_random_assignment(spark):
    rng = random.Random(1)
    edges = [(a, a % 40 + 40 * rng.randrange(12)) for a in range(480) for _ in range(4)]
    edges += [(rng.randrange(480), rng.randrange(480)) for _ in range(60)]
    nodes = [(n, rng.randint(1, 9)) for n in range(480)]
    assignments = values(
        place(spark, nodes, edges, 4, passes=5), "doc_id", "size", "shard", "slot"
    )
    assert_balanced_and_contiguous(assignments, 4)
    assert sum(assignments[a][2] != assignments[b][2] for a, b in edges) < 0.2 * len(
        edges
    )


def test_oversized_group_fills_one_shard_and_overflows(spark):
    nodes_df = create_df(
        spark,
        [(n, 10, 0 if n % 3 == 0 else n) for n in range(960)],
        "doc_id long, size long, kind long",
    )
    assignments = values(
        assign_balanced_shards(nodes_df, build_group_edges(nodes_df, "kind")),
        "doc_id",
        "size",
        "shard",
        "slot",
    )
    assert_balanced_and_contiguous(assignments, 8)
    assert (
        sum(
            shard == assignments[0][2]
            for doc_id, _, shard, _ in assignments
            if doc_id % 3 == 0
        )
        >= 110
    )


def test_handles_null_duplicate_and_invalid_nodes_and_edges(spark):
    nodes = [(None, 4), (None, 4), (1, 5), (1, 5), (2, None), (3, -7), (4, 5), (5, 5)]
    sharded_df = place(
        spark, nodes, [(1, 1), (1, 2), (2, 1), (1, 2), (4, 99), (None, 5)], 2
    ).cache()
    assert values(sharded_df, "doc_id", "size") == nodes
    assert_balanced_and_contiguous(
        values(sharded_df, "doc_id", "size", "shard", "slot"), 2
    )
    assert sharded_df.filter("doc_id in (1, 2)").select("shard").distinct().count() == 1
    assert corpus.preserves_clashing_columns(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert place(spark, [], [], 3).count() == 0


def test_duplicate_texts_are_assigned_to_same_shard(spark, data_dir):
    sharded_df = document_shards(spark, data_dir).cache()
    assert_balanced_and_contiguous(
        values(sharded_df, "doc_id", "size", "shard", "slot"), 8
    )
    expected_sizes = run_sql(
        "SELECT doc_id, strlen(text) + 1 AS size FROM documents", data_dir
    )
    assert_same_rows(sharded_df.select("doc_id", "size"), expected_sizes)
    assert (
        sharded_df.select("text_crc32", "shard").distinct().count()
        == sharded_df.select("text_crc32").distinct().count()
    )
