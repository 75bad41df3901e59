from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytrail.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    merge_spans,
    split_words,
    iter_text_slices,
)
from daytrail.llm.frames import stored, with_prefix_sum, working_tables
from daytrail.llm.shared_keys import find_shared_entries
from daytrail.llm.sieve import BloomFilter
from daytrail.llm.union_find import union_find
from tests.builders import create_df, values
from tests.llm.corpus import label_connected_components


@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0🌿", max_size=12), max_size=6))
def test_batched_word_split_matches_per_text_split(texts):
    encoded = [text.encode() for text in texts]
    words = split_words(encoded, WHITESPACE_SPLIT_TABLE)
    for index, text in enumerate(encoded):
        codes = words.codes[words.bounds[index] : words.bounds[index + 1]]
        assert [words.vocabulary[code] for code in codes] == text.split()
        assert [
            text[start:end] for start, end in words.byte_spans(index)
        ] == text.split()


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, ends = merge_spans(
        np.array([s for s, _ in spans], int), np.array([s + n for s, n in spans], int)
    )
    assert [p for s, e in zip(starts, ends) for p in range(s, e)] == sorted(
        {s + i for s, n in spans for i in range(n)}
    )
    assert (starts[1:] > ends[:-1]).all()


def test_text_slices_do_not_split_oversized_texts():
    slices = [
        texts
        for _, texts in iter_text_slices(
            pa.array(["a" * 500, None, "b", "c" * 30, "d"]), limit=100
        )
    ]
    assert sum(slices, []) == [b"a" * 500, b"", b"b", b"c" * 30, b"d"]
    assert len(slices) > 1


def test_prefix_sum_spans_partitions_for_skewed_and_null_groups(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (n, None if n % 7 == 0 else "hot" if n % 3 else f"g{n % 4}", n % 5)
        for n in range(300)
    ]
    totals, expected = Counter(), []
    for n, group, amount in rows:
        expected.append((n, totals[group]))
        totals[group] += amount
    amounts_df = create_df(spark, rows, "n int, g string, amount int")
    result_df = with_prefix_sum(amounts_df, "before", F.col("amount"), ["n"], ["g"])
    assert values(result_df, "n", "before") == expected
    assert (
        result_df.filter("g = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_working_tables_are_cleaned_up_and_stored_tables_remain(spark):
    with working_tables(spark) as store:
        temp_df = store(spark.range(3))
        stored_df = stored(temp_df)
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert stored_df.count() == 3


def test_finds_shared_entries_within_and_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(-900, 900) if n % 3 else 0, rng.randrange(2), rng.randrange(40))
        for n in range(1500)
    ]
    owners = defaultdict(set)
    for key, key_rest, owner in rows:
        owners[key, key_rest].add(owner)
    entry_dtype = np.dtype([("key", "i8"), ("key_rest", "i8"), ("owner", "i8")])

    def extract_entries(batch):
        yield np.array([tuple(row.values()) for row in batch.to_pylist()], entry_dtype)

    partitioned_df = create_df(
        spark, rows, "key long, rest long, owner long"
    ).repartition(5)
    result_df = find_shared_entries(
        partitioned_df, partitioned_df.columns, extract_entries, entry_dtype, 0
    )
    expected = {
        (*row, row[2] > min(owners[row[:2]]))
        for row in rows
        if len(owners[row[:2]]) > 1
    }
    assert values(result_df.groupBy(*entry_dtype.names).agg(F.max("later"))) == sorted(
        expected
    )


def test_duplicate_rows_emit_one_entry_per_task(spark):
    entry_dtype = np.dtype([("key", "i8"), ("owner", "i8")])

    def extract_entries(batch):
        yield np.array(
            [(7, owner) for owner in batch["owner"].to_pylist()], entry_dtype
        )

    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "if(id = 0, 2, 1) as owner"
    )
    actual = values(
        find_shared_entries(duplicates_df, ["owner"], extract_entries, entry_dtype, 0),
        "owner",
        "later",
    )
    assert set(actual) == {(1, False), (2, True)} and len(actual) <= 4


def test_identical_small_buckets_are_deduplicated_and_no_bucket_is_split(spark):
    entry_dtype = np.dtype([("key", "i8"), ("owner", "i8")])

    def extract_entries(batch):
        yield np.array([tuple(row.values()) for row in batch.to_pylist()], entry_dtype)

    left = [(key, owner) for key in range(1, 20) for owner in range(key)] + [
        (key, 50) for key in range(100, 125)
    ]
    right = [(key, 99) for key in [*range(1, 20), *range(100, 125)]]
    left_df, right_df = (
        create_df(spark, rows, "key long, owner long").coalesce(1)
        for rows in (left, right)
    )
    result_df = find_shared_entries(
        left_df.union(right_df), ["key", "owner"], extract_entries, entry_dtype, 0
    )
    buckets = (
        result_df.groupBy("bucket").agg(F.sort_array(F.collect_set("owner"))).collect()
    )
    assert sorted(owners for _, owners in buckets) == sorted(
        [[50, 99], *([*range(key), 99] for key in range(1, 20))]
    )


@pytest.mark.parametrize(("most_bytes", "most_others"), [(1 << 20, 0.03), (256, 0.3)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, most_bytes, most_others
):
    members, non_members = np.split(
        np.random.default_rng(1).integers(-(2**63), 2**63, 10_500), [500]
    )
    bloom_filter = BloomFilter(
        create_df(spark, [(value,) for value in members.tolist()], "owner long"),
        most_bytes,
    )
    assert (
        bloom_filter.passes(members).all()
        and bloom_filter.passes(non_members).mean() < most_others
    )


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(2).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (2000, 2001),
        (2001, 2000),
    ]
    labels = dict(
        values(
            union_find(create_df(spark, edges, "a long, b long"), links_per_task=100)
        )
    )
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert label_connected_components(labels, labels.items()) == expected
    assert len(set(labels.values())) == 3
