from __future__ import annotations

from collections import Counter
from fractions import Fraction
from heapq import heappop, heappush
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from daytrail.llm.mixing import (
    Weights,
    mix_sources,
    pfair_schedule,
    temperature_weights,
)
from tests.builders import get_executed_plan, create_df, values
from tests.llm import corpus


def create_source_docs(spark, counts):
    return create_df(
        spark, enumerate(Counter(counts).elements()), "doc_id long, source string"
    )


def earliest_deadline_first(weights, num_slots):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    allocated, order = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source in shares
            if floor(allocated[source] / shares[source]) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: ceil((allocated[source] + 1) / shares[source]),
            )
        )
        allocated[order[-1]] += 1
    return order


def simulate_schedule(weights, counts):
    """Return (release, deadline, slot) per (source, block). Each source's first missing block also consumes a slot."""
    total_weight = sum(weights.values())
    unreleased = []
    ready_queue = []
    schedule = {}
    slot = 0
    for lane, (source, weight) in enumerate(weights.items()):
        period = Fraction(total_weight, weight)
        unreleased += [
            (floor(j * period), ceil((j + 1) * period), lane, source, j)
            for j in range(counts[source] + 1)
        ]
    unreleased.sort(reverse=True)
    while unreleased or ready_queue:
        while unreleased and unreleased[-1][0] <= slot:
            release, *job = unreleased.pop()
            heappush(ready_queue, (*job, release))
        if ready_queue:
            deadline, _, source, block, release = heappop(ready_queue)
            if block < counts[source]:
                schedule[source, block] = release, deadline, slot
        slot += 1
    return schedule


def test_slots_match_sequential_scheduler_with_lag_below_one_block(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    weights = {"web": 23, "books": 7, None: 2, "code": 1, "news": 1, "law": 1}
    docs_df = create_source_docs(
        spark, {source: weight * 9 for source, weight in weights.items()}
    )
    schedule_df = pfair_schedule(docs_df, Weights(weights))
    rows = values(schedule_df, "slot", "source", "release", "deadline", "in_mix")
    allocated = Counter()
    assert [row[:2] for row in rows] == list(
        enumerate(earliest_deadline_first(weights, 315))
    )
    for slot, source, release, deadline, in_mix in rows:
        allocated[source] += 1
        assert in_mix and release <= slot < deadline
        assert all(
            abs(allocated[name] - Fraction(weight * (slot + 1), 35)) < 1
            for name, weight in weights.items()
        )
    assert "Python" not in get_executed_plan(schedule_df)


def test_mix_ends_when_exhausted_source_weight_exceeds_tolerance(spark):
    docs_df = create_source_docs(spark, {"large": 500, "small": 99, "tiny": 0})
    weights = {"large": 100, "small": 99, "tiny": 1}
    mixed_df = pfair_schedule(docs_df, Weights(weights)).filter("in_mix")
    assert values(mixed_df.groupBy("source").count()) == [("large", 101), ("small", 99)]


def test_blocks_can_be_measured_in_tokens(spark):
    docs_df = create_source_docs(spark, {"long": 12, "short": 60})
    token_count = F.when(F.col("source") == "long", 50).otherwise(10)
    schedule_df = pfair_schedule(
        docs_df, Weights({"long": 1, "short": 1}), block_size=100, size=token_count
    )
    assert values(schedule_df.groupBy("slot").count()) == list(enumerate([2, 10] * 6))


def test_large_sources_are_downweighted_and_small_sources_stay_proportional(spark):
    docs_df = create_source_docs(
        spark, {"hot": 400, "plain": 98, "x": 1, "y": 1} | {"z": 0}
    )
    expected = [
        ("hot", 223_606_798),
        ("plain", 98_000_000),
        ("x", 1_000_000),
        ("y", 1_000_000),
    ]
    assert values(temperature_weights(docs_df)) == expected


def test_only_downweighted_sources_are_downsampled_in_large_mix(spark):
    counts = {f"small{n}": 10 for n in range(200)} | {
        f"large{n}": 19 for n in range(400)
    }
    docs_df = create_source_docs(spark, counts)
    mean_count = sum(counts.values()) / len(counts)
    mixed_counts = dict(
        values(
            mix_sources(docs_df, pfair_schedule(docs_df, temperature_weights(docs_df)))
            .groupBy("source")
            .count()
        )
    )
    assert all(
        mixed_counts[source] >= floor(min(count, (count * mean_count) ** 0.5))
        for source, count in counts.items()
    )
    assert all(
        mixed_counts[source] <= ceil((count * mean_count) ** 0.5)
        for source, count in counts.items()
    )


def test_edge_case_rows_are_returned_in_slot_order(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, None),
        (2, None),
        (3, "unwanted"),
        (4, "unnamed"),
    ]
    docs_df = corpus.with_clashing_columns(
        create_df(spark, rows, "doc_id long, source string")
    )
    schedule_df = pfair_schedule(docs_df, Weights({None: 1, "a": 1, "unwanted": 0}))
    assert values(schedule_df.filter("slot is null"), "doc_id", "in_mix") == [
        (3, False),
        (4, False),
    ]
    assert [row.source for row in mix_sources(docs_df, schedule_df).collect()] == [
        None,
        "a",
        "a",
        None,
    ]
    assert corpus.preserves_clashing_columns(mix_sources(docs_df, schedule_df))


def test_empty_input_returns_no_rows(spark):
    docs_df = create_source_docs(spark, {})
    assert pfair_schedule(docs_df, temperature_weights(docs_df)).collect() == []


@pytest.mark.parametrize("weight", [-1, 0.5, 10**6])
def test_rejects_non_integer_and_out_of_range_weights(weight):
    with pytest.raises(ValueError, match="whole numbers"):
        Weights({"a": weight})


def test_long_tail_sources_get_individual_shares_with_lag_below_one_block(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = {f"site{k:03}": 1500 // k for k in range(1, 501)}
    docs_df = create_source_docs(spark, counts)
    mean_count = sum(counts.values()) / len(counts)
    weights = {
        source: min(count, (count * mean_count) ** 0.5)
        for source, count in counts.items()
    }
    weights_df = temperature_weights(docs_df)
    rows = pfair_schedule(docs_df, weights_df).collect()
    shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    assert {row.source: row.share for row in rows} == pytest.approx(shares)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    expected = simulate_schedule(dict(values(weights_df)), counts)
    assert {
        (row.source, row.block): (row.release, row.deadline, row.slot) for row in rows
    } == expected


def test_unlisted_sources_share_weight_and_sources_can_be_exhausted_at_any_slot(spark):
    listed_weights = {"web": 5, "code": 3, "law": 1}
    other_counts = {f"site{k:02}": 1 + k * k % 37 for k in range(60)}
    counts = {"web": 700, "code": 1500, "law": 900} | other_counts
    weights = listed_weights | {
        source: Fraction(2 * count, sum(other_counts.values()))
        for source, count in other_counts.items()
    }
    rows = pfair_schedule(
        create_source_docs(spark, counts), Weights(listed_weights, other=2)
    ).collect()
    expected = simulate_schedule(weights, counts)
    assert {
        (row.source, row.block): (row.release, row.deadline, row.slot) for row in rows
    } == expected
