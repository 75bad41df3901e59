from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daytrail.expected import build_expected_sql
from daytrail.llm import similarity
from daytrail.llm.frames import stored
from daytrail.llm.minhash import (
    MinHash,
    character_shingles,
    circulant_signatures,
    permutations,
    word_shingles,
)
from daytrail.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    find_near_duplicates,
)
from daytrail.llm.similarity import IntersectionIndex, BlockLimits
from tests.builders import measure_shuffle_bytes, values
from tests.comparison import assert_same_rows, run_sql
from tests.llm import corpus
from tests.llm.corpus import documents, replace_words, generate_text


def brute_force_near_duplicates(texts, shingle_size, threshold):
    words_by_doc = {
        n: re.findall(r"[^\x20\x09-\x0D]+", corpus.ascii_lower(text))
        for n, text in enumerate(texts)
    }
    shingle_sets = {
        n: corpus.shingle_set(words, shingle_size) for n, words in words_by_doc.items()
    }
    components = corpus.brute_force_components(shingle_sets, threshold)
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in components.items()
    ]


def test_signatures_are_minima_under_circular_shifts_of_one_permutation():
    shingles = word_shingles([generate_text(1, 100).encode(), b"", b"two words"], 3)
    initial_perm, circulant_perm = permutations(10)
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(1024))
    positions = [
        initial_perm[hashes >> np.uint64(54)]
        for hashes in shingles.sets()
        if len(hashes)
    ]
    expected = [
        [np.roll(circulant_perm, -shift)[indices].min() for shift in range(40)]
        for indices in positions
    ]
    assert circulant_signatures(shingles, 40, 10).tolist() == expected


@pytest.mark.parametrize("bits", [8, 12, 16])
def test_signatures_are_exact_for_long_short_and_repetitive_texts(bits):
    texts = [*(generate_text(n, 2 * n + 1) for n in range(200)), "ab" * 3000, "x"]
    shingles = character_shingles([text.encode() for text in texts], 7)
    initial_perm, circulant_perm = permutations(bits)
    positions = [
        initial_perm[hashes >> np.uint64(64 - bits)] for hashes in shingles.sets()
    ]
    expected = [
        circulant_perm.take(indices[:, None] + np.arange(125), mode="wrap")
        .min(axis=0)
        .tolist()
        for indices in positions
    ]
    assert circulant_signatures(shingles, 125, bits).tolist() == expected


def test_lsh_bands_match_all_pairs_at_threshold_and_no_unrelated_pairs():
    minhash = MinHash(
        word_shingles, 1, 0.85, coordinates=256, universe_bits=20, miss_chance=1e-5
    )
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(length)).encode()
        for pair in range(3000)
        for length in (17, 20)
    ]
    keys = minhash.band_keys(minhash.shingles(texts))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert len(np.unique(keys[::2])) == keys[::2].size


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="too few"):
        MinHash(
            word_shingles, 3, 0.01, coordinates=16, universe_bits=16, miss_chance=1e-5
        )


@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=7))
def test_intersection_index_matches_set_intersection_and_union_sizes(sets):
    index = IntersectionIndex([np.array(sorted(elements)) for elements in sets])
    for i, left in enumerate(sets):
        assert list(zip(*index.with_all(i))) == [
            (len(left & right), len(left | right)) for right in sets
        ]


def test_components_match_brute_force_search(spark):
    tokens = [f"w{n}" for n in range(40)]
    long_text = generate_text(2, 250_000)
    texts = [
        *(" ".join(tokens[:length]) for length in (22, 19, 26)),
        *(
            " ".join(f"c{n}" for n in range(start, start + 42))
            for start in (9, 0, 6, 3)
        ),
        *(None, "", " \n\t", None, ""),
        *("Two words", "two\tWORDS\n", "two", "Émile", "émile", "a\xa0b", "a b"),
        *("la la la la la", "la la la"),
        *(long_text, long_text + " coda", long_text[: len(long_text) // 2]),
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), shingle_words=3, threshold=0.85
    )
    expected = brute_force_near_duplicates(texts, 3, "0.85")
    assert values(result_df.drop("digest")) == expected
    assert [row[2] for row in expected[:7]] == [0, 0, 2, 3, 3, 3, 3]


def unhelpful_buckets(texts, minhash, store):
    """Return buckets that cost more than the LSH buckets and omit half the texts, so using them would lose edges."""
    return texts.filter("node % 2 = 0").selectExpr(
        "crowd", "explode(sequence(1L, 300L)) as key", "node"
    )


@pytest.mark.parametrize("narrowing", [similarity.deviation_buckets, unhelpful_buckets])
def test_splitting_skewed_buckets_into_blocks_preserves_edges(
    spark, monkeypatch, narrowing
):
    monkeypatch.setattr(similarity, "_CELL", BlockLimits(texts=1, text_bytes=1))
    monkeypatch.setattr(similarity, "deviation_buckets", narrowing)
    base_text = generate_text(3, 120)
    variants = [replace_words(base_text, 1 + seed % 4, seed) for seed in range(130)]
    texts = [
        *variants,
        *(
            replace_words(text, 2, -seed)
            for seed, text in enumerate(variants[:50], 200)
        ),
        *[variants[0]] * 60,
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        block=BlockLimits(texts=14, text_bytes=12_000),
    )
    expected = brute_force_near_duplicates(texts, 5, "0.8")
    assert values(result_df.drop("digest")) == expected
    assert 20 < len({row[2] for row in expected}) < 130


@pytest.mark.parametrize("seeds", [range(100), [0] * 100], ids=["unrelated", "equal"])
def test_unrelated_texts_and_exact_duplicates_are_not_shuffled(spark, settings, seeds):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    texts = [
        *(generate_text(seed, 6_000) for seed in seeds),
        replace_words(generate_text(0, 6_000), 5, 0),
    ]
    docs_df = stored(documents(spark, enumerate(texts)))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            values(find_near_duplicates(docs_df), "doc_id", "component_id")
        ),
    )
    assert actual == list(enumerate([*seeds, 0]))
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(4, 200)
    other = generate_text(5, 200)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (9, replace_words(text, 1, 0)),
        (None, other),
        (3, None),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.with_clashing_columns(documents(spark, rows))
    ).cache()
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, other),
        (3, None),
        (4, ""),
        (7, text),
    ]
    assert corpus.preserves_clashing_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_components_match_reference_sql(spark, data_dir):
    expected = run_sql(build_expected_sql("near_duplicate_components"), data_dir)
    assert_same_rows(near_duplicate_components(spark, data_dir), expected)
