from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from daytrail.llm.crowds import (
    find_guaranteed_edges,
    deviation_buckets,
    deviations_from_core,
    with_bucket_clusters,
)
from daytrail.llm.frames import stored
from daytrail.llm.minhash import MinHash, word_shingles
from tests.builders import create_df, values
from tests.llm import corpus

WORD_MINHASH = MinHash(
    word_shingles, 1, 0.8, coordinates=128, universe_bits=16, miss_chance=1e-4
)
TEMPLATE = frozenset(f"t{n}" for n in range(24))
JUMBLED, FILLED_IN, CORELESS = range(3)


def is_near_duplicate(left, right):
    return len(left & right) >= Fraction("0.8") * len(left | right)


@pytest.fixture(scope="module")
def crowds():
    """Build word sets for three clusters: a template with few possible edits, one with unique words, and no template."""
    rng = random.Random(1)
    extras = [f"x{n}" for n in range(12)]
    edited = [
        TEMPLATE ^ set(rng.sample([*sorted(TEMPLATE), *extras], rng.randint(1, 9)))
        for _ in range(300)
    ]
    filled_in = [
        TEMPLATE | {f"own{doc_index}x{n}" for n in range(9)} for doc_index in range(200)
    ]
    no_template = [set(rng.sample(extras, rng.randint(1, 6))) for _ in range(150)]
    by_cluster = {
        JUMBLED: edited,
        FILLED_IN: [*filled_in, filled_in[0] | {"more"}],
        CORELESS: no_template,
    }
    return {
        cluster: dict(enumerate(sets, 1000 * cluster))
        for cluster, sets in by_cluster.items()
    }


@pytest.fixture(scope="module")
def filtered(spark, crowds):
    """Return the guaranteed edges, their connected components, and the bucket keys for each node."""
    rows = [
        (cluster, node, " ".join(words))
        for cluster, sets in crowds.items()
        for node, words in sets.items()
    ]
    texts_df = deviations_from_core(
        create_df(spark, rows, "crowd long, node long, text string"),
        WORD_MINHASH,
        stored,
    )
    edges = values(find_guaranteed_edges(texts_df))
    components = corpus.label_connected_components([node for _, node, _ in rows], edges)
    labelled_df = texts_df.join(
        create_df(spark, components.items(), "node long, component long"), "node"
    )
    keys_df = (
        deviation_buckets(labelled_df, WORD_MINHASH, stored)
        .groupBy("node")
        .agg(F.collect_set("key"))
    )
    return edges, components, {node: set(keys) for node, keys in keys_df.collect()}


def test_guaranteed_edges_connect_near_duplicates(crowds, filtered):
    sets = {
        node: words
        for cluster_sets in crowds.values()
        for node, words in cluster_sets.items()
    }
    edges, _, _ = filtered
    assert len(edges) > 50 and all(
        is_near_duplicate(sets[a], sets[b]) for a, b in edges
    )


@pytest.mark.parametrize("crowd", [JUMBLED, FILLED_IN, CORELESS])
def test_near_duplicates_in_different_components_share_a_bucket(
    crowds, filtered, crowd
):
    sets, (_, components, keys_by_node) = crowds[crowd], filtered
    pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if components[a] != components[b] and is_near_duplicate(sets[a], sets[b])
    ]
    assert pairs and all(keys_by_node[a] & keys_by_node[b] for a, b in pairs)


def test_texts_sharing_only_a_template_are_not_candidates(crowds, filtered):
    _, _, keys_by_node = filtered
    assert {
        node: len(keys)
        for node, keys in keys_by_node.items()
        if node in crowds[FILLED_IN]
    } == {1000: 1, 1200: 1}


def test_overlapping_buckets_form_one_cluster(spark):
    members_df = create_df(
        spark,
        [(7, 1), (7, 2), (8, 2), (8, 3), (6, 3), (9, 4), (9, 5)],
        "key long, node long",
    )
    clusters_df = (
        with_bucket_clusters(members_df, stored)
        .groupBy("crowd")
        .agg(F.sort_array(F.collect_set("node")))
    )
    assert sorted(nodes for _, nodes in clusters_df.collect()) == [[1, 2, 3], [4, 5]]
