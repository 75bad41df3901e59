"""Exact candidate filters for large clusters of texts that share LSH buckets without being near-duplicates.

Such clusters (the ``crowd`` column) can come from a shared template, for example. A cluster's core is the set of
shingles found in more than half of its texts. A text's deviations are the symmetric difference between its shingles
and the core, so two texts differ in exactly the deviations they do not share. For a Jaccard threshold p / q, define
a text's excess as ``(q + p) * deviations - (q - p) * shingles``. Two texts are then near-duplicates if and only if::

    excess + other excess <= 2 * (q + p) * shared deviations

Pairs that qualify without a shared deviation are all connected through the text with the minimum excess. Every other
near-duplicate pair is found in the bucket of its rarest shared deviation. These are the prefix and positional filters
of Xiao, Wang, Lin and Yu (2008), applied to the deviations.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytrail.llm.arrays import offsets, make_text_udf
from daytrail.llm.frames import Materializer, get_shuffle_partitions
from daytrail.llm.minhash import MinHash
from daytrail.llm.union_find import union_find
from daytrail.operators.components import relabel
from daytrail.operators.lookup import lookup


def with_bucket_clusters(members: DataFrame, store: Materializer) -> DataFrame:
    """Add a cluster ID (``crowd``) to bucket memberships (``key``, ``node``), grouping buckets that share a node."""
    min_keys = members.groupBy("node").agg(F.min("key").alias("crowd"))
    members = store(members.join(min_keys, "node"))
    clusters = union_find(
        members.select(F.col("key").alias("a"), F.col("crowd").alias("b")).distinct(),
        store,
    )
    return store(relabel(members, "crowd", clusters))


def deviations_from_core(
    texts: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Compute the ``deviations`` and ``excess`` of each ``node``'s ``text`` relative to its cluster (``crowd``).

    A core has fewer than twice as many shingles as the cluster's average text, which bounds the ``collect_list``.
    """
    shingles = make_text_udf(
        partial(_shingle_sets, minhash=minhash), pa.list_(pa.int64())
    )("text")
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "node"
    )
    shingle_sets = store(
        repartitioned.select("crowd", "node", shingles.alias("shingles"))
    )
    doc_freqs = (
        shingle_sets.select("crowd", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    cluster_sizes = shingle_sets.groupBy("crowd").agg(F.count("*").alias("texts"))
    core_shingles = lookup(
        doc_freqs.filter("count > 1"), cluster_sizes, ["crowd"]
    ).filter("2 * count > texts")
    cores = core_shingles.groupBy("crowd").agg(F.collect_list("shingle").alias("core"))

    core, (p, q) = (
        F.coalesce("core", F.array()),
        minhash.exact_threshold.as_integer_ratio(),
    )
    deviations = F.concat(
        F.array_except("shingles", core), F.array_except(core, "shingles")
    )
    excess = (q + p) * F.size("deviations").cast("long") - (q - p) * F.size(
        "shingles"
    ).cast("long")
    deviations_df = lookup(shingle_sets, store(cores), ["crowd"]).withColumn(
        "deviations", deviations
    )
    return store(
        deviations_df.select("crowd", "node", "deviations", excess.alias("excess"))
    )


def find_guaranteed_edges(texts: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all texts that are near-duplicates regardless of shared deviations."""
    matches = _with_cluster_centre(texts.drop("deviations")).filter(
        "excess + least_excess <= 0 and node != centre"
    )
    return matches.select(F.col("centre").alias("a"), F.col("node").alias("b"))


def deviation_buckets(
    texts: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Build candidate buckets (``crowd``, ``key``, ``node``) covering all near-duplicate pairs not yet connected.

    ``texts`` must have the ``component`` that results from ``find_guaranteed_edges``. With a text's deviations ranked
    by descending frequency, the rank of the rarest shared one is an upper bound on the overlap. This gives the text's
    ``reach``: the maximum excess a matching text can have.
    """
    bucket_cols, (p, q) = [
        "crowd",
        "deviation",
    ], minhash.exact_threshold.as_integer_ratio()
    entries = (
        _with_cluster_centre(texts)
        .withColumn("deviation", F.explode("deviations"))
        .drop("deviations", "centre")
    )
    doc_freqs = store(
        _aggregate_mixed_buckets(entries, bucket_cols, F.count("*").alias("holders"))
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), "deviation"))
        .cast("long")
    )
    entries = lookup(entries, doc_freqs, bucket_cols, "inner").withColumn(
        "reach", 2 * (q + p) * rank - F.col("excess")
    )
    entries = store(
        entries.filter("reach >= least_excess").drop("least_excess", "holders")
    )

    bounds = _aggregate_mixed_buckets(
        entries,
        bucket_cols,
        F.min("excess").alias("least_excess"),
        F.max("reach").alias("most_reach"),
    )
    entries = store(
        lookup(entries, bounds, bucket_cols, "inner").filter(
            "reach >= least_excess and excess <= most_reach"
        )
    )
    # Key each bucket by a hash of its members to deduplicate buckets that contain the same texts.
    bucket_keys = _aggregate_mixed_buckets(
        entries, bucket_cols, F.bit_xor(F.xxhash64("node")).alias("key")
    )
    return (
        lookup(entries, bucket_keys, bucket_cols, "inner")
        .select("crowd", "key", "node")
        .distinct()
    )


def _with_cluster_centre(texts: DataFrame) -> DataFrame:
    centre = F.min(F.struct("excess", "node"))
    centres = texts.groupBy("crowd").agg(
        centre["node"].alias("centre"), centre["excess"].alias("least_excess")
    )
    return lookup(texts, centres, ["crowd"], "inner")


def _aggregate_mixed_buckets(
    entries: DataFrame, bucket_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` for each bucket that spans more than one connected component."""
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    return (
        entries.groupBy(*bucket_cols)
        .agg(is_mixed, *agg_exprs)
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _shingle_sets(texts: list[bytes], minhash: MinHash) -> pa.Array:
    sets = list(minhash.shingles(texts).sets())
    return pa.ListArray.from_arrays(
        offsets([len(shingles) for shingles in sets]),
        np.concatenate(sets).view(np.int64),
    )
