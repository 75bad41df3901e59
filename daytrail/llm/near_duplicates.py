"""Detect near-duplicate documents with circulant MinHash and verify them with exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.llm.arrays import offsets, make_text_udf
from daytrail.llm.frames import (
    digest,
    select_id_and_text,
    read_table,
    stored,
    text_or_empty,
    working_tables,
)
from daytrail.llm.minhash import MinHash, word_shingles
from daytrail.llm.sieve import passes_bloom_filter
from daytrail.llm.similarity import (
    BlockLimits,
    band_entries,
    cluster_near_duplicates,
    find_shared_buckets,
    with_first_of_group,
)

_DEFAULT_BLOCK_LIMITS = BlockLimits(texts=4096, text_bytes=4 << 20)
_SKETCH_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("band_keys", pa.list_(pa.int64()))]
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block: BlockLimits = _DEFAULT_BLOCK_LIMITS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and text ``digest`` per row.

    Two documents match if their word shingle sets have a Jaccard similarity of at least ``threshold``. Text is
    ASCII-lowercased and split on ASCII whitespace; texts with fewer than ``shingle_words`` words yield one shingle.
    Every match is verified on the full sets, and the LSH false negative rate at the threshold is at most 1 in 100,000.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is marked ``kept``.

    Null, empty and blank texts have no shingles and never match. Duplicate rows get identical results. A row with a
    null id is kept only if all ids in its component are null. Other columns are ignored.
    """
    minhash = MinHash(
        word_shingles,
        shingle_words,
        threshold,
        coordinates=256,
        universe_bits=20,
        miss_chance=1e-5,
    )
    docs = select_id_and_text(docs)
    sketch_col = make_text_udf(
        partial(_compute_sketches, minhash=minhash), _SKETCH_TYPE
    )("text").alias("sketch")
    sketches = docs.select(
        "doc_id",
        digest("text").alias("digest"),
        F.xxhash64("text").alias("owner"),
        sketch_col,
    )
    sketches = stored(sketches.select("doc_id", "digest", "owner", "sketch.*"))

    band_keys = sketches.filter("n_shingles > 0").select("owner", "band_keys")
    with working_tables(docs.sparkSession) as store:
        buckets = store(
            find_shared_buckets(
                band_keys, "owner", _iter_bucket_entries, sketches.count(), minhash
            )
        )

        # Most texts share no LSH bucket with another text, so filter them out before the shuffle.
        candidates = docs.filter(
            passes_bloom_filter(F.xxhash64("text"), buckets.select("owner"))
        )
        clusters = cluster_near_duplicates(candidates, buckets, minhash, block)
    component_id = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("first")), "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return with_first_of_group(sketches, clusters, F.col("doc_id")).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated by id and text and with all columns preserved."""
    canonical_docs = find_near_duplicates(docs, shingle_words, threshold).filter("kept")
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(text_or_empty()).alias("digest"),
    )
    unique_rows = docs.select(
        join_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_rows.join(
        canonical_docs.select(F.struct("doc_id", "digest").alias("key")).distinct(),
        "key",
    ).select("row.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    ).drop("digest")


def _compute_sketches(texts: list[bytes], minhash: MinHash) -> pa.Array:
    shingles = minhash.shingles(texts)
    shingle_counts = np.array(
        [len(shingle_set) for shingle_set in shingles.sets()], np.int64
    )
    band_keys = pa.ListArray.from_arrays(
        offsets((shingle_counts > 0) * minhash.bands),
        minhash.band_keys(shingles).ravel(),
    )
    return pa.StructArray.from_arrays(
        [shingle_counts, band_keys], fields=list(_SKETCH_TYPE)
    )


def _iter_bucket_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield band_entries(
        batch["owner"].to_numpy(),
        batch["band_keys"].flatten().to_numpy().reshape(len(batch), -1),
    )
