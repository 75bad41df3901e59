"""Cluster near-duplicates using LSH buckets, exact Jaccard verification and union-find, without materializing pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.llm.arrays import as_list, offsets, concat_ranges, mix64, iter_text_slices
from daytrail.llm.crowds import (
    find_guaranteed_edges,
    deviation_buckets,
    deviations_from_core,
    with_bucket_clusters,
)
from daytrail.llm.frames import Materializer, digest, stored, working_tables
from daytrail.llm.minhash import MinHash
from daytrail.llm.shared_keys import find_shared_entries
from daytrail.llm.union_find import union_find
from daytrail.operators.components import relabel
from daytrail.operators.lookup import lookup

_BAND_ENTRY_DTYPE = np.dtype([("key", np.int64), ("owner", np.int64)])


@dataclass(frozen=True)
class BlockLimits:
    """Approximate limits, in texts and in bytes, on how much of a bucket one task compares at a time."""

    texts: int
    text_bytes: int

    def load(self) -> Column:
        """Return a text's weight against the byte limit, based on its ``length`` column."""
        return F.least(
            F.greatest("length", F.lit(self.text_bytes // self.texts)),
            F.lit(self.text_bytes),
        )

    def parts(self, load: Column) -> Column:
        """Return the number of blocks needed for a total ``load``."""
        return F.ceil(load / self.text_bytes)


# A text can be the pivot of one bucket per band, so keep each bucket's contribution to the pivot's cell small.
_CELL = BlockLimits(texts=24, text_bytes=1 << 18)
# A bucket with more blocks than this outside its main component is dense: pruning it is cheaper than verifying it.
_MAX_BLOCKS = 1
# Indexing a cell costs about as much as comparing this many of its texts with all others.
_MAX_SCANS = 5
_SLICE_BYTES = 1 << 17


def band_entries(text_hashes: np.ndarray, band_keys: np.ndarray) -> np.ndarray:
    """Build one entry per text and band from each text's ``xxhash64`` and its row of band keys."""
    entries = np.empty(band_keys.shape, _BAND_ENTRY_DTYPE)
    entries["key"], entries["owner"] = band_keys | 1, text_hashes[:, None]
    return entries.ravel()


def exact_duplicate_keys(text_hashes: np.ndarray) -> np.ndarray:
    """Return the keys that group identical texts. They are even, whereas ``band_entries`` keys are odd."""
    return mix64(text_hashes).view(np.int64) & ~1


def exact_duplicate_entries(
    text_hashes: np.ndarray, occurrence_hashes: np.ndarray
) -> np.ndarray:
    """Build one entry per occurrence of a text."""
    entries = np.empty(len(text_hashes), _BAND_ENTRY_DTYPE)
    entries["key"], entries["owner"] = (
        exact_duplicate_keys(text_hashes),
        occurrence_hashes,
    )
    return entries


def find_shared_buckets(
    df: DataFrame,
    id_column: str,
    extract_entries: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    text_count: int,
    minhash: MinHash,
) -> DataFrame:
    """Return the ``xxhash64`` (``owner``) of each text that shares buckets with others, and those buckets' ``keys``.

    ``extract_entries`` converts rows to ``band_entries`` and must produce equal entries for equal ``id_column`` values.
    Near-duplicates collide in most bands, so small buckets with the same texts are merged. If it also produces
    ``exact_duplicate_entries``, the ``exact_duplicate_keys`` of texts that occur more than once are returned as owners
    too, with empty ``keys``.
    """
    shared = find_shared_entries(
        df, [id_column], extract_entries, _BAND_ENTRY_DTYPE, text_count * minhash.bands
    )
    is_band = F.col("key") % 2 != 0
    owner = F.when(is_band, F.col("owner")).otherwise(F.col("key"))
    bucket = F.when(is_band, F.col("bucket"))
    memberships = shared.select(owner.alias("owner"), bucket.alias("bucket")).distinct()
    return (
        memberships.repartition("owner")
        .groupBy("owner")
        .agg(F.collect_list("bucket").alias("keys"))
    )


def cluster_near_duplicates(
    texts: DataFrame, buckets: DataFrame, minhash: MinHash, block: BlockLimits
) -> DataFrame:
    """Return the ``digest`` and ``component`` of each distinct ``text`` that has a non-identical near-duplicate.

    ``buckets`` is the output of ``find_shared_buckets`` for the texts. The connected components match those of an
    all-pairs comparison within every bucket, regardless of bucket size:

    1. Deduplicate identical texts and drop texts that share no bucket with another.
    2. Send each text to the cell (comparison group) of each of its buckets' pivots and verify it against the others
       there. This resolves small buckets. A large bucket is split across many cells, which usually connects most of it
       through its pivot.
    3. Apply the exact filters in ``crowds`` to buckets with more than one ``block`` still unconnected. They add edges
       that need no verification, and move the remaining texts to smaller buckets where that saves comparisons.
    4. Compare the texts still unconnected in a large bucket against the whole bucket, block by block. Only this step
       can be superlinear in corpus size, and only for dense clusters whose texts have no rare distinguishing shingles.
    """
    with working_tables(texts.sparkSession) as store:
        candidates = store(_find_candidates(texts, buckets))
        members = store(_bucket_members(candidates))
        labels = union_find(
            _find_verified_edges(_build_pivot_cells(members), candidates, minhash),
            store,
        )
        labels = _resolve_large_buckets(
            members, labels, candidates, minhash, block, store
        )
        return stored(candidates.join(labels, "node").select("digest", "component"))


def with_first_of_group(df: DataFrame, groups: DataFrame, place: Column) -> DataFrame:
    """Add ``first``: the minimum ``place`` among rows with the same ``digest`` or component, or null if unique."""
    digest_stats = df.groupBy("digest").agg(
        F.min(place).alias("first"), F.count("*").alias("copies")
    )
    duplicates = stored(
        digest_stats.join(groups, "digest", "left").filter(
            "copies > 1 or component is not null"
        )
    )
    first_by_component = duplicates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    first_by_digest = lookup(duplicates, first_by_component, ["component"]).select(
        "digest", F.coalesce("leader", "first").alias("first")
    )
    return df.join(stored(first_by_digest), "digest", "left")


def _find_candidates(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each distinct text that belongs to a bucket, with its bucket ``keys``.

    Uses an aggregation instead of a join so that duplicates are dropped before the shuffle.
    """
    hashed_texts = texts.select("text", F.xxhash64("text").alias("owner"))
    combined = hashed_texts.unionByName(
        buckets.filter("size(keys) > 0"), allowMissingColumns=True
    )
    grouped = combined.groupBy("owner").agg(
        F.collect_set("text").alias("texts"),
        F.first("keys", ignorenulls=True).alias("keys"),
    )
    bucketed_texts = grouped.filter("keys is not null").select(
        "owner", "keys", F.explode("texts").alias("text")
    )
    candidates = bucketed_texts.withColumn("digest", digest("text"))
    return candidates.withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.octet_length("text")}
    )


def _bucket_members(candidates: DataFrame) -> DataFrame:
    members = candidates.select(
        F.explode("keys").alias("key"), "node", "owner", "length"
    )
    buckets = members.groupBy("key").agg(
        F.min_by("node", "owner").alias("pivot"),
        _CELL.parts(F.sum(_CELL.load())).alias("cells"),
    )
    return lookup(members, buckets, ["key"], "inner")


def _build_pivot_cells(members: DataFrame) -> DataFrame:
    """Assign each text to one cell per pivot: with its whole bucket if small, else with a split of its largest one."""
    split_id = F.when(F.min("cells") > 1, F.pmod(F.min("owner"), F.max("cells")))
    assignments = (
        members.filter("node != pivot")
        .groupBy("pivot", "node")
        .agg(split_id.alias("part"))
    )
    cells = assignments.select(
        F.xxhash64("pivot", "part").alias("cell"),
        F.explode(F.array("pivot", "node")).alias("node"),
    )
    return cells.distinct().withColumn("component", F.col("node"))


def _resolve_large_buckets(
    members: DataFrame,
    labels: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block: BlockLimits,
    store: Materializer,
) -> DataFrame:
    unresolved = members.filter("cells > 1 and node != pivot")
    if unresolved.isEmpty():
        return labels
    unresolved = store(
        _with_components(unresolved.select("key", "node", "owner", "length"), labels)
    )
    blocks = store(_plan_blocks(unresolved, block))
    dense_keys = blocks.filter(F.col("other_blocks") > _MAX_BLOCKS).select("key")
    if not dense_keys.isEmpty():
        members = lookup(unresolved, dense_keys, ["key"], "left_semi")
        pruned_members, labels = _prune_dense_buckets(
            members, labels, candidates, minhash, block, store
        )
        sparse_members = lookup(unresolved, dense_keys, ["key"], "left_anti")
        unresolved = store(
            _with_components(sparse_members.unionByName(pruned_members), labels)
        )
        blocks = store(_plan_blocks(unresolved, block))
    return _merge_components(
        labels,
        _find_verified_edges(
            _build_block_cells(unresolved, blocks), candidates, minhash
        ),
        store,
    )


def _with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    return relabel(df.withColumn("component", F.col("node")), "component", labels)


def _merge_components(
    labels: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    return union_find(edges.union(labels.select("component", "node")), store)


def _prune_dense_buckets(
    members: DataFrame,
    labels: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block: BlockLimits,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket members to verify in place of the dense buckets, and labels updated with guaranteed edges."""
    members = with_bucket_clusters(members, store)
    texts = (
        members.select("crowd", "node")
        .distinct()
        .join(candidates.select("node", "text"), "node")
    )
    texts = deviations_from_core(texts, minhash, store)
    labels = _merge_components(labels, find_guaranteed_edges(texts), store)
    rebucketed = deviation_buckets(_with_components(texts, labels), minhash, store)
    rebucketed = store(
        _with_components(
            rebucketed.join(candidates.select("node", "owner", "length"), "node"),
            labels,
        )
    )

    def estimate_cost(buckets: DataFrame, sign: int) -> DataFrame:
        assignments = _with_blocks(buckets, _plan_blocks(buckets, block))
        return assignments.select(
            "crowd",
            (sign * block.load().cast("double") * F.col("partners")).alias("cost"),
        )

    savings = estimate_cost(_with_components(members, labels), 1).union(
        estimate_cost(rebucketed, -1)
    )
    improved_clusters = store(
        savings.groupBy("crowd")
        .agg(F.sum("cost").alias("saved"))
        .filter("saved > 0")
        .select("crowd")
    )
    unchanged_members = lookup(members, improved_clusters, ["crowd"], "left_anti")
    return (
        lookup(rebucketed, improved_clusters, ["crowd"], "left_semi")
        .unionByName(unchanged_members)
        .drop("crowd"),
        labels,
    )


def _plan_blocks(members: DataFrame, limits: BlockLimits) -> DataFrame:
    """Return the largest (``main``) component of each multi-component bucket, and block counts for it and the rest.

    Large blocks only help by reducing replication of the other side, so main blocks are small when that side is small.
    """
    components = members.groupBy("key", "component").agg(
        F.sum(limits.load()).alias("load")
    )
    other_load = F.sum("load") - F.max("load")
    main_block_bytes = F.least(
        F.greatest(other_load, F.lit(limits.text_bytes / 10)), F.lit(limits.text_bytes)
    )
    buckets = components.groupBy("key").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.max("load") / main_block_bytes).alias("main_blocks"),
        limits.parts(other_load).alias("other_blocks"),
    )
    return buckets.filter("other_blocks > 0")


def _with_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each member a ``block``, to be compared with the first ``partners`` blocks.

    Blocks of the main component are numbered last and are never compared with each other.
    """
    in_main = F.col("component") == F.col("main")
    other_blocks = F.col("other_blocks")
    block = F.when(in_main, other_blocks + F.pmod("owner", "main_blocks")).otherwise(
        F.pmod("owner", other_blocks)
    )
    num_partners = F.when(in_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    return lookup(members, blocks, ["key"], "inner").withColumns(
        {"block": block, "partners": num_partners}
    )


def _build_block_cells(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build one cell for each pair of blocks to compare."""
    cell = F.xxhash64(
        "key", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        _with_blocks(members, blocks)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .filter("block != partner")
        .select(cell.alias("cell"), "node", "component")
    )


def _find_verified_edges(
    cells: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components whose texts are verified near-duplicates within a cell.

    Cells vary in size, so range partitioning is used instead of hash partitioning to balance row counts.
    """
    cell_texts = cells.join(candidates.select("node", "text"), "node").select(
        "cell", "component", "text"
    )
    ordered = cell_texts.repartitionByRange("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(partial(_verify_cells, minhash=minhash), "a long, b long")


def _verify_cells(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                cells = as_list(batch["cell"][row_slice])
                components = as_list(batch["component"][row_slice])
                yield from zip(
                    cells, components, minhash.shingles(texts).sets(), strict=True
                )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, cell in groupby(iter_members(), itemgetter(0)):
            _, components, shingle_sets = zip(*cell, strict=True)
            yield from _spanning_edges(components, shingle_sets, minhash)

    for edges in batched(iter_edges(), 100_000):
        yield pa.record_batch(list(np.array(edges, np.int64).T), names=["a", "b"])


def _spanning_edges(
    components: Sequence[int], shingle_sets: Sequence[np.ndarray], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect all components in a cell that contain near-duplicates of each other.

    For any two texts in different components, at least one is outside the main component, so only the outside texts
    need comparing against all others. One text from the main component goes first, as it usually merges most of them.
    """
    if len(shingle_sets) <= _MAX_SCANS:
        yield from _pairwise_edges(components, shingle_sets, minhash)
        return
    labels = np.array(components)
    intersections = _IntersectionScanner(shingle_sets)
    main_index = np.argsort(labels)[len(labels) // 2]
    outside_indices = (
        index
        for index in range(len(shingle_sets))
        if labels[index] != labels[main_index]
    )
    for num_scans, index in enumerate(chain([main_index], outside_indices)):
        if num_scans == _MAX_SCANS:
            intersections = IntersectionIndex(shingle_sets)
        is_new_match = minhash.accepts(*intersections.with_all(index)) & (
            labels != labels[index]
        )
        for matched_label in set(labels[is_new_match].tolist()):
            yield labels[index], matched_label
            labels[labels == matched_label] = labels[index]


def _pairwise_edges(
    labels: Sequence[int], shingle_sets: Sequence[np.ndarray], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    for i, j in combinations(range(len(shingle_sets)), 2):
        if labels[i] != labels[j]:
            merged = np.concatenate([shingle_sets[i], shingle_sets[j]])
            merged.sort(kind="stable")
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            if minhash.accepts(intersection_size, len(merged) - intersection_size):
                yield labels[i], labels[j]
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]


class _IntersectionScanner:
    """Computes exact intersection sizes of sorted, non-empty sets by looking up every element in the query set."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sets = sets
        self._elements = np.concatenate(sets)
        self._sizes = np.array(list(map(len, sets)))

    def with_all(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``set_id`` with every set."""
        query = self._sets[set_id]
        in_query = (
            query.take(query.searchsorted(self._elements), mode="clip")
            == self._elements
        )
        intersection_sizes = np.add.reduceat(
            in_query, offsets(self._sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, self._sizes + len(query) - intersection_sizes


class IntersectionIndex:
    """Computes exact intersection sizes of similar sets from an inverted index of their deviations from the core.

    The core consists of the elements present in most sets. Two sets differ in exactly the elements where one deviates
    from it and the other does not. Near-duplicates have few deviations, so this reads far less data than comparing the
    full sets.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(elements) for elements in sets])
        _, codes, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        is_core = 2 * frequencies > len(sets)
        core_codes = np.flatnonzero(is_core)
        in_core = is_core[codes]
        is_missing = np.ones((len(sets), len(core_codes)), bool)
        is_missing[set_ids[in_core], np.searchsorted(core_codes, codes[in_core])] = (
            False
        )
        missing_set_ids, missing_core_indices = np.nonzero(is_missing)

        set_ids = np.concatenate([set_ids[~in_core], missing_set_ids])
        codes = np.concatenate([codes[~in_core], core_codes[missing_core_indices]])
        self._codes = codes[np.argsort(set_ids, kind="stable")]
        self._deviations = np.bincount(set_ids, minlength=len(sets))
        self._code_bounds = offsets(self._deviations)
        self._owners = set_ids[np.argsort(codes)]
        self._owner_bounds = offsets(np.bincount(codes))

    def with_all(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``set_id`` with every set."""
        query_codes = self._codes[
            self._code_bounds[set_id] : self._code_bounds[set_id + 1]
        ]
        posting_starts = self._owner_bounds[query_codes]
        matching_set_ids = self._owners[
            concat_ranges(
                posting_starts, self._owner_bounds[query_codes + 1] - posting_starts
            )
        ]
        symmetric_diff_sizes = (
            self._deviations
            + len(query_codes)
            - 2 * np.bincount(matching_set_ids, minlength=len(self._sizes))
        )
        intersection_sizes = (
            self._sizes + self._sizes[set_id] - symmetric_diff_sizes
        ) // 2
        return intersection_sizes, intersection_sizes + symmetric_diff_sizes
