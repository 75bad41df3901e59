"""Find the few hashed keys, out of a very large set, that are shared by more than one owner.

Band keys and chunk digests outnumber documents 100 to 1, and most are unique. Shuffling one row per key would cost
more than shuffling the texts. Instead, each task packs its entries into one binary value per key partition (the
``pile`` column), Spark groups those values by key partition, and only the shared entries are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from daytrail.llm.arrays import offsets, concat_ranges, run_start_mask, mix64
from daytrail.llm.frames import get_shuffle_partitions
from daytrail.llm.shipping import ship_library

PARTITION_BYTES = 8 << 20
_SMALL_BUCKET_LIMIT = 8


def find_shared_entries(
    df: DataFrame,
    id_columns: Sequence[str],
    extract_entries: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    entry_dtype: np.dtype,
    estimated_entries: int,
) -> DataFrame:
    """Return each entry whose key has multiple owners at least once, with one column per field of ``entry_dtype``.

    ``extract_entries`` produces record arrays with the 64-bit fields ``key`` and ``owner``; an optional ``key_rest``
    field extends the key. The added ``later`` column is true in at least one row of each entry whose owner is not the
    lowest for its key. The added ``bucket`` column is a surrogate for the key, but keys with the same small set of
    owners get the same value. ``estimated_entries`` is only used to size the key partitions.

    Rows with equal values in the numeric ``id_columns`` must produce equal entries. Each task sorts and deduplicates
    its rows on those columns, so duplicates add no entries and a retry after executor loss produces the same output.

    Hot keys do not cause skew. For each key, a task sends only a few entries, plus those of the lowest owner, to the
    key's own partition. If there are more, the key is known to be shared, and the group goes to a salted partition.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    split_factor = 1 + estimated_entries * entry_dtype.itemsize // (
        shuffle_partitions * PARTITION_BYTES
    )
    num_key_partitions = shuffle_partitions * split_factor
    num_tasks = min(
        max(shuffle_partitions, -(-num_key_partitions // 2)), 4 * shuffle_partitions
    )
    fields = [
        (name, pa.from_numpy_dtype(entry_dtype[name])) for name in entry_dtype.names
    ]
    schema = pa.schema([*fields, ("later", pa.bool_()), ("bucket", pa.int64())])

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _coalesce_arrays(
            array
            for batch in _deduplicate_sorted(batches, id_columns)
            for array in extract_entries(batch)
        ):
            yield _pack_by_partition(entries, num_key_partitions)

    def filter_shared(packed_table: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            b"".join(packed_table["entries"].to_pylist()), entry_dtype
        )
        indices, group_sizes = _find_shared_indices(entries)
        shared = entries.take(indices)
        columns = [
            *(shared[name] for name in entry_dtype.names),
            _is_non_first_owner(shared["owner"], group_sizes),
            _assign_bucket_keys(shared, group_sizes),
        ]
        return pa.table(columns, schema=schema)

    ship_library(df.sparkSession)
    packed = df.sortWithinPartitions(*id_columns).mapInArrow(
        pack_entries, "pile int, entries binary"
    )
    return (
        packed.repartitionById(num_tasks, "pile")
        .groupBy("pile")
        .applyInArrow(filter_shared, from_arrow_schema(schema))
    )


def _deduplicate_sorted(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted batches on ``columns``, keeping the first row of each group."""
    previous = None
    for batch in filter(len, batches):
        values = np.column_stack([batch[name].to_numpy() for name in columns])
        is_new = np.append(
            not np.array_equal(values[0], previous),
            (values[1:] != values[:-1]).any(axis=1),
        )
        previous = values[-1]
        if is_new.any():
            yield batch.filter(is_new)


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= PARTITION_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def _find_shared_indices(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries whose key has multiple owners, sorted by key and owner, and the count per key."""
    indices = _find_duplicate_candidates(entries["key"])
    owners, *keys = (
        entries[name][indices]
        for name in ("owner", "key_rest", "key")
        if name in entries.dtype.names
    )
    order = np.lexsort([owners, *keys])
    group_starts = np.flatnonzero(
        np.any([run_start_mask(key[order]) for key in keys], axis=0)
    )
    group_sizes = np.diff(group_starts, append=len(order))
    is_shared = (
        owners[order[group_starts]] != owners[order[group_starts + group_sizes - 1]]
    )
    return (
        indices[order[concat_ranges(group_starts[is_shared], group_sizes[is_shared])]],
        group_sizes[is_shared],
    )


def _find_duplicate_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys whose low bits are not unique.

    Sorting the keys with their indices packed in is faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    indexed_keys = keys << index_bits | np.arange(len(keys))
    indexed_keys.sort()
    is_run_start = run_start_mask(indexed_keys >> index_bits)
    return indexed_keys[~(is_run_start & np.roll(is_run_start, -1))] & (
        (1 << index_bits) - 1
    )


def _is_non_first_owner(owners: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    return owners != np.repeat(owners[offsets(group_sizes)[:-1]], group_sizes)


def _assign_bucket_keys(shared: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return each entry's bucket key: a hash of the owners for small groups, otherwise the original key.

    This is safe because a partition with fewer than ``_SMALL_BUCKET_LIMIT`` entries for a key holds all of them.
    """
    group_starts = offsets(group_sizes)[:-1]
    owner_set_hashes = np.add.reduceat(
        mix64(mix64(shared["owner"]) + np.uint64(1)), group_starts
    ).view(np.int64)
    return np.repeat(
        np.where(
            group_sizes < _SMALL_BUCKET_LIMIT,
            owner_set_hashes,
            shared["key"][group_starts],
        ),
        group_sizes,
    )


def _pack_by_partition(entries: np.ndarray, num_partitions: int) -> pa.RecordBatch:
    shared_indices, group_sizes = _find_shared_indices(entries)
    is_overflow = _is_non_first_owner(entries["owner"][shared_indices], group_sizes) & (
        concat_ranges(np.zeros_like(group_sizes), group_sizes) >= _SMALL_BUCKET_LIMIT
    )
    unsalted_indices = np.delete(np.arange(len(entries)), shared_indices[is_overflow])
    shared_indices = shared_indices[
        np.repeat(group_sizes > _SMALL_BUCKET_LIMIT, group_sizes)
    ]
    salt = entries["owner"].sum()
    partition_ids = mix64(
        np.concatenate(
            [entries["key"][unsalted_indices], entries["key"][shared_indices] ^ salt]
        )
    ) % np.uint64(num_partitions)
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
    )
    partition_ids = partition_ids[order].astype(np.int32)
    entries = entries.take(np.concatenate([unsalted_indices, shared_indices])[order])
    partition_starts = np.flatnonzero(run_start_mask(partition_ids))
    byte_offsets = (
        np.append(partition_starts, len(entries)) * entries.itemsize
    ).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(partition_starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(entries)],
    )
    return pa.record_batch({"pile": partition_ids[partition_starts], "entries": packed})
