"""Upserts and other keyed table writes whose cost scales with the batch size.

Existing rows are filtered to the batch's keys before any ranking or comparison. New rows are appended. Only
partitions with updated or deleted rows are rewritten, and a batch with no changes writes nothing. A partition
with too many folders is also compacted, so that small streaming appends do not accumulate.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytrail.functions.json_values import row_as_json
from daytrail.functions.text import column_named
from daytrail.operators.columns import union_all
from daytrail.operators.layout import repartition_by_range, estimate_size
from daytrail.operators.lookup import KeySet, require_unique, semi_join, anti_join
from daytrail.operators.ranking import keep_first
from daytrail.session import cached
from daytrail.sources.table import (
    Partition,
    Snapshot,
    Table,
    WriteReport,
    rebalance_for_write,
    count_rows_by_partition,
)

MOST_FOLDERS = 64


@dataclass(frozen=True)
class MergeReport:
    """Merge result: the write report, counts of distinct and new batch keys, and their partitions (None for all)."""

    write: WriteReport
    batch_keys: int
    keys_added: int
    partitions: Collection[Partition] | None


def save(
    table: Table,
    df: DataFrame | pd.DataFrame,
    key: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> WriteReport:
    """Upsert ``df`` into the table if a primary key is given; otherwise overwrite the table."""
    if isinstance(df, pd.DataFrame):
        df = table.spark.createDataFrame(df)
    if not isinstance(df, DataFrame):
        raise TypeError(
            f"Only a Spark or pandas DataFrame can be stored, not {type(df).__name__}."
        )
    return (
        upsert(table, df, key, partition_by)
        if key
        else table.overwrite(df, partition_by)
    )


def upsert(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    withdrawn: DataFrame | None = None,
) -> WriteReport:
    """Update the rows that match ``batch_df`` by key and insert the rest, creating the table if needed.

    A row that moves to another partition is removed from its old one. Existing rows with a key in ``withdrawn``
    are deleted in the same write. As in SQL, keys containing nulls never match.
    """
    if not key:
        raise ValueError("An upsert needs at least one key column.")
    snapshot = table.snapshot()
    with cached(batch_df, fill=False):
        require_unique(batch_df, key, "The batch")
        if not snapshot.exists:
            return table.swap(
                snapshot, (), rebalance_for_write(batch_df, partition_by), partition_by
            )

        keys_df = (
            batch_df.select(*key)
            if withdrawn is None
            else batch_df.select(*key).union(withdrawn.select(*key))
        )
        needs_full_scan = withdrawn is not None or not set(partition_by) <= set(key)
        target_df = snapshot.read(
            None if needs_full_scan else count_rows_by_partition(batch_df, partition_by)
        )
        return _replace_changed_rows(
            table,
            snapshot,
            semi_join(target_df, keys_df.dropna()),
            batch_df,
            key,
            partition_by,
        )


def upsert_by_precedence(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    precedence: Sequence[Column],
    partition_by: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> MergeReport:
    """Upsert a batch, keeping the existing or incoming row per key that ranks first by ``precedence``.

    Ties favor the incoming row. Batches may arrive out of order, contain duplicate keys or be replayed. All rows of a
    key must belong to one partition. ``transform`` is applied to the batch and must be row-wise. The batch is read
    several times, so cache it if it is expensive to compute. Deduplication and the write share a single shuffle.
    """
    range_cols = list(dict.fromkeys([*partition_by, *key]))
    size_estimate = estimate_size(batch_df, key)
    source_df = (
        keep_first(batch_df, key, precedence) if size_estimate.has_hot_key else batch_df
    )
    snapshot = table.snapshot()
    deduped_df = keep_first(
        repartition_by_range(transform(source_df), range_cols, size_estimate),
        range_cols,
        precedence,
    )
    if not snapshot.exists:
        report = table.swap(snapshot, (), deduped_df, partition_by)
        return MergeReport(report, report.row_count, report.row_count, None)

    with cached(deduped_df, fill=False):
        batch_counts = count_rows_by_partition(deduped_df, partition_by)
        # Match on keys alone first to avoid shuffling full rows, existing or incoming, that have no conflict.
        with cached(
            semi_join(
                snapshot.read(batch_counts).select(*range_cols), deduped_df.select(*key)
            ),
            fill=False,
        ) as matched_df:
            match_counts = count_rows_by_partition(matched_df, partition_by)
            keys_df = matched_df.select(*key)
            if match_counts:
                report = _merge_with_conflicts(
                    table,
                    snapshot,
                    deduped_df,
                    keys_df,
                    match_counts,
                    precedence,
                    partition_by,
                )
            else:
                report = _apply_changes(
                    table,
                    snapshot,
                    deduped_df.limit(0),
                    keys_df,
                    (),
                    partition_by,
                    in_place=deduped_df,
                )
    return MergeReport(
        report,
        batch_counts.total(),
        batch_counts.total() - match_counts.total(),
        set(batch_counts),
    )


def insert_missing(
    table: Table, batch_df: DataFrame, key: Sequence[str], partition_by: Sequence[str]
) -> WriteReport:
    """Append the rows whose key is not yet in their partition, leaving existing rows unchanged.

    ``batch_df`` must be unique by key. It is read several times unless the table is new, so cache it if expensive.
    """
    snapshot = table.snapshot()
    if not snapshot.exists:
        return table.swap(
            snapshot, (), rebalance_for_write(batch_df, partition_by), partition_by
        )
    matched_df = semi_join(
        snapshot.read(count_rows_by_partition(batch_df, partition_by)).select(*key),
        batch_df.select(*key),
    )
    return _apply_changes(
        table,
        snapshot,
        batch_df.join(matched_df, list(key), "left_anti"),
        matched_df,
        (),
        partition_by,
    )


def replace_groups(
    table: Table,
    groups_df: DataFrame,
    df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    partitions: Collection[Partition] | None = None,
) -> WriteReport:
    """Replace all rows that match ``groups_df`` on its columns with ``df``, which must be unique by ``key``.

    ``partitions`` lists the partitions that may contain matching rows; by default, all are scanned.
    """
    snapshot = table.snapshot()
    if not snapshot.exists:
        return table.swap(
            snapshot, (), rebalance_for_write(df, partition_by), partition_by
        )
    return _replace_changed_rows(
        table,
        snapshot,
        semi_join(snapshot.read(partitions), groups_df),
        df,
        key,
        partition_by,
    )


def replace_partitions(
    table: Table, df: DataFrame, partition_by: Sequence[str], covering: DataFrame
) -> WriteReport:
    """Overwrite every partition present in ``covering`` with ``df``, clearing those for which it has no rows."""
    snapshot = table.snapshot()
    partitions = (
        count_rows_by_partition(covering, partition_by) if snapshot.exists else ()
    )
    return table.swap(
        snapshot, partitions, rebalance_for_write(df, partition_by), partition_by
    )


def _merge_with_conflicts(
    table: Table,
    snapshot: Snapshot,
    deduped_df: DataFrame,
    matched_keys_df: DataFrame,
    matched_partitions: Collection[Partition],
    precedence: Sequence[Column],
    partition_by: Sequence[str],
) -> WriteReport:
    """Merge a deduplicated batch, resolving conflicts on the keys in ``matched_keys_df`` by ``precedence``."""
    key = matched_keys_df.columns
    matched_keys = KeySet(matched_keys_df)
    target_df = matched_keys.kept_in(snapshot.read(matched_partitions))
    inserts_df = matched_keys.dropped_from(deduped_df)
    with cached(
        _select_updates(matched_keys.kept_in(deduped_df), target_df, key, precedence),
        fill=False,
    ) as updates_df:
        in_place = (
            inserts_df
            if matched_keys.is_small
            else rebalance_for_write(inserts_df, partition_by)
        )
        changed_partitions = count_rows_by_partition(updates_df, partition_by)
        return _apply_changes(
            table,
            snapshot,
            updates_df,
            updates_df.select(*key),
            changed_partitions,
            partition_by,
            in_place,
        )


def _select_updates(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    precedence: Sequence[Column],
) -> DataFrame:
    """Return the source rows that take precedence over their matching target row and differ from it."""
    combined_df = union_all([source_df.withColumn("_incoming", F.lit(True)), target_df])
    row_json = row_as_json(map(column_named, combined_df.drop("_incoming").columns))
    window = Window.partitionBy(*key).orderBy(*precedence, F.desc("_incoming"))
    ranked_df = combined_df.withColumns(
        {"_rank": F.row_number().over(window), "_beaten": F.lead(row_json).over(window)}
    )
    updates_df = ranked_df.where(
        F.col("_incoming")
        & (F.col("_rank") == 1)
        & ~row_json.eqNullSafe(F.col("_beaten"))
    )
    return updates_df.drop("_incoming", "_rank", "_beaten")


def _replace_changed_rows(
    table: Table,
    snapshot: Snapshot,
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
) -> WriteReport:
    """Replace the rows in ``old_df`` with those in ``new_df``, skipping keys whose row is unchanged."""
    combined_df = union_all(
        [
            new_df.withColumn("_is_new", F.lit(True)),
            old_df.withColumn("_is_new", F.lit(False)),
        ]
    )
    row_json = row_as_json(map(column_named, combined_df.drop("_is_new").columns))
    window = Window.partitionBy(*key)
    is_unchanged = (F.count("*").over(window) == 2) & (
        F.min(row_json).over(window) == F.max(row_json).over(window)
    )
    flagged_df = combined_df.withColumn(
        "_unchanged", is_unchanged & F.bool_or("_is_new").over(window)
    )
    with cached(
        flagged_df.where("not _unchanged").drop("_unchanged"), fill=False
    ) as changes_df:
        added_df = changes_df.where("_is_new").drop("_is_new")
        removed_df = changes_df.where("not _is_new")
        return _apply_changes(
            table,
            snapshot,
            added_df,
            removed_df.select(*key),
            count_rows_by_partition(removed_df, partition_by),
            partition_by,
        )


def _apply_changes(
    table: Table,
    snapshot: Snapshot,
    added_df: DataFrame,
    stale_keys_df: DataFrame,
    changed_partitions: Collection[Partition],
    partition_by: Sequence[str],
    in_place: DataFrame | None = None,
) -> WriteReport:
    """Append ``added_df``, rewrite ``changed_partitions`` without the stale keys, and compact fragmented partitions.

    ``in_place`` holds additional rows to append that are already partitioned for writing.
    """
    retained_dfs = (
        [anti_join(snapshot.read(changed_partitions), stale_keys_df)]
        if changed_partitions
        else []
    )
    if fragmented_partitions := snapshot.crowded_partitions(MOST_FOLDERS).difference(
        changed_partitions
    ):
        retained_dfs.append(snapshot.read(fragmented_partitions))
    output_df = rebalance_for_write(union_all([added_df, *retained_dfs]), partition_by)
    if in_place is not None:
        output_df = union_all([in_place, output_df])
        added_df = union_all([in_place, added_df])
    return table.swap(
        snapshot,
        {*changed_partitions, *fragmented_partitions},
        output_df,
        partition_by,
        news=added_df if retained_dfs else None,
    )
