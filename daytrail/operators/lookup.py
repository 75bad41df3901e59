"""Joins that enrich a DataFrame from a lookup table or filter it by a set of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.functions.json_values import row_as_json

# Measured as serialized JSON, which approximates the size of the rows in a hash table.
BROADCAST_BYTES = 32 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    only_if: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` on ``key`` and the optional ``only_if`` condition. Null keys never match.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed keys across several tasks.
    Skew handling requires both sides to be shuffled for this join, but Spark would skip the shuffle for a
    table that was just grouped by the key. Joining on a struct of the key forces a shuffle on both sides.
    """
    lookup_df = (
        table.dropna(subset=list(key))
        .withColumn("_entry_key", F.struct(*key))
        .drop(*key)
    )
    keys_match = F.struct(*key) == F.col("_entry_key")
    return df.join(
        lookup_df, keys_match if only_if is None else keys_match & only_if, how
    ).drop("_entry_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly measure ``df`` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return _with_join_hint(df, _is_broadcastable(df))


def _is_broadcastable(df: DataFrame) -> bool:
    return (
        df.agg(F.sum(F.octet_length(row_as_json(["*"])))).first()[0] or 0
    ) <= BROADCAST_BYTES


def _with_join_hint(df: DataFrame, is_small: bool) -> DataFrame:
    """Set the join strategy explicitly, since Spark would otherwise choose it from compressed file sizes."""
    return df.hint("broadcast" if is_small else "merge")


class KeySet:
    """Join keys, sized once and reused to filter several DataFrames. If ``is_small``, filtering needs no shuffle."""

    def __init__(self, keys_df: DataFrame) -> None:
        self._key = F.struct(*keys_df.columns)
        struct_keys_df = keys_df.select(self._key.alias("_key"))
        self.is_small = _is_broadcastable(struct_keys_df)
        self._keys = _with_join_hint(struct_keys_df, self.is_small)

    def kept_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, using a null-safe semi join."""
        return df.join(self._keys, self._key == F.col("_key"), "left_semi")

    def dropped_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, using a null-safe anti join."""
        return df.join(self._keys, self._key == F.col("_key"), "left_anti")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a null-safe semi join on all columns of ``keys_df``. Small key sets are broadcast to avoid a shuffle."""
    return KeySet(keys_df).kept_in(df)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a null-safe anti join, returning the rows that ``semi_join`` excludes."""
    return KeySet(keys_df).dropped_from(df)


def require_unique(df: DataFrame, key: Sequence[str], dataset_name: str) -> None:
    """Raise ``DuplicateKeyError`` with an example key if ``df`` is not unique by ``key``."""
    duplicates_df = (
        df.groupBy(*key).agg(F.count("*").alias("_copies")).filter(F.col("_copies") > 1)
    )
    if example := duplicates_df.select(*key).first():
        raise DuplicateKeyError(
            f"{dataset_name} holds the key {example.asDict()} more than once."
        )
