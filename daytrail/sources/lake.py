"""Data lake: a root folder holding bronze, silver and gold datasets under keys such as ``silver/music/plays``."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from daytrail.session import configure_session, new_scratch_path
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.paths import StoragePath
from daytrail.sources.table import Table


class Lake:
    """Storage for job output, with a registry that maintenance jobs use to discover tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = StoragePath(spark, root)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Lake:
        """Create an empty lake in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, key: str) -> StoragePath:
        """Validate ``key`` and return its storage path."""
        if {"", ".", ".."}.intersection(key.split("/")):
            raise ValueError(f"{key!r} is no key inside the lake.")
        return self.root / key

    def table(self, key: str) -> Table:
        """Return the table for ``key``, whether or not it exists yet."""
        return self._tables.setdefault(key, Table(self.spark, str(self.path(key))))

    def register(self, key: str) -> Table:
        """Register a table if it is not already registered and return it. Jobs use this to open their output tables."""
        table = self.table(key)
        marker_path = self.root / "_registry" / quote(key, safe="")
        if not marker_path.exists():
            with suppress(FileExistsError):
                marker_path.publish_text("")
        return table

    def registered_keys(self) -> list[str]:
        """Return the keys of all registered tables."""
        return [unquote(name) for name in (self.root / "_registry").glob("[^.]*")]

    def folders(
        self, key: str, schema: StructType | str, by_kind: bool = False
    ) -> DayPartitionedStore:
        """Return the day-partitioned bronze dataset for ``key``."""
        return DayPartitionedStore(
            self.spark,
            str(self.path(key)),
            schema,
            by_kind,
            partial(self.register, f"index/{key}"),
        )
