"""Partitioned Parquet tables with atomic commits.

Spark cannot safely overwrite Parquet files that the same job reads, and a failed overwrite loses data. Each
write therefore goes to a new directory, and a JSON manifest then lists the directories that make up the table::

    data/_write=<id>/<column>=<value>/part-*.parquet
    versions/00000001.json

Readers see the latest committed version. Directories that are no longer referenced are retained for in-flight
readers. A table supports one writer at a time; a concurrent writer fails instead of causing a lost update.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytrail.sources.paths import RunOwnedDirectory, StoragePath

PREVIEW_ROWS = 5

_WRITE_COLUMN = "_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_HISTORY_SCHEMA = """
    version int, written_at timestamp, row_count bigint, rows_carried bigint, column_count int,
    preview array<string>, folders array<string>, retired array<string>"""

# Partition column values as strings. Both null and the empty string are represented as "".
Partition = tuple[str, ...]


@dataclass(frozen=True)
class WriteReport:
    """Metrics for one write: the incoming row count, a JSON preview and the number of existing rows rewritten."""

    version: int
    row_count: int
    column_count: int
    preview: list[str]
    rows_carried: int = 0


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Version 0 represents a table that does not exist yet."""

    data: StoragePath
    version: int
    schema: StructType
    partition_by: tuple[str, ...]
    folders: tuple[str, ...]

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.version > 0

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return set(map(_parse_partition_path, self.folders))

    def crowded_partitions(self, min_folders: int) -> set[Partition]:
        """Return the partitions that are fragmented across at least ``min_folders`` directories."""
        return {
            partition
            for partition, count in Counter(
                map(_parse_partition_path, self.folders)
            ).items()
            if count >= min_folders
        }

    def folders_of(self, partitions: Collection[Partition] | None) -> list[str]:
        """Return the directories of the given partitions, or all directories if ``partitions`` is None."""
        return [
            folder
            for folder in self.folders
            if partitions is None or _parse_partition_path(folder) in partitions
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Columns missing from older files are read as null."""
        return self._load("parquet", self.schema, self.folders_of(partitions))

    def files(self) -> DataFrame:
        """Return the ``path``, ``length`` and partition columns of every data file."""
        schema = StructType(
            [
                *StructType.fromDDL(_FILE_SCHEMA),
                *(self.schema[c] for c in self.partition_by),
            ]
        )
        return self._load("binaryFile", schema, self.folders).select(
            *self.partition_by, "path", "length"
        )

    def _load(
        self, file_format: str, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        spark = self.data.spark
        if not folders:
            return create_empty_df(spark, schema)
        reader = (
            spark.read.format(file_format)
            .schema(schema)
            .option("basePath", str(self.data))
        )
        return reader.load([str(self.data / folder) for folder in folders]).to(schema)


class Table:
    """A versioned Parquet table. ``daytrail.operators.merge`` implements key-based merges on top of it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.data = self.path / "data"
        self.own_folders: list[RunOwnedDirectory] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._version_file(1).exists()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self.data, 0, StructType(), (), ())
        manifest = json.loads(self._version_file(version).read_text())
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            self.data,
            version,
            schema,
            tuple(manifest["partition_by"]),
            tuple(manifest["folders"]),
        )

    def existing_snapshot(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if the table does not exist."""
        snapshot = self.snapshot()
        if not snapshot.exists:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return snapshot

    def read(self) -> DataFrame:
        """Read the latest snapshot. Filters on partition columns benefit from partition pruning."""
        return self.existing_snapshot().read()

    def history(self) -> DataFrame:
        """Return one row per commit with its timestamp, write metrics, and active and retired directories."""
        return self.spark.read.schema(_HISTORY_SCHEMA).json(str(self.path / "versions"))

    def all_files(self) -> DataFrame:
        """List all data files, including unreferenced ones, with their parent ``folder``."""
        files_df = self.spark.read.load(
            str(self.data), "binaryFile", recursiveFileLookup=True
        ).drop("content")
        folder = F.regexp_extract("path", rf".*/data/({_WRITE_COLUMN}=.*)/[^/]+\z", 1)
        return files_df.withColumn("folder", folder).filter("folder != ''")

    def delete_own(self, folders: Collection[str]) -> None:
        """Delete each given directory if this instance wrote it and the table no longer references it."""
        deletable = set(folders).difference(self.snapshot().folders)
        for folder in [
            folder for folder in self.own_folders if folder.name in deletable
        ]:
            folder.delete()
            self.own_folders.remove(folder)

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> WriteReport:
        """Replace the table's data, schema and partitioning. ``df`` may be derived from the table itself."""
        base = self.snapshot()
        return self._commit(
            base,
            rebalance_for_write(df, partition_by),
            df.schema,
            partition_by,
            base.folders,
        )

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> WriteReport:
        """Append rows without reading existing data."""
        return self.swap(
            self.snapshot(), (), rebalance_for_write(df, partition_by), partition_by
        )

    def swap(
        self,
        base: Snapshot,
        partitions: Collection[Partition],
        df: DataFrame,
        partition_by: Sequence[str],
        news: DataFrame | None = None,
    ) -> WriteReport:
        """Atomically drop the given partitions of ``base`` and add ``df`` without repartitioning it.

        New columns are merged into the schema; type or partitioning changes are rejected. If ``df`` includes rows
        copied unchanged, ``news`` holds the new or updated rows. A no-op does not create a version.
        """
        if base.exists and tuple(partition_by) != base.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {base.partition_by}, not by {tuple(partition_by)}."
            )
        schema = _merge_schemas(base.schema, df.schema)
        return self._commit(
            base, df, schema, partition_by, base.folders_of(partitions), news
        )

    def _commit(
        self,
        base: Snapshot,
        df: DataFrame,
        schema: StructType,
        partition_by: Sequence[str],
        retired_folders: Collection[str],
        news: DataFrame | None = None,
    ) -> WriteReport:
        target = self.data.new_folder(f"{_WRITE_COLUMN}=")
        schema = schema.toNullable()
        total_rows = write_and_count(df, "parquet", str(target.path), partition_by)
        if not (total_rows or retired_folders) and (schema, tuple(partition_by)) == (
            base.schema,
            base.partition_by,
        ):
            target.delete()
            return WriteReport(base.version, 0, len(schema), [])
        written_folders = target.subfolders(["*=*"] * len(partition_by))
        self.own_folders.extend(written_folders)
        added_folders = [folder.name for folder in written_folders]

        version = base.version + 1
        row_count = total_rows if news is None else news.count()
        if news is None:
            news = Snapshot(
                self.data,
                version,
                schema,
                tuple(partition_by),
                tuple(added_folders[:PREVIEW_ROWS]),
            ).read()
        report = WriteReport(
            version,
            row_count,
            len(schema),
            preview(news) if row_count else [],
            total_rows - row_count,
        )
        manifest = {
            **asdict(report),
            "written_at": datetime.now(UTC).isoformat(),
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "folders": sorted(
                set(base.folders).difference(retired_folders).union(added_folders)
            ),
            "retired": sorted(retired_folders),
        }
        self._version_file(version).publish_text(json.dumps(manifest))
        return report

    def _version_file(self, version: int) -> StoragePath:
        return self.path / "versions" / f"{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so long histories need few lookups."""

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that small partitions produce one file each and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by)


def write_and_count(
    df: DataFrame,
    file_format: str,
    path: str,
    partition_by: Sequence[str],
    **options: str,
) -> int:
    """Append ``df`` to ``path`` and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.format(file_format).mode("append").options(**options).partitionBy(
        *partition_by
    ).save(path)
    return observation.get["rows"]


def partition_values_column(partition_by: Sequence[str]) -> Column:
    """Return a row's partition values as a string array, in the format used by ``Partition``."""
    values = [
        F.coalesce(F.col(column).cast("string"), F.lit("")) for column in partition_by
    ]
    return F.array(*values).cast("array<string>")


def count_rows_by_partition(
    df: DataFrame, partition_by: Sequence[str]
) -> Counter[Partition]:
    """Count the rows in each non-empty partition. An unpartitioned table counts as one partition."""
    counts_df = (
        df.groupBy(*partition_by)
        .agg(F.count("*").alias("_rows"))
        .select(partition_values_column(partition_by), "_rows")
    )
    return Counter(
        {tuple(values): count for values, count in counts_df.collect() if count}
    )


def preview(df: DataFrame) -> list[str]:
    """Return up to ``PREVIEW_ROWS`` rows as JSON strings."""
    return [
        row[0]
        for row in df.limit(PREVIEW_ROWS).select(F.to_json(F.struct("*"))).collect()
    ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple("" if value == _NULL_PARTITION else value for value in values)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if existing_types.get(field.name, incoming_type) != incoming_type:
            raise ValueError(
                f"Column {field.name} is stored as {existing_types[field.name]}, not {incoming_type}."
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing_types)]
    )
