"""Bronze datasets: raw JSON records, partitioned by day."""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from daytrail.days import ALL_DAYS
from daytrail.functions.json_values import (
    UNLIMITED_STRING_OPTIONS,
    is_valid_json,
    row_as_json,
)
from daytrail.functions.times import ISO_MICROS_FORMAT, day_folder
from daytrail.operators.layout import repartition_for_write, estimate_size
from daytrail.operators.lookup import KeySet, semi_join
from daytrail.session import cached
from daytrail.sources.loose_files import write_files
from daytrail.sources.paths import StoragePath
from daytrail.sources.table import (
    Table,
    create_empty_df,
    count_rows_by_partition,
    write_and_count,
)

# Batches up to this size are written as uncompressed JSON, which is easier to inspect. Larger batches are gzipped.
PLAIN_BYTES = 4 * 1024 * 1024

_JSON_FILES = "*.{json,json.gz}"
_DAY_FOLDER = re.compile(r"(?:^|[=/])(\d{4})_(\d\d)_(\d\d)$")
# Partition values that Spark can escape into a valid name on any file system and that do not read back as null.
_VALID_FOLDER_NAME_PATTERN = r"\A(?!__)[ -~]{1,80}\z"
_READ_OPTIONS = {"mode": "FAILFAST", **UNLIMITED_STRING_OPTIONS}


def folder_day(folder: str) -> date | None:
    """Parse the date from a folder named ``yyyy_MM_dd`` or ``folder=yyyy_MM_dd``; return None for other names."""
    match = _DAY_FOLDER.search(folder)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def kind_folder_name(kind: Column) -> Column:
    """Return the partition value for ``kind``: itself if a valid folder name, otherwise a prefix plus its hash."""
    hashed_name = F.concat(
        F.left(F.url_encode(kind), F.lit(40)), F.lit("~"), F.sha2(kind, 256)
    )
    return F.when(kind.rlike(_VALID_FOLDER_NAME_PATTERN), kind).otherwise(hashed_name)


class DayPartitionedStore:
    """Append-only JSON store under ``<path>/folder=yyyy_MM_dd`` or ``<path>/kind=<kind>/folder=yyyy_MM_dd``.

    Writes are idempotent: a record is skipped if its key already exists for that day, so a rerun or a restart after
    a partial write creates no duplicates. ``key_table`` opens a narrow index table of the keys in each file. A file
    is indexed lazily when its day receives the next batch, so it is parsed at most once, however many batches follow.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by_kind: bool,
        key_table: Callable[[], Table],
    ) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.levels = ("kind", "folder") if by_kind else ("folder",)
        self._key_table = key_table

    def store(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        day: Column | str,
        kind: Column | None = None,
    ) -> int:
        """Append the records that are not already stored and return the number written.

        ``df`` is evaluated several times, so cache it if it is expensive. Large batches are written as ``.json.gz``.
        """
        partition_cols = [
            day_folder(day).alias("folder"),
            *([] if kind is None else [kind_folder_name(kind).alias("kind")]),
        ]
        keyed_df = df.select(
            *self.schema.names,
            *partition_cols,
            row_as_json(key_cols).alias("_record_key"),
        )
        existing_folders = self._folders()
        batch_days = (
            {
                folder_day(name)
                for (name,) in count_rows_by_partition(keyed_df, ["folder"])
            }
            if existing_folders
            else ()
        )
        affected_folders = [
            folder for folder in existing_folders if folder_day(folder) in batch_days
        ]
        if not affected_folders:
            return self._write(keyed_df, key_cols)
        batch_keys_df = keyed_df.select("folder", "_record_key")
        with cached(
            semi_join(self._stored_keys(affected_folders, key_cols), batch_keys_df),
            fill=False,
        ) as stored_keys_df:
            if (stored_keys := KeySet(stored_keys_df)).is_small:
                return self._write(stored_keys.dropped_from(keyed_df), key_cols)
            # On a rerun few keys are new, so a semi join on the new keys avoids shuffling the records.
            with cached(
                stored_keys.dropped_from(batch_keys_df), fill=False
            ) as new_keys_df:
                return self._write(semi_join(keyed_df, new_keys_df), key_cols)

    def store_texts(
        self, df: DataFrame, name: Column | str, text: Column | str, day: Column | str
    ) -> int:
        """Write each text verbatim to ``<name>.txt`` in its day partition and return the row count."""
        path = F.concat(
            F.lit("folder="),
            day_folder(day),
            F.lit("/"),
            F.url_encode(name),
            F.lit(".txt"),
        )
        return write_files(df.select(path, text), self.path)

    def read(
        self, days: Container[date] = ALL_DAYS, kind: str | None = None
    ) -> DataFrame:
        """Read the records for ``days``, including the ``folder`` column. The result is empty if no partitions match."""
        df = self._read(
            [folder for folder in self._folders() if folder_day(folder) in days]
        )
        return (
            df
            if kind is None
            else df.filter(F.col("kind") == kind_folder_name(F.lit(kind)))
        )

    def read_day(self, day: date | None = None) -> DataFrame:
        """Read one day partition (the latest by default), including files from external writers.

        A ``.json`` or ``.json.gz`` file must contain an object or an array of objects, either as a single document or
        one per line; anything else raises an error. Each ``.txt`` file yields one record with its content in ``text``.
        """
        folders = [folder for folder in self.path.glob("*") if folder_day(folder)]
        day = day or max(map(folder_day, folders), default=None)
        day_folders = [
            self.path / folder for folder in folders if folder_day(folder) == day
        ]
        paths = [
            str(folder) for folder in day_folders if folder.glob("*.{json,json.gz,txt}")
        ]
        if not paths:
            raise FileNotFoundError(
                f"{self.path} has no records for {day or 'any day'}."
            )
        text_df = self.spark.read.text(
            paths, wholetext=True, pathGlobFilter="*.txt"
        ).toDF("text")
        records_df = self._any_json(paths).unionByName(
            text_df, allowMissingColumns=True
        )
        return records_df.withColumn("folder", day_folder(F.lit(day)))

    def _any_json(self, paths: list[str]) -> DataFrame:
        file_path = F.col("_metadata.file_path")
        text = F.col("value")
        lines_df = self.spark.read.text(paths, pathGlobFilter=_JSON_FILES).filter(
            text.rlike(r"\S")
        )
        is_multiline = file_path.isin(
            [
                name
                for (name,) in lines_df.filter(~is_valid_json(text))
                .select(file_path)
                .distinct()
                .collect()
            ]
        )
        parse_error = F.raise_error(
            F.concat(file_path, F.lit(" is neither one JSON value nor one per line."))
        )
        parsed_records = F.from_json(
            F.when(is_valid_json(text), text).otherwise(parse_error),
            ArrayType(self.schema),
            _READ_OPTIONS,
        )
        multiline_df = self.spark.read.text(
            paths, wholetext=True, pathGlobFilter=_JSON_FILES
        ).filter(is_multiline)
        json_lines_df = (
            self._json_reader(pathGlobFilter=_JSON_FILES)
            .load(paths)
            .filter(~is_multiline)
        )
        return json_lines_df.unionByName(multiline_df.select(F.inline(parsed_records)))

    def _write(self, keyed_df: DataFrame, key_cols: Sequence[str]) -> int:
        records_df = keyed_df.drop("_record_key")
        size_estimate = estimate_size(records_df, key_cols)
        repartitioned_df = repartition_for_write(
            records_df, self.levels, key_cols, size_estimate
        )
        compression = "gzip" if size_estimate.total > PLAIN_BYTES else "none"
        options = {"timestampFormat": ISO_MICROS_FORMAT, "compression": compression}
        return write_and_count(
            repartitioned_df, "json", str(self.path), self.levels, **options
        )

    def _stored_keys(
        self, folders: Sequence[str], key_cols: Sequence[str]
    ) -> DataFrame:
        """Return the record keys of the files currently in ``folders``, indexing any new files first."""
        index_table = self._key_table()
        scan_df = self._read(folders)
        depth = len(self.levels) + 1
        current_files = {
            "/".join(file_path.split("/")[-depth:])
            for file_path in scan_df.inputFiles()
        }
        partitions = {(folder.rpartition("=")[2],) for folder in folders}
        indexed_files = (
            index_table.snapshot().read(partitions).select("file").distinct().collect()
            if index_table.exists()
            else []
        )
        if (
            unindexed_files := current_files.difference(
                name for (name,) in indexed_files
            )
        ) or not index_table.exists():
            file_path = F.substring_index("_metadata.file_path", "/", -depth)
            keys_df = scan_df.filter(file_path.isin(unindexed_files)).select(
                "folder", file_path, row_as_json(key_cols)
            )
            index_table.append(
                keys_df.toDF("folder", "file", "_record_key"), ["folder"]
            )
        return (
            index_table.snapshot()
            .read(partitions)
            .filter(F.col("file").isin(current_files))
            .select("folder", "_record_key")
        )

    def _folders(self) -> list[str]:
        pattern = "/".join(f"{partition_col}=*" for partition_col in self.levels)
        return [folder for folder in self.path.glob(pattern) if folder_day(folder)]

    def _json_reader(self, **options: str) -> DataFrameReader:
        return (
            self.spark.read.format("json")
            .schema(self.schema)
            .options(**_READ_OPTIONS, **options)
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema])
        for partition_col in self.levels:
            schema.add(partition_col, "string")
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self._json_reader(basePath=str(self.path)).schema(schema)
        return reader.load([str(self.path / folder) for folder in folders])
