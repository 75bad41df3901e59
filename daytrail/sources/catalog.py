"""Load tables by name, using a configuration that maps dataset, table and environment to a path."""

from __future__ import annotations

import json
import operator
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytrail.functions.times import ISO_MICROS_FORMAT
from daytrail.session import configure_session
from daytrail.sources.paths import StoragePath
from daytrail.sources.table import Table

try:
    import yaml
except ImportError:
    yaml = None

DEFAULT_ENVIRONMENT = "local"
ENVIRONMENT_VARIABLE = "DAYTRAIL_ENVIRONMENT"

# A column, a comparison operator and a value or list of values, such as ("month", "in", ["1", "3"]).
Filter = tuple[str, str, Any]

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

_CSV_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options.

    On read, compression is inferred from the file extension, and line endings are detected if ``line_end`` is None.
    Files are splittable only when ``line_breaks`` (multiline fields) is disabled; otherwise each is read by one task.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    header: bool = True
    compression: str = "none"
    line_end: str | None = None
    line_breaks: bool = True

    def options(self) -> dict[str, str | bool]:
        """Return Spark CSV options that preserve leading and trailing whitespace, quotes and line breaks."""
        return {
            "sep": self.separator,
            "encoding": self.encoding,
            "header": self.header,
            "compression": self.compression,
            "multiLine": self.line_breaks,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            **({"lineSep": self.line_end} if self.line_end else {}),
        }


_DEFAULT_CSV_DIALECT = CsvDialect(line_end="\n")


class Catalog:
    """A catalog of named tables, configured as ``{"paths": {dataset: {table: {environment: path}}}}``.

    ``environment`` defaults to ``DAYTRAIL_ENVIRONMENT``, then to ``local``. Environment-specific
    settings go under ``{"settings": {environment: {...}}}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Mapping[str, Any],
        environment: str | None = None,
    ) -> None:
        if not isinstance(config, Mapping) or "paths" not in config:
            raise ValueError("The configuration is malformed: it has no 'paths'.")
        self.spark = configure_session(spark)
        self.environment = environment or os.environ.get(
            ENVIRONMENT_VARIABLE, DEFAULT_ENVIRONMENT
        )
        self.settings: Mapping[str, Any] = config.get("settings", {}).get(
            self.environment, {}
        )
        self._paths = config["paths"]

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, environment: str | None = None
    ) -> Catalog:
        """Read the configuration from a JSON file, or from a YAML file if PyYAML is installed."""
        text = StoragePath(spark, path).read_text()
        if not path.lower().endswith((".yml", ".yaml")):
            return cls(spark, json.loads(text), environment)
        if yaml is None:
            raise ImportError(f"Reading {path} needs PyYAML.")
        return cls(spark, yaml.safe_load(text), environment)

    def path(self, dataset: str, table: str) -> str:
        """Resolve a table's path in the current environment."""
        entry = self._paths
        for level, name in (
            ("data set", dataset),
            ("table", table),
            ("environment", self.environment),
        ):
            if not entry.get(name):
                raise KeyError(
                    f"Unknown {level} {name!r}; the configuration has {sorted(entry)}."
                )
            entry = entry[name]
        return entry

    def load(
        self,
        dataset: str,
        table: str,
        filters: Sequence[Filter] = (),
        columns: Sequence[str] | None = None,
        limit: int | None = None,
        schema: StructType | str | None = None,
        dialect: CsvDialect | None = None,
    ) -> DataFrame:
        """Load a table with ``read_path``, optionally applying filters, a column projection and a row limit."""
        df = apply_filters(
            read_path(self.spark, self.path(dataset, table), schema, dialect), filters
        )
        df = df if columns is None else df.select(*columns)
        return df if limit is None else df.limit(limit)

    def map_batches(
        self,
        dataset: str,
        table: str,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        result_schema: StructType | str,
        filters: Sequence[Filter] = (),
    ) -> DataFrame:
        """Apply ``func`` to a table in Arrow batches on the executors, without loading it all into memory."""
        return self.load(dataset, table, filters).mapInArrow(func, result_schema)

    def create(
        self,
        dataset: str,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dialect: CsvDialect | None = None,
    ) -> None:
        """Write ``df`` as a new table, inferring the format from the path's extension. Fail if the path exists.

        CSV is written with a schema sidecar file, unless a ``dialect`` is given to export it to another system.
        """
        path = StoragePath(self.spark, self.path(dataset, table))
        if path.exists():
            raise FileExistsError(str(path))
        match "csv" if dialect else _infer_format(path):
            case "csv":
                options = (dialect or _DEFAULT_CSV_DIALECT).options() | {
                    "timestampFormat": ISO_MICROS_FORMAT
                }
                df.write.options(**options).partitionBy(*partition_by).csv(str(path))
                if dialect is None:
                    (path / _CSV_SCHEMA_FILE).publish_text(df.schema.json())
            case "parquet":
                df.write.partitionBy(*partition_by).parquet(str(path))
            case _:
                Table(self.spark, str(path)).overwrite(df, partition_by)


def read_path(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    dialect: CsvDialect | None = None,
) -> DataFrame:
    """Read a path as CSV or Parquet based on its extension (case-insensitive), or otherwise as a stored table.

    Passing a ``dialect`` forces CSV, and an explicit ``schema`` skips the CSV schema inference pass. Delta tables are
    also detected; reading them requires Delta Lake on the classpath.
    """
    location = StoragePath(spark, path)
    match "csv" if dialect else _infer_format(location):
        case "csv":
            return _read_csv(location, schema, dialect)
        case "parquet":
            return spark.read.load(path, "parquet", schema)
    if (location / "_delta_log").exists():
        return spark.read.load(path, "delta")
    table = Table(spark, path)
    if not table.exists():
        raise ValueError(
            f"The format of {path} is unknown: it is neither CSV, Parquet nor a stored table."
        )
    return table.read()


def apply_filters(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Return the rows that match all filters.

    Literals are cast to the column's type, never the reverse, to preserve partition pruning.
    """
    for column, op, value in filters:
        df = df.filter(_build_predicate(df, column, op, value))
    return df


def _build_predicate(df: DataFrame, column: str, op: str, value: Any) -> Column:
    column_type = df.schema[column].dataType
    if op in ("in", "not in"):
        in_predicate = F.col(column).isin(
            [F.lit(item).cast(column_type) for item in value]
        )
        return in_predicate if op == "in" else ~in_predicate
    if op not in _COMPARISONS:
        raise ValueError(f"Unknown comparison {op!r} in the filter on {column}.")
    return _COMPARISONS[op](F.col(column), F.lit(value).cast(column_type))


def _infer_format(path: StoragePath) -> str:
    return str(path).rstrip("/").lower().removesuffix(".gz").rpartition(".")[2]


def _read_csv(
    path: StoragePath, schema: StructType | str | None, dialect: CsvDialect | None
) -> DataFrame:
    if (schema_file := path / _CSV_SCHEMA_FILE).exists():
        schema = schema or StructType.fromJson(json.loads(schema_file.read_text()))
        dialect = dialect or _DEFAULT_CSV_DIALECT
    reader = path.spark.read.options(**(dialect or CsvDialect()).options())
    if schema is None:
        return reader.csv(str(path), inferSchema=True)
    # Use a nullValue that matches no field, so only unquoted empty fields are null and "" stays an empty string.
    return reader.csv(str(path), schema, nullValue=uuid.uuid4().hex)
