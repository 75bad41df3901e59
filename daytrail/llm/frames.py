"""Shared DataFrame helpers for the corpus operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.session import new_scratch_path, get_shared_dir
from daytrail.sources.paths import StoragePath

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new directory and return a DataFrame that reads from it.

    The default path is in shared storage, so the data survives executor loss. The upstream shuffle files are never
    read again, so immediate shuffle cleanup is enabled for the write.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose temporary tables are deleted when the context exits."""
    temp_dir = (StoragePath(spark, get_shared_dir(spark)) / "daytrail").new_folder(
        "working-"
    )
    try:
        yield lambda rows: stored(rows, str(temp_dir.path.new_folder("table-").path))
    finally:
        temp_dir.delete()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    store: Materializer = stored,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each ``by`` group, ordered by ``order_by``.

    A plain window would process an entire group in one task. Instead, the rows are range-partitioned, each partition
    is summed independently, and a group that starts in an earlier partition is offset by its preceding total. At most
    one group per partition needs an offset, so the broadcast size is bounded by the number of partitions.
    """
    partitioned = rows.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = store(partitioned).withColumn("_part", F.struct("_range", *by))

    def limit_to_preceding(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    group_cols = [F.col("_part")[column] for column in by] or [F.lit(0)]
    partition_offsets = (
        partitioned.groupBy("_part")
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_part",
            F.sum("_total")
            .over(limit_to_preceding(Window.partitionBy(*group_cols).orderBy("_part")))
            .alias("_carried"),
        )
        .filter("_carried is not null")
    )
    local_sum = F.sum(amount).over(
        limit_to_preceding(Window.partitionBy("_range", *by).orderBy(*order_by))
    )
    return (
        partitioned.repartition("_range")
        .join(F.broadcast(partition_offsets), "_part", "left")
        .withColumn(
            output_col,
            (F.coalesce("_carried", F.lit(0)) + F.coalesce(local_sum, F.lit(0))).cast(
                "long"
            ),
        )
        .drop("_range", "_part", "_carried")
    )
