"""Raw requests landed by a collector, one file per request, at any depth under ``yyyy_MM_dd`` folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import ALL_DAYS, DayRange
from daytrail.functions.json_values import parse_json_object
from daytrail.functions.text import encode_base64
from daytrail.functions.times import DAY_FOLDER_FORMAT, day_folder
from daytrail.operators.columns import union_all
from daytrail.session import materialize
from daytrail.sources.loose_files import list_folders, read_files, write_files
from daytrail.sources.paths import StoragePath

_TIME_FORMAT = "HHmmssSSSSSS"
_DAY_PATTERN = r"/(?:[^/]*=)?(\d{4}_\d\d_\d\d)/"
_USER_ID_PATTERN = r"/user_id=(-?\d+)(?=[/,])"
# Temporary, checksum and marker files, which Spark's readers also skip.
_HIDDEN_FILE_PATTERN = r"/(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)\z"


@dataclass(frozen=True)
class RequestFileSource:
    """Exposes the files in day folders at any depth under ``path`` as rows of a push feed.

    A file's kind is the nearest ancestor of its day folder that is not a user partition. Its path may contain
    ``user_id=<n>``, ``request_id=<n>`` and ``time=<HHmmssSSSSSS>``. If absent, these default to ``default_user_id``,
    a hash of the relative path, and the modification time clamped to the folder's day, respectively.

    Each file yields one row, including its ``path`` and ``length``. Empty, unreadable or malformed files have a null
    ``body`` and a rejection ``reason``. The executors list and read the files through PyArrow.
    """

    spark: SparkSession
    path: str
    default_user_id: int = 0

    def json(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read GPS batches or screen time reports, one per ``.json`` file."""
        reason = F.coalesce(
            "reason",
            F.when(parse_json_object(F.col("body")).isNull(), "no_json_object"),
        )
        files_df = self._files(".json", days).withColumn("reason", reason)
        return files_df.withColumn(
            "body", F.when(F.isnull("reason"), F.col("body"))
        ).drop("kind")

    def csv(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read health uploads, one per ``.csv`` file, with the kind as ``data_type`` and a Base64-encoded ``body``."""
        files_df = self._files(".csv", days).withColumnRenamed("kind", "data_type")
        return files_df.withColumn("body", encode_base64(F.col("body")))

    def write(
        self, requests_df: DataFrame, kind: Column, content: Column, suffix: str
    ) -> int:
        """Write each request's content verbatim to a file whose path encodes its metadata, and return the row count."""
        path_template = f"%s/%s/user_id=%d,request_id=%d,time=%s{suffix}"
        time = F.date_format("received_at", _TIME_FORMAT)
        path = F.format_string(
            path_template,
            kind,
            day_folder("received_at"),
            "user_id",
            "request_id",
            time,
        )
        return write_files(
            requests_df.select(path, content), StoragePath(self.spark, self.path)
        )

    def _files(self, suffix: str, days: DayRange) -> DataFrame:
        root = StoragePath(self.spark, self.path)
        depth = root.qualified().count("/")
        rel_path = F.regexp_extract(
            "path", rf"\A(?:[^/]*/){{{depth - 1}}}[^/]*(/.*)", 1
        )

        def extract_from_path(pattern: str) -> Column:
            return F.nullif(F.regexp_extract(rel_path, pattern, 1), F.lit(""))

        day_start = F.try_to_timestamp(
            extract_from_path(_DAY_PATTERN), F.lit(DAY_FOLDER_FORMAT)
        )
        day_end = day_start + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
        timestamp_str = F.concat_ws(
            " ",
            extract_from_path(_DAY_PATTERN),
            extract_from_path(r"[/,]time=(\d{12})"),
        )
        received_at = F.try_to_timestamp(
            timestamp_str, F.lit(f"{DAY_FOLDER_FORMAT} {_TIME_FORMAT}")
        )
        body = F.try_validate_utf8(F.col("content").cast("string"))
        return read_files(
            _list_files_for_days(root, days).filter(F.col("place").endswith(suffix)),
            root,
        ).select(
            F.coalesce(
                extract_from_path(r"[/,]request_id=(-?\d+)").try_cast("bigint"),
                F.xxhash64(rel_path),
            ).alias("request_id"),
            F.coalesce(
                extract_from_path(_USER_ID_PATTERN).try_cast("bigint"),
                F.lit(self.default_user_id),
            ).alias("user_id"),
            F.coalesce(
                received_at, F.least(F.greatest("modified_at", day_start), day_end)
            ).alias("received_at"),
            F.regexp_extract(
                F.regexp_replace(rel_path, rf"{_USER_ID_PATTERN}(?=/)", ""),
                f"/([^/]+){_DAY_PATTERN}",
                1,
            ).alias("kind"),
            body.alias("body"),
            "path",
            F.zeroifnull(F.octet_length("content")).cast("bigint").alias("length"),
            F.when(F.isnull("content"), "empty_or_unopenable")
            .when(body.isNull(), "no_utf8")
            .alias("reason"),
        )


def _list_files_for_days(root: StoragePath, days: DayRange) -> DataFrame:
    """List files breadth-first, pruning day folders outside ``days`` so their files are never listed."""
    normalized_path = F.concat("place", F.when(F.col("is_folder"), "/").otherwise(""))
    day_strings = F.regexp_extract_all(normalized_path, F.lit(f"(?={_DAY_PATTERN})"), 1)
    day_starts = F.transform(
        day_strings,
        lambda day_str: F.try_to_timestamp(day_str, F.lit(DAY_FOLDER_FORMAT)),
    )
    day = F.get(F.array_compact(day_starts), 0)
    should_include = F.when(day.isNull(), F.col("is_folder")).otherwise(
        days.covers(day) & ~F.col("place").rlike(_HIDDEN_FILE_PATTERN)
    )

    level_dfs = []
    folders_df = root.spark.range(1, numPartitions=1).select(F.lit("").alias("place"))
    while True:
        level_dfs.append(
            materialize(list_folders(folders_df, root).filter(should_include))
        )
        folders_df = level_dfs[-1].filter("is_folder").select("place")
        if not (num_folders := folders_df.count()):
            return union_all(level_dfs).filter("not is_folder")
        folders_df = folders_df.repartition(
            min(num_folders, root.spark.sparkContext.defaultParallelism)
        )
