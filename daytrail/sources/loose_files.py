"""Write, list and read files on the executors, one file per row.

Spark's built-in writers cannot write a row's bytes verbatim, and its readers keep the full file listing on the driver.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytrail.sources.paths import StoragePath

# Each task reads about _TASK_BYTES, including a per-file open cost, and yields batches of about _PART_BYTES.
_TASK_BYTES = 128 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 4 * 1024
_PART_BYTES = 4 * 1024 * 1024
_MIN_FILES_PER_TASK = 100

# Characters that Spark percent-encodes in file URIs.
_ESCAPED_CHARS_PATTERN = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')


def write_files(files_df: DataFrame, folder: StoragePath) -> int:
    """Write each (relative path, text or bytes) row as a file under ``folder`` and return the row count.

    Null content produces an empty file. The executors write through PyArrow. Each write is atomic and existing files
    are skipped, so task retries and job reruns are idempotent.
    """
    uri = folder.for_arrow()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True
            ):
                if not path or {"", ".", ".."}.intersection(path.split("/")):
                    raise ValueError(f"{path!r} is no path inside {uri}.")
                if file_system.get_file_info(f"{base_path}/{path}").is_file:
                    continue
                parent = f"{base_path}/{path}".rpartition("/")[0]
                temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
                file_system.create_dir(parent)
                with file_system.open_output_stream(temp_path) as sink:
                    sink.write(content or b"")
                file_system.move(temp_path, f"{base_path}/{path}")
            yield pa.record_batch({"files": [len(batch)]})

    binary_df = files_df.toDF("path", "content").withColumn(
        "content", F.col("content").cast("binary")
    )
    return (
        binary_df.mapInArrow(write_partition, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def list_folders(folders_df: DataFrame, root: StoragePath) -> DataFrame:
    """Return one row per folder entry, with its ``place``, ``path``, ``is_folder``, ``size`` and ``modified_at``.

    In both ``folders_df`` and the result, ``place`` is a path relative to ``root``, such as ``/a/b``, or an empty
    string for the root. ``path`` is the fully qualified URI. Missing folders yield no rows.
    """
    uri = root.for_arrow()
    prefix = root.qualified().rstrip("/")

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for folder in (
            rel_path for batch in batches for rel_path in batch["place"].to_pylist()
        ):
            if entries := file_system.get_file_info(
                fs.FileSelector(base_path + folder, allow_not_found=True)
            ):
                rel_paths = [f"{folder}/{entry.base_name}" for entry in entries]
                yield pa.record_batch(
                    {
                        "place": rel_paths,
                        "path": [
                            _ESCAPED_CHARS_PATTERN.sub(
                                lambda match: quote(match[0]), prefix + rel_path
                            )
                            for rel_path in rel_paths
                        ],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in entries
                        ],
                        "size": [entry.size or 0 for entry in entries],
                        "modified_at": [
                            (entry.mtime_ns or 0) // 1_000_000 for entry in entries
                        ],
                    }
                )

    entries_df = folders_df.mapInArrow(
        list_entries,
        "place string, path string, is_folder boolean, size long, modified_at long",
    )
    return entries_df.withColumn("modified_at", F.timestamp_millis("modified_at"))


def read_files(files_df: DataFrame, root: StoragePath) -> DataFrame:
    """Return the ``path``, ``modified_at`` and ``content`` of the listed files.

    ``files_df`` is evaluated twice, but each file is read once. ``content`` is null if a file is empty, cannot be
    opened, or does not match the checksums in its Hadoop ``.crc`` sidecar file.
    """
    uri = root.for_arrow()

    def try_read_bytes(file_system: fs.FileSystem, path: str) -> bytes | None:
        try:
            with file_system.open_input_file(path) as source:
                return source.read() or None
        except OSError:
            return None

    def read_and_verify(file_system: fs.FileSystem, path: str) -> bytes | None:
        content, (folder, _, name) = try_read_bytes(file_system, path), path.rpartition(
            "/"
        )
        crc_bytes = (
            content
            and file_system.type_name == "local"
            and try_read_bytes(file_system, f"{folder}/.{name}.crc")
        )
        if not (
            crc_bytes
            and crc_bytes.startswith(b"crc\0")
            and (chunk_size := int.from_bytes(crc_bytes[4:8]))
        ):
            return content
        chunks = (
            content[start : start + chunk_size]
            for start in range(0, len(content), chunk_size)
        )
        return (
            content
            if crc_bytes[8:]
            == b"".join(zlib.crc32(chunk).to_bytes(4) for chunk in chunks)
            else None
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, rel_path in enumerate(batch["place"].to_pylist(), start=1):
                contents.append(read_and_verify(file_system, base_path + rel_path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _PART_BYTES or end == len(batch):
                    batch_slice = batch.select(["path", "modified_at"])[
                        end - len(contents) : end
                    ]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_files, total_bytes = files_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES))
    ).first()
    min_partitions = min(
        root.spark.sparkContext.defaultParallelism, num_files // _MIN_FILES_PER_TASK
    )
    repartitioned_df = files_df.select("place", "path", "modified_at").repartition(
        max(min_partitions, total_bytes // _TASK_BYTES + 1), "place"
    )
    return repartitioned_df.mapInArrow(
        read_partition, "path string, modified_at timestamp, content binary"
    )
