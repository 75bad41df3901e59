"""Read and write token ids in Arrow stream files, as fixed-length sequences and masks that a trainer can memory-map.

A dataset is a folder with the stream files under ``sequences`` and a Parquet ``manifest`` table, which lists each
``file`` with its ``n_sequences``, ``n_tokens`` and ``first_token``. Each row of a stream file is one sequence:

* ``input_ids``: a fixed-size list of token ids. Documents are packed contiguously and may span sequences.
* ``attention_mask``: a fixed-size list, false for the padding in a file's last sequence.
* ``documents``: the ``doc_id`` and ``n_tokens`` of each document that starts in this sequence.

Tasks write through PyArrow, so the folder must be on a file system accessible to both PyArrow and Spark.
"""

from __future__ import annotations

import logging
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daytrail.llm.arrays import iter_text_slices
from daytrail.llm.frames import (
    read_table,
    get_shuffle_partitions,
    stored,
    text_or_empty,
    with_prefix_sum,
)
from daytrail.llm.shipping import ship_library
from daytrail.llm.tokenizing import Encoding, encoder_for
from daytrail.session import new_scratch_path
from daytrail.sources.paths import StoragePath

logger = logging.getLogger(__name__)

SEQUENCES_PER_BATCH = 256

# Each word expands to several 64-bit values; small slices keep them in the CPU cache.
_SLICE_BYTES = 1 << 18
_DOCUMENT_TYPE = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
_SUMMARY_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")]
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    sequence_length: int = 2048,
    order: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Tokenize every ``text`` and write the token ids to a new dataset, sorted by ``order`` and then by text hash.

    Each task writes one range partition to a file with a unique name per attempt. The manifest is written last and
    lists only the attempts that Spark accepted, so orphaned files from a lost executor are never read.

    A null text is treated as empty and produces only the end token. Duplicate rows are kept, and null ids sort first.
    Empty input produces an empty manifest. Other columns are only used by ``order``.
    """
    spark = docs.sparkSession
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one id.")
    if (StoragePath(spark, folder) / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a data set.")
    ship_library(spark)
    sort_key = F.struct(*order, F.xxhash64(text_or_empty())).alias("place")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        sort_key,
    )
    write_partition = partial(
        _write_range,
        folder=_sequences_path(spark, folder),
        encoding=spark.sparkContext.broadcast(encoding),
        length=sequence_length,
    )
    sorted_docs = (
        keyed_docs.repartitionByRange("place")
        .sortWithinPartitions("place")
        .drop("place")
    )
    manifest = stored(
        sorted_docs.mapInArrow(
            write_partition, "part long, file string, n_sequences long, n_tokens long"
        )
    )
    with_prefix_sum(manifest, "first_token", F.col("n_tokens"), ["part"]).write.parquet(
        f"{folder}/manifest"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all token files and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the document's global token offset. The checksum covers the ids as little-endian 32-bit integers.
    """
    ship_library(spark)
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return manifest.mapInArrow(
        partial(_read_files, folder=_sequences_path(spark, folder)),
        from_arrow_schema(_SUMMARY_SCHEMA),
    )


def export_tokens(
    docs: DataFrame,
    order: Sequence[Column | str] = ("doc_id",),
    folder: str | None = None,
) -> DataFrame:
    """Write token files using the lowercase word BPE, then read back a summary of each document.

    ``folder`` defaults to a new scratch path on shared storage.
    """
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, folder, Encoding.from_file("word_bpe_49k.json", end_id=1), order=order
    )
    logger.info("The token files are in %s", folder)
    return read_token_documents(docs.sparkSession, folder)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole corpus to token files and return each document's location in them."""
    return export_tokens(read_table(spark, data_dir, "documents"))


class MappedSequences:
    """Random access to the sequences in one local file. Token ids are zero-copy views of the memory-mapped file."""

    def __init__(self, path: str) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * SEQUENCES_PER_BATCH + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row_index = divmod(range(len(self))[index], SEQUENCES_PER_BATCH)
        sequence = self._batches[batch_index].slice(row_index, 1)
        return (
            sequence["input_ids"].flatten().to_numpy(),
            sequence["attention_mask"].flatten(),
        )


def _sequences_path(spark: SparkSession, folder: str) -> str:
    return (StoragePath(spark, folder) / "sequences").for_arrow()


def _write_range(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoding: Broadcast[Encoding],
    length: int,
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(encoding.value)
    documents = (
        document
        for batch in batches
        for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES)
        for document in zip(
            batch["doc_id"][row_slice].to_pylist(), encoder.encode(texts), strict=True
        )
    )
    packed = _pack_sequences(documents, np.dtype(encoder.typecode), length)
    if (first_batch := next(packed, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    num_sequences = 0
    num_tokens = 0
    file_name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.arrows"
    file_system, path = fs.FileSystem.from_uri(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{file_name}"
    ) as sink, pa.ipc.new_stream(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], packed):
            writer.write_batch(batch)
            num_sequences += len(batch)
            num_tokens += batch["attention_mask"].values.true_count
    yield pa.record_batch(
        {
            "part": [partition_id],
            "file": [file_name],
            "n_sequences": [num_sequences],
            "n_tokens": [num_tokens],
        }
    )


def _pack_sequences(
    documents: Iterable[tuple[int | None, bytes]], dtype: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-length sequences, yielding full batches followed by any remainder."""
    batch_bytes = SEQUENCES_PER_BATCH * length * dtype.itemsize
    buffer = bytearray()
    doc_starts = []
    doc_metadata = []
    for doc_id, token_ids in documents:
        doc_starts.append(len(buffer) // dtype.itemsize)
        doc_metadata.append((doc_id, len(token_ids) // dtype.itemsize))
        buffer += token_ids
        while len(buffer) >= batch_bytes:
            yield _build_batch(
                np.frombuffer(buffer[:batch_bytes], dtype),
                doc_starts,
                doc_metadata,
                length,
            )
            del buffer[:batch_bytes]
            doc_starts, doc_metadata = [], []
    if buffer:
        yield _build_batch(
            np.frombuffer(buffer, dtype), doc_starts, doc_metadata, length
        )


def _build_batch(
    token_ids: np.ndarray,
    doc_starts: list[int],
    doc_metadata: list[tuple[int | None, int]],
    length: int,
) -> pa.RecordBatch:
    padded = np.pad(token_ids, (0, -len(token_ids) % length))
    list_offsets = np.searchsorted(doc_starts, np.arange(0, len(padded) + 1, length))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(token_ids)), length
            ),
            "documents": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_metadata, _DOCUMENT_TYPE)
            ),
        }
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = fs.FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_stream(f"{path}/{entry['file']}") as source:
            yield from _summarize_documents(
                pa.ipc.open_stream(source), entry["first_token"], entry["n_tokens"]
            )


def _summarize_documents(
    batches: Iterable[pa.RecordBatch], token_offset: int, num_tokens: int
) -> Iterator[pa.RecordBatch]:
    expected_end = token_offset + num_tokens
    buffer = bytearray()
    pending_docs = deque()
    for batch in batches:
        token_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        buffer += token_ids.to_numpy().astype("<u4").tobytes()
        pending_docs.extend(batch["documents"].flatten().to_pylist())
        summaries = []
        while pending_docs and (doc_bytes := 4 * pending_docs[0]["n_tokens"]) <= len(
            buffer
        ):
            summaries.append(
                pending_docs.popleft()
                | {"start": token_offset, "ids_crc32": zlib.crc32(buffer[:doc_bytes])}
            )
            token_offset += doc_bytes // 4
            del buffer[:doc_bytes]
        yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)
    if token_offset != expected_end or buffer:
        raise ValueError("A token file does not hold the ids that its manifest counts.")
