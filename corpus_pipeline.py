"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last returns a subset of its input rows and preserves all columns,
regardless of their names. Texts are never truncated, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.llm.decontamination import drop_contaminated
from daytrail.llm.frames import read_table, stored
from daytrail.llm.mixing import mix_sources, pfair_schedule, temperature_weights
from daytrail.llm.near_duplicates import drop_near_duplicates
from daytrail.llm.quality import (
    drop_low_quality,
    learn_abusive_stems,
    train_quality_model,
)
from daytrail.llm.token_files import export_tokens


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive, null and blank texts using a classifier trained on the input.

    Identical texts are classified identically.
    """
    stems = learn_abusive_stems(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, train_quality_model(docs, abusive_stems=stems))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and a single copy of duplicate rows.

    Texts with no words are not clustered.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature weights that downweight large ones, dropping rows beyond each share.

    Null is treated as its own source. Duplicate rows are kept or dropped together.
    """
    return mix_sources(docs, pfair_schedule(docs, temperature_weights(docs)))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row to token files and return each row's location in them. Null texts are encoded as empty.

    The files follow the storage order of the rows, which preserves the interleaving from the mixing stage.
    """
    storage_order = [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    return export_tokens(docs, storage_order, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet in the shared directory.

    Token files are written to ``token_folder``, or by default to a new shared subdirectory whose path is logged.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, token_folder)
