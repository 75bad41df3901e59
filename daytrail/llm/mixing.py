"""Interleave sources at target weights with Pfair scheduling, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.llm.deadlines import assign_edf_slots
from daytrail.llm.frames import (
    Materializer,
    read_table,
    get_shuffle_partitions,
    stored,
    with_prefix_sum,
    working_tables,
)

MAX_PERIOD = 10_000
DOCUMENT_WEIGHT = 1_000_000

_BLOCKS_PER_PART = 256


@dataclass(frozen=True)
class Weights:
    """Integer weights for named sources, plus an ``other`` weight split among the remaining sources by block count.

    The weights sum to the scheduling period. For finer-grained weights, pass a DataFrame to ``pfair_schedule``.
    """

    sources: Mapping[str | None, int]
    other: int = 0

    def __post_init__(self) -> None:
        if (
            not all(isinstance(weight, int) and weight >= 0 for weight in self.lanes)
            or self.period > MAX_PERIOD
        ):
            raise ValueError(
                f"Weights must be whole numbers, none negative, that sum to {MAX_PERIOD} at most."
            )

    @property
    def lanes(self) -> list[int]:
        """The weights in lane order: named sources first, then ``other``."""
        return [*self.sources.values(), self.other]

    @property
    def period(self) -> int:
        """The number of slots per cycle. Each named source gets as many slots per cycle as its weight."""
        return sum(self.lanes)


def temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a temperature-scaled ``weight`` for each ``source``.

    A source with k times the average document count is weighted as ``k ** exponent`` times the average. Below-average
    sources keep their exact proportions, since upweighting would exhaust them early and end the whole mix. Weights use
    ``DOCUMENT_WEIGHT`` units per document, so a downweighted source's total quota is accurate to a millionth of a document.
    """
    source_counts = stored(docs.groupBy(_source_column()).count())
    avg_count = source_counts.agg(F.avg("count")).first()[0] or 1
    scaled_weight = F.ceil(
        F.pow(F.col("count") / avg_count, exponent) * avg_count * DOCUMENT_WEIGHT
    )
    return source_counts.select(
        "source",
        F.least(F.col("count") * DOCUMENT_WEIGHT, scaled_weight).alias("weight"),
    )


def pfair_schedule(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    max_exhausted_share: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Compute the target ``share``, ``block``, ``release``, ``deadline`` and ``slot`` per ``doc_id`` and ``source``.

    Each source's documents are shuffled using ``seed`` and split into blocks of ``block_size``, measured in rows or by
    ``size`` (e.g. tokens). A document belongs to the block it starts in. Block j of a source with share w is released
    at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot goes to the released block with the earliest
    deadline, with ties broken by source order. This keeps every source less than one block from its target at every
    slot (Baruah, Cohen, Plaxton and Varvel, 1996).

    A ``weights`` DataFrame must have one row per ``source`` with an integer ``weight``. Sources are ordered by name,
    and missing sources get weight 0. It is never collected to the driver, so it can be any size.

    A source is exhausted at the slot of its first missing block. That slot stays empty, as do slots with no released
    block, so the other sources keep their proportions. Documents are ``in_mix`` until exhausted sources account for
    more than ``max_exhausted_share`` of the total weight. Later documents are excluded but keep their order.

    A null source is treated as a regular source. Sources with weight 0 get null slots and are excluded from the mix.
    Rows with the same id (including null) and source are merged into one document and their sizes summed. Null sizes
    count as 0. Other columns are ignored.
    """
    if block_size < 1:
        raise ValueError("A block must hold something.")
    row_size = F.greatest((F.lit(1) if size is None else size).cast("long"), F.lit(0))
    with working_tables(docs.sparkSession) as store:
        doc_sizes = store(
            docs.groupBy("doc_id", _source_column()).agg(F.sum(row_size).alias("size"))
        )
        shuffle_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
        doc_offsets = stored(
            with_prefix_sum(
                doc_sizes, "ahead", F.col("size"), shuffle_order, ["source"], store
            )
        )
        num_blocks = _integer_divide(F.sum("size") + block_size - 1, F.lit(block_size))
        lanes = store(
            _assign_lanes(
                doc_sizes.groupBy(_source_join_key()).agg(num_blocks.alias("blocks")),
                weights,
                store,
            )
        )
        last_lane, total_weight = (
            value or 0 for value in lanes.agg(F.max("lane"), F.sum("weight")).first()
        )
        block_schedule = stored(
            assign_edf_slots(
                _build_block_jobs(lanes, total_weight), last_lane + 1, store
            )
        )
        cutoff_slot = _find_exhaustion_slot(
            block_schedule, max_exhausted_share * total_weight, store
        )

    doc_blocks = doc_offsets.select(
        "doc_id",
        "source",
        _source_join_key(),
        _integer_divide(F.col("ahead"), F.lit(block_size)).alias("block"),
    )
    return doc_blocks.join(block_schedule, ["origin", "block"], "left").select(
        "doc_id",
        "source",
        F.coalesce(F.col("weight") / max(1, total_weight), F.lit(0.0)).alias("share"),
        "block",
        "release",
        "deadline",
        "slot",
        F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)).alias("in_mix"),
    )


def mix_sources(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows that ``pfair_schedule`` marked ``in_mix``, ordered by slot and with all columns preserved."""
    join_key = F.struct("doc_id", _source_column()).alias("key")
    slots = schedule.filter("in_mix").select(join_key, "slot")
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .join(slots, "key")
        .orderBy("slot", "key")
        .select("row.*")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a slot to every document, downweighting large sources with square-root scaling."""
    docs = read_table(spark, data_dir, "documents")
    return pfair_schedule(docs, temperature_weights(docs))


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(_source_column()).alias("origin")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _assign_lanes(
    block_counts: DataFrame, weights: Weights | DataFrame, store: Materializer
) -> DataFrame:
    """Return each ``origin`` with a positive ``weight``, its number of ``blocks`` and its ``lane`` index in source order."""
    lanes = (
        _lanes_from_mapping(block_counts, weights, store)
        if isinstance(weights, Weights)
        else _lanes_from_table(weights, store)
    )
    return (
        lanes.filter("weight > 0")
        .join(block_counts, "origin", "left")
        .fillna({"blocks": 0})
    )


def _lanes_from_table(weights: DataFrame, store: Materializer) -> DataFrame:
    source_weights = store(
        weights.groupBy(_source_join_key()).agg(
            F.max("weight").alias("weight"), F.count("*").alias("listings")
        )
    )
    if not source_weights.filter(
        "listings > 1 or weight is null or weight < 0 or weight % 1 != 0"
    ).isEmpty():
        raise ValueError(
            "Weights must be whole numbers, none negative, and one per source."
        )
    integer_weights = source_weights.select(
        "origin", F.col("weight").cast("long").alias("weight")
    )
    return with_prefix_sum(integer_weights, "lane", F.lit(1), ["origin"], store=store)


def _lanes_from_mapping(
    block_counts: DataFrame, weights: Weights, store: Materializer
) -> DataFrame:
    """Build lanes, scaling all weights by the unlisted sources' total block count so that ``other`` divides exactly."""
    source_names = F.lit(list(weights.sources)).cast("array<string>")
    lane = F.col("lane")
    named_lanes = (
        block_counts.sparkSession.range(1)
        .select(F.posexplode(source_names).alias("lane", "source"))
        .select(_source_join_key(), "lane")
    )
    other_lanes = store(
        block_counts.join(named_lanes, "origin", "anti").select(
            "origin", F.greatest("blocks", F.lit(1)).alias("part")
        )
    )
    scale_factor = other_lanes.agg(F.sum("part")).first()[0]
    if scale_factor:
        other_lanes = with_prefix_sum(
            other_lanes, "lane", F.lit(1), ["origin"], store=store
        )
    else:
        # With no unlisted sources, the `other` lane is exhausted immediately, like a named source with no documents.
        other_lanes = (
            block_counts.sparkSession.range(1).toDF("lane").withColumn("part", F.lit(1))
        )
        scale_factor = 1
    other_lanes = other_lanes.withColumns(
        {"lane": lane + len(weights.sources), "weight": F.col("part") * weights.other}
    )
    named_lanes = named_lanes.withColumn(
        "weight", F.get(F.lit(weights.lanes), lane).cast("long") * scale_factor
    )
    return named_lanes.unionByName(other_lanes.drop("part"), allowMissingColumns=True)


def _build_block_jobs(lanes: DataFrame, total_weight: int) -> DataFrame:
    """Compute ``release`` and ``deadline`` for every ``block``, plus one sentinel block per lane to mark exhaustion."""
    chunks = lanes.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "blocks", F.lit(_BLOCKS_PER_PART)))
    )
    last_block = F.least("blocks", F.col("first") + _BLOCKS_PER_PART - 1)
    # Cast to decimal because the block index times the total weight can overflow 64 bits.
    scaled_block = F.col("block").cast("decimal(19, 0)") * total_weight
    weight = F.col("weight")
    return (
        chunks.repartition(get_shuffle_partitions(lanes.sparkSession), "lane", "first")
        .withColumn("block", F.explode(F.sequence("first", last_block)))
        .withColumns(
            {
                "release": _integer_divide(scaled_block, weight),
                "deadline": _integer_divide(
                    scaled_block + total_weight + weight - 1, weight
                ),
            }
        )
        .drop("first")
    )


def _find_exhaustion_slot(
    block_schedule: DataFrame, max_exhausted_weight: float, store: Materializer
) -> int:
    """Return the slot at which the combined weight of exhausted sources exceeds ``max_exhausted_weight``."""
    sentinels = block_schedule.filter("block = blocks").select("slot", "weight")
    sentinels = with_prefix_sum(
        sentinels, "exhausted", F.col("weight"), ["slot"], store=store
    )
    return (
        sentinels.filter(F.col("exhausted") <= max_exhausted_weight)
        .agg(F.max("slot"))
        .first()[0]
        or 0
    )
