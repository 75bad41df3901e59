"""A Bloom filter small enough to broadcast, used to drop most non-matching hashes before a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.llm.shipping import ship_library

_MAX_FILTER_BYTES = 16 << 20


class BloomFilter:
    """A Bloom filter that sets one bit per 64-bit hash in the single-column DataFrame ``hashes``.

    There are no false negatives, and the false positive rate is about 1 in 64. The size is capped at ``max_bytes``,
    beyond which the false positive rate rises.
    """

    def __init__(self, hashes: DataFrame, max_bytes: int = _MAX_FILTER_BYTES) -> None:
        self._words = np.zeros(min(1 + hashes.count(), max_bytes // 8), np.int64)
        word_index = (
            F.pmod(F.shiftright("hash", 6), F.lit(len(self._words)))
            .cast("int")
            .alias("word")
        )
        bitmask = F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits")
        nonzero_words = hashes.toDF("hash").groupBy(word_index).agg(bitmask).toArrow()
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        return self._words[(hashes >> 6) % len(self._words)] >> (hashes & 63) & 1 == 1


def passes_bloom_filter(hash_col: Column, hashes: DataFrame) -> Column:
    """Return a boolean column that is true where ``hash_col`` might be in ``hashes``.

    The ``BloomFilter`` is built and broadcast eagerly. Only the hash column is sent to the Python workers.
    """
    ship_library(hashes.sparkSession)
    broadcast_filter = hashes.sparkSession.sparkContext.broadcast(BloomFilter(hashes))

    def might_contain(values: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.passes(values.to_numpy()))

    return F.arrow_udf(might_contain, "boolean")(hash_col)
