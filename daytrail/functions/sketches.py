"""Approximate distinct counts and quantiles using compact sketches that can be merged across tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of about 0.8%. Low-cardinality sketches stay compact and nearly exact.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a group's values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, REGISTER_BITS)


def estimate_distinct_count(column: Column | str) -> Column:
    """Return an aggregate that estimates the number of distinct values in a group."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def estimate_union_count(sketches: Column | str) -> Column:
    """Return an aggregate that estimates the distinct count across a group's sketches, or 0 if there are none."""
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketches, allowDifferentLgConfigK=True)
    )


def estimate_quantiles(column: Column | str, **quantiles: float) -> list[Column]:
    """Return one named aggregate per quantile, all sharing one sketch. Each estimate is a value from the group."""
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
