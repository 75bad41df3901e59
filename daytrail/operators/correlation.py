"""Correlations between sparse columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.functions.text import string_array_literal
from daytrail.operators.columns import compute_once


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    The correlation is null if there are fewer than ``min_rows`` such rows or either column is constant in them.
    Each row updates only the partial aggregates for its non-null columns, and only those aggregates are shuffled.
    """
    values = F.array(
        *(
            F.struct(F.lit(i).alias("n"), F.col(name).alias("value"))
            for i, name in enumerate(columns)
        )
    )
    x, y = F.col("a.value"), F.col("b.value")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    pair_stats = (
        _explode_pairs(df, F.filter(values, lambda entry: entry["value"].isNotNull()))
        .groupBy(F.col("a.n").alias("a"), F.col("b.n").alias("b"))
        .agg(
            F.count("*").alias("rows"),
            F.when(has_variance & (F.count("*") >= min_rows), correlation).alias(
                "correlation"
            ),
        )
    )

    names = string_array_literal(columns)
    all_pairs = _explode_pairs(
        df.sparkSession.range(1), F.sequence(F.lit(0), F.lit(len(columns) - 1))
    )
    return all_pairs.join(pair_stats, ["a", "b"], "left").select(
        names[F.col("a")].alias("column_a"),
        names[F.col("b")].alias("column_b"),
        F.zeroifnull("rows").alias("rows"),
        "correlation",
    )


def _explode_pairs(df: DataFrame, items: Column) -> DataFrame:
    """Explode each row's array into all element pairs (``a``, ``b``) where ``a`` precedes ``b``."""
    exploded = compute_once(df, [], items=items).select(
        "items", F.posexplode("items").alias("place", "a")
    )
    return exploded.select(
        "a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b")
    )
