"""Small helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def compute_once(
    df: DataFrame, keep_cols: Sequence[Column | str], **columns: Column
) -> DataFrame:
    """Select ``keep_cols`` plus expensive ``columns``, evaluating each of the latter exactly once per row.

    With a plain ``select``, predicate pushdown would inline the expressions into later filters and reparse the
    same text for every condition. Filters on a generator's output are not pushed below it.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*keep_cols, computed.alias("_once")).selectExpr(
        "* except (_once)", "inline(array(_once))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls and widening numeric types."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each date missing between the first and last date of a daily DataFrame."""
    calendar = daily_df.agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias("days")
    ).select(F.explode("days").alias(date_col))
    return calendar.join(daily_df, date_col, "left")


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from records, such as one result per table. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), schema=arrow_schema)
    )
