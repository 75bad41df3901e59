"""Declarative schema validation for columns, types and value rules that reports all failures together."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import column_named
from daytrail.operators.columns import union_all
from daytrail.operators.lookup import lookup


class SchemaError(ValueError):
    """Raised when a DataFrame's columns or types do not match the declared schema."""


@dataclass(frozen=True)
class ValidationRule:
    """A constraint on one column. ``reason`` is the quarantine reason for rows that violate it."""

    column: str
    kind: str
    reason: str
    is_bad: Callable[[Column], Column]

    def broken(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        return self.is_bad(F.col(self.column))


def not_null(*columns: str) -> tuple[ValidationRule, ...]:
    """Build a not-null rule for each column."""
    return tuple(
        ValidationRule(column, "not_null", f"null_{column}", F.isnull)
        for column in columns
    )


def in_range(
    column: str, low: float, high: float | None = None, reason: str | None = None
) -> ValidationRule:
    """Build a rule requiring non-null values to be at least ``low`` and, if given, at most ``high``."""

    def is_out_of_range(value: Column) -> Column:
        return value.isNotNull() & (
            value < low if high is None else ~value.between(low, high)
        )

    return ValidationRule(column, "range", reason or f"{column}_range", is_out_of_range)


def one_of(column: str, *allowed: str) -> ValidationRule:
    """Build a rule requiring non-null values to be in ``allowed``."""
    return ValidationRule(
        column,
        "one_of",
        f"unknown_{column}",
        lambda value: value.isNotNull() & ~value.isin(*allowed),
    )


def violates_any(rules: Sequence[ValidationRule]) -> Column:
    """Return a boolean column that is true for rows that violate at least one rule."""
    return reduce(operator.or_, (rule.broken() for rule in rules), F.lit(False))


def reasons(rules: Sequence[ValidationRule]) -> Column:
    """Return an array column with the reason for each rule that a row violates."""
    return F.array_compact(
        F.array(*[F.when(rule.broken(), rule.reason) for rule in rules]).cast(
            "array<string>"
        )
    )


def summarize_rule_results(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the checked and failed row counts for each rule, computed in a single pass."""
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.kind).alias("rule"),
            F.count("*").alias("checked_rows"),
            F.count_if(rule.broken()).alias("failed_rows"),
        )
        for rule in rules
    ]
    summary_df = df.agg(F.array(*rule_results).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return summary_df.withColumn("passed", F.col("failed_rows") == 0)


@dataclass(frozen=True)
class TableSchema:
    """The expected columns, types and constraints of a table.

    ``strict`` rejects undeclared columns, which otherwise pass through. ``coerce`` casts columns to their
    declared types instead of rejecting mismatches. ``unique`` columns must not contain duplicate values.
    """

    columns: Mapping[str, str]
    rules: tuple[ValidationRule, ...] = ()
    unique: tuple[str, ...] = ()
    strict: bool = False
    coerce: bool = False

    def conform(self, df: DataFrame, also_allowed: Sequence[str] = ()) -> DataFrame:
        """Validate columns and types, reporting all errors at once, and put the declared columns first."""
        dtypes = dict(df.dtypes)
        extra_cols = [name for name in dtypes if name not in self.columns]
        mismatched_cols = [
            name
            for name, dtype in self.columns.items()
            if dtypes.get(name, dtype) != dtype
        ]

        errors = [f"{name} is missing" for name in self.columns if name not in dtypes]
        if not self.coerce:
            errors += [
                f"{name} is {dtypes[name]}, not {self.columns[name]}"
                for name in mismatched_cols
            ]
        if self.strict:
            errors += [
                f"{name} is not declared"
                for name in extra_cols
                if name not in also_allowed
            ]
        if errors:
            raise SchemaError("; ".join(errors))

        declared_cols = [
            F.col(name).cast(dtype) if name in mismatched_cols else name
            for name, dtype in self.columns.items()
        ]
        return df.select(*declared_cols, *map(column_named, extra_cols))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return (
            spark.range(1)
            .select(
                *[F.lit(None).cast(dtype).alias(n) for n, dtype in self.columns.items()]
            )
            .limit(0)
        )

    def failure_cases(
        self, df: DataFrame, id_cols: Sequence[str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per violation, with the failing row's ``id_cols`` and the column name, rule and value.

        Uniqueness is checked per group of the ``within`` columns, and every occurrence of a duplicate fails.
        """

        def build_failure_case(column: str, kind: str) -> Column:
            value = F.col(column).cast("string").alias("failure_value")
            return F.struct(
                F.lit(column).alias("column_name"), F.lit(kind).alias("rule"), value
            )

        df = self.conform(df)
        violations = F.array(
            *[
                F.when(rule.broken(), build_failure_case(rule.column, rule.kind))
                for rule in self.rules
            ]
        )
        violations = violations.cast(
            "array<struct<column_name string, rule string, failure_value string>>"
        )
        failure_dfs = [
            df.filter(violates_any(self.rules)).select(
                *id_cols, F.inline(F.array_compact(violations))
            )
        ]
        for column in self.unique:
            duplicate_keys_df = (
                df.groupBy(*within, column).count().filter("count > 1").drop("count")
            )
            duplicates_df = lookup(
                df, duplicate_keys_df, [*within, column], "left_semi"
            )
            failure_dfs.append(
                duplicates_df.select(
                    *id_cols, F.inline(F.array(build_failure_case(column, "unique")))
                )
            )
        return union_all(failure_dfs)
