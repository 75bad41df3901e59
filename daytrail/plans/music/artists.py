"""The history of each artist's name and genres, as a type 2 slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import null_if_empty
from daytrail.operators.history import (
    SCD_END_COL,
    SCD_OPEN_END_DATE,
    SCD_START_COL,
    daily_changes,
    versions,
)
from daytrail.operators.lookup import semi_join
from daytrail.operators.merge import replace_groups, upsert_by_precedence
from daytrail.operators.validation import TableSchema, not_null
from daytrail.plans.silver import SilverJob, StoreReport, build_lineage_columns
from daytrail.sources.feeds import ARTIST_FETCHES, Feeds
from daytrail.sources.lake import Lake

# The date of an API response. For a version, this is the date of the response that opened it.
ANSWERED_ON_COLUMN = "_answered_on"

HISTORY_SCHEMA = TableSchema(
    columns={
        "artist_id": "string",
        SCD_START_COL: "date",
        SCD_END_COL: "date",
        "name": "string",
        "genres": "array<string>",
    },
    rules=not_null("artist_id"),
    strict=True,
)

# Closed versions have their own partition, which is append-only as long as loads run in order.
_IS_OPEN_COLUMN = "_is_open"
_RESPONSE_COLUMNS = ("artist_id", ANSWERED_ON_COLUMN, "name", "genres")
_VERSION_KEY = ["artist_id", SCD_START_COL]


class ArtistHistoryJob(SilverJob):
    """Loads one row per artist version, using only the latest response of each day.

    The daily responses are stored in a separate table. Each load replays the responses for its artists from its
    earliest date onward, on top of the versions opened before that date. A daily run normally replays one day.
    Late-arriving data and changes reverted on the same day still produce the same history as an in-order load.
    """

    name = "artist_history_silver"
    feed = ARTIST_FETCHES
    table_key = "silver/music/artist_history"
    winners_key = "silver/music/artist_daily_answers"
    schema = HISTORY_SCHEMA
    key = ("artist_id", ANSWERED_ON_COLUMN)
    day_column = SCD_START_COL
    time_column = ANSWERED_ON_COLUMN
    measure = "size(genres)"
    internal_columns = (ANSWERED_ON_COLUMN,)

    def candidates(self, raw_df: DataFrame, feeds: Feeds) -> DataFrame:
        return raw_df.select(
            null_if_empty(F.col("artist_id")).alias("artist_id"),
            F.to_date("fetched_at").alias(ANSWERED_ON_COLUMN),
            F.coalesce("artist_name", F.lit("Unknown")).alias("name"),
            F.coalesce("genres", F.array()).alias("genres"),
            *build_lineage_columns(self.feed),
        )

    def finish(self, df: DataFrame, feeds: Feeds) -> DataFrame:
        return versions(
            df.select(*_RESPONSE_COLUMNS),
            ["artist_id"],
            ANSWERED_ON_COLUMN,
            ["name", F.array_join("genres", ",")],
        )

    def store(self, valid_df: DataFrame, feeds: Feeds, lake: Lake) -> StoreReport:
        responses_table = lake.register(self.winners_key)
        history_table = lake.register(self.table_key)
        merge_report = upsert_by_precedence(
            responses_table, valid_df, self.key, self.precedence(), [ANSWERED_ON_COLUMN]
        )
        if not history_table.exists():
            return StoreReport(
                merge_report,
                history_table.overwrite(
                    self._stored_versions(responses_table.read(), feeds),
                    [_IS_OPEN_COLUMN],
                ),
            )

        (first_day,) = valid_df.agg(F.min(ANSWERED_ON_COLUMN)).first()
        in_replay_range = F.col(ANSWERED_ON_COLUMN) >= F.lit(first_day)
        artist_ids_df = valid_df.select("artist_id").distinct()
        prior_versions_df = history_table.read().filter(~in_replay_range)
        replay_df = responses_table.read().filter(in_replay_range)
        observations_df = semi_join(
            prior_versions_df.select(*_RESPONSE_COLUMNS).union(
                replay_df.select(*_RESPONSE_COLUMNS)
            ),
            artist_ids_df,
        )
        versions_df = self._stored_versions(observations_df, feeds)
        return StoreReport(
            merge_report,
            replace_groups(
                history_table,
                artist_ids_df,
                versions_df,
                _VERSION_KEY,
                [_IS_OPEN_COLUMN],
            ),
        )

    def _stored_versions(self, observations_df: DataFrame, feeds: Feeds) -> DataFrame:
        return self.conformed(self.finish(observations_df, feeds)).withColumn(
            _IS_OPEN_COLUMN, F.col(SCD_END_COL) == SCD_OPEN_END_DATE
        )


ARTIST_HISTORY_JOB = ArtistHistoryJob()


def artist_history_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of all artists' names and genres, and return the stored rows."""
    return ARTIST_HISTORY_JOB.build(spark, data_dir)


def artist_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily run's changes to the history, as an audit trail of new, closed and opened versions."""
    changes_df = daily_changes(
        ARTIST_HISTORY_JOB.compute(Feeds(spark, data_dir)), ANSWERED_ON_COLUMN
    )
    return changes_df.select(
        "run_date", "artist_id", "change", "name", "genres", SCD_START_COL, SCD_END_COL
    )
