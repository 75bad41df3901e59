"""Predict a workout's type from its metrics, for example to detect mislabelled workouts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import DEFAULT_HOLD_OUT_FROM
from daytrail.operators.forest import ForestClassifier
from daytrail.plans.health.silver import WORKOUT_METRICS, WORKOUTS_JOB
from daytrail.plans.health.workouts import workout_duration_minutes
from daytrail.session import materialize
from daytrail.sources.feeds import Feeds
from daytrail.sources.lake import Lake

WORKOUT_FOREST = ForestClassifier(
    name="workout_type",
    key=("user_id", "workout_activity_id"),
    features=(*WORKOUT_METRICS, "minutes", "active_kcal_per_minute"),
    label="type",
)


def build_workout_features(workouts: DataFrame) -> DataFrame:
    """Build the model features for each workout, along with its start time and type label."""
    return workouts.select(
        *WORKOUT_FOREST.key,
        "start_pst",
        "type",
        *WORKOUT_METRICS,
        workout_duration_minutes().alias("minutes"),
        F.try_divide("active_energy_kcal", workout_duration_minutes()).alias(
            "active_kcal_per_minute"
        ),
    )


def classify_workouts(
    workouts: DataFrame, lake: Lake, hold_out_from: date
) -> DataFrame:
    """Train and save a model on workouts before ``hold_out_from``, then predict and evaluate on the holdout set."""
    features = materialize(build_workout_features(workouts))
    is_holdout = F.col("start_pst").cast("date") >= hold_out_from
    model = WORKOUT_FOREST.train(features.filter(~is_holdout), lake)
    predictions = WORKOUT_FOREST.predict(model, features.filter(is_holdout))
    WORKOUT_FOREST.evaluate(predictions, lake)
    return _format_predictions(predictions)


def score_workouts(workouts: DataFrame, lake: Lake) -> DataFrame:
    """Predict the type of new workouts using the model saved in the lake."""
    return _format_predictions(
        WORKOUT_FOREST.predict(
            WORKOUT_FOREST.load(lake), build_workout_features(workouts)
        )
    )


def _format_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        *WORKOUT_FOREST.key,
        "type",
        F.col("predicted").alias("predicted_type"),
        "confidence",
    )


def workout_type_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: date = DEFAULT_HOLD_OUT_FROM
) -> DataFrame:
    """Predict the type of each holdout workout using a model trained only on earlier workouts."""
    lake = Lake.scratch(spark, "workout_type_classifier")
    return classify_workouts(
        WORKOUTS_JOB.compute(Feeds(spark, data_dir)), lake, hold_out_from
    )
