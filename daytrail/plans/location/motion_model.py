"""Classify motion type from GPS readings, to label points where the tracker reported no type or multiple types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import DEFAULT_HOLD_OUT_FROM
from daytrail.functions.times import seconds_between
from daytrail.operators.forest import ForestClassifier
from daytrail.operators.sequences import with_previous
from daytrail.plans.location.movement import DEVICE_KEY, MAX_LEG_S, metres_from_previous
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.session import materialize
from daytrail.sources.feeds import Feeds
from daytrail.sources.lake import Lake

MOTIONS = ("stationary", "walking", "running", "cycling", "driving")

_POINT_FEATURES = ("speed", "speed_accuracy", "horizontal_accuracy", "course_accuracy")

MOTION_FOREST = ForestClassifier(
    name="motion",
    key=(*DEVICE_KEY, "timestamp"),
    features=(*_POINT_FEATURES, "previous_speed", "leg_seconds", "leg_speed"),
    label="label",
    trees=16,
    depth=7,
)


def build_motion_features(points: DataFrame) -> DataFrame:
    """Build model features for each point, with a ``label`` if the tracker reported exactly one known motion type."""
    leg_seconds = seconds_between("previous.timestamp", "timestamp")
    return with_previous(
        points, DEVICE_KEY, "timestamp", ["latitude", "longitude", "speed"], MAX_LEG_S
    ).select(
        *MOTION_FOREST.key,
        "date",
        F.when(F.col("motion").isin(*MOTIONS), F.col("motion")).alias("label"),
        *_POINT_FEATURES,
        F.col("previous.speed").alias("previous_speed"),
        leg_seconds.alias("leg_seconds"),
        F.try_divide(metres_from_previous(), leg_seconds).alias("leg_speed"),
    )


def classify_motion(points: DataFrame, lake: Lake, hold_out_from: date) -> DataFrame:
    """Train and save a model on labelled points before ``hold_out_from``, then predict and evaluate on the rest."""
    features = materialize(build_motion_features(points))
    is_training_row = F.isnotnull("label") & (F.col("date") < hold_out_from)
    model = MOTION_FOREST.train(features.filter(is_training_row), lake)
    predictions = MOTION_FOREST.predict(model, features.filter(~is_training_row))
    MOTION_FOREST.evaluate(predictions, lake)
    return _format_predictions(predictions)


def score_points(points: DataFrame, lake: Lake) -> DataFrame:
    """Predict the motion type of new points using the model saved in the lake."""
    return _format_predictions(
        MOTION_FOREST.predict(MOTION_FOREST.load(lake), build_motion_features(points))
    )


def _format_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        *MOTION_FOREST.key, "label", F.col("predicted").alias("predicted_motion")
    )


def motion_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: date = DEFAULT_HOLD_OUT_FROM
) -> DataFrame:
    """Predict the motion type of all unlabelled and holdout points, both of which are excluded from training."""
    lake = Lake.scratch(spark, "motion_classifier")
    return classify_motion(
        POINTS_JOB.winners(Feeds(spark, data_dir)), lake, hold_out_from
    )
