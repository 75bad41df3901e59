from __future__ import annotations

import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from daytrail.days import DEFAULT_HOLD_OUT_FROM
from daytrail.operators.forest import ForestClassifier
from daytrail.plans.health.silver import WORKOUTS_JOB
from daytrail.plans.health.workout_model import classify_workouts, score_workouts
from daytrail.plans.location.motion_model import MOTIONS, classify_motion, score_points
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.session import materialize
from daytrail.sources.feeds import Feeds
from tests.builders import create_df, values

FOREST = ForestClassifier(
    "toy", key=("id",), features=("x",), label="kind", trees=5, depth=3
)
TOY_SCHEMA = "id int, x double, kind string"


def test_workout_classifier_is_accurate_and_reproducible_without_label_leakage(
    spark, large_data_dir, lake
):
    workouts = materialize(WORKOUTS_JOB.compute(Feeds(spark, large_data_dir)))
    is_holdout = F.col("start_pst").cast("date") >= DEFAULT_HOLD_OUT_FROM
    predictions = classify_workouts(workouts, lake, DEFAULT_HOLD_OUT_FROM)

    rows = values(predictions, "type", "predicted_type", "confidence")
    assert len(rows) == workouts.filter(is_holdout).count()
    assert mean(label == predicted for label, predicted, _ in rows) >= 0.75
    assert all(0 <= confidence <= 1 for *_, confidence in rows)
    assert values(score_workouts(workouts.filter(is_holdout), lake)) == values(
        predictions
    )

    masked_df = workouts.withColumn(
        "type", F.when(is_holdout, "Hidden").otherwise(F.col("type"))
    ).repartition(3)
    masked_predictions = classify_workouts(masked_df, lake, DEFAULT_HOLD_OUT_FROM)
    assert values(masked_predictions.drop("type")) == values(predictions.drop("type"))


def test_motion_classifier_meets_accuracy_and_macro_recall_thresholds(
    spark, large_data_dir, lake
):
    points = materialize(POINTS_JOB.winners(Feeds(spark, large_data_dir)))
    predictions = classify_motion(points, lake, DEFAULT_HOLD_OUT_FROM)

    confusion_matrix = Counter(values(predictions, "label", "predicted_motion"))
    label_counts = Counter(label for label, _ in confusion_matrix.elements() if label)
    recall = {
        motion: confusion_matrix[motion, motion] / label_counts[motion]
        for motion in MOTIONS
    }
    assert (
        sum(confusion_matrix[motion, motion] for motion in MOTIONS)
        / label_counts.total()
        >= 0.85
    )
    assert mean(recall.values()) >= 0.65
    assert {predicted for label, predicted in confusion_matrix if label is None} == set(
        MOTIONS
    )
    assert dict(
        values(lake.table("gold/models/motion_recall").read(), "label", "recall")
    ) == pytest.approx(recall)
    assert predictions.exceptAll(score_points(points, lake)).count() == 0


def test_forest_handles_null_and_infinite_features(spark, lake):
    cases = [(None, "missing"), (-1.0, "low"), (math.inf, "high")]
    df = create_df(spark, [(n, *cases[n % 3]) for n in range(90)], TOY_SCHEMA)
    assert FOREST.evaluate(FOREST.predict(FOREST.train(df, lake), df), lake) == 1.0


def test_forest_trains_on_one_row_and_predicts_null_without_training_data(spark, lake):
    df = create_df(spark, [(1, 1.0, "only"), (2, 2.0, "unseen")], TOY_SCHEMA)
    assert (
        values(FOREST.predict(FOREST.train(df.limit(0), lake), df), "predicted")
        == [(None,)] * 2
    )
    with pytest.raises(FileNotFoundError):
        FOREST.load(lake)
    assert (
        values(FOREST.predict(FOREST.train(df.filter("id = 1"), lake), df), "predicted")
        == [("only",)] * 2
    )
