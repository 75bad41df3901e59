"""Reproducible Spark ML random forests over numeric features with missing values."""

from __future__ import annotations

import json
import logging
import math
import sys
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.functions.text import string_array_literal
from daytrail.session import cached
from daytrail.sources.lake import Lake

logger = logging.getLogger(__name__)

SEED = 17
# Missing values are imputed with the negated sentinel, below all real values, so a single split can isolate them.
_MAX_VALUE_SENTINEL = sys.float_info.max / 2
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


@dataclass(frozen=True)
class ForestClassifier:
    """A classifier for the string column ``label``. ``key`` identifies a row, and ``name`` the model in the lake."""

    name: str
    key: tuple[str, ...]
    features: tuple[str, ...]
    label: str
    trees: int = 30
    depth: int = 8

    def train(self, examples: DataFrame, lake: Lake) -> PipelineModel | None:
        """Fit a model and save it to the lake as the latest version. Return None if there are no examples.

        Spark draws each tree's bootstrap sample per partition. The examples are therefore repartitioned and
        sorted by key, so that the model does not depend on how the input files are split.
        """
        row_count = examples.count()
        if row_count == 0:
            return None
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION)
        )
        partitioned_df = examples.repartition(
            num_partitions, *self.key
        ).sortWithinPartitions(*self.key)
        stages = [
            StringIndexer(
                inputCol=self.label, outputCol="_class", stringOrderType="alphabetAsc"
            ),
            RandomForestClassifier(
                featuresCol="_features",
                labelCol="_class",
                numTrees=self.trees,
                maxDepth=self.depth,
                seed=SEED,
            ),
        ]
        with cached(
            self._with_vector(partitioned_df).select(self.label, "_features")
        ) as training_df:
            model = Pipeline(stages=stages).fit(training_df)

        model_dir = lake.path(f"models/{self.name}")
        version_dir = model_dir.new_folder("model-")
        model.save(str(version_dir.path))
        version = len(model_dir.glob("*.json")) + 1
        (model_dir / f"{version:08d}.json").publish_text(
            json.dumps({"folder": version_dir.name, "examples": row_count})
        )
        return model

    def load(self, lake: Lake) -> PipelineModel:
        """Load the latest fully saved model version."""
        model_dir = lake.path(f"models/{self.name}")
        versions = model_dir.glob("*.json")
        if not versions:
            raise FileNotFoundError(f"There is no model at {model_dir}.")
        return PipelineModel.load(
            str(
                model_dir / json.loads((model_dir / versions[-1]).read_text())["folder"]
            )
        )

    def predict(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and its probability as ``confidence``. Both are null if ``model`` is None."""
        if model is None:
            return df.withColumns(
                {
                    "predicted": F.lit(None).cast("string"),
                    "confidence": F.lit(None).cast("double"),
                }
            )
        indexer, forest = model.stages
        labels = string_array_literal(indexer.labelsArray[0])
        return forest.transform(self._with_vector(df)).select(
            *df.columns,
            labels[F.col("prediction").cast("int")].alias("predicted"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )

    def evaluate(self, predictions: DataFrame, lake: Lake) -> float | None:
        """Write per-label recall for the labelled predictions, then log and return their overall accuracy."""
        is_correct = F.col(self.label) == F.col("predicted")
        recall_df = (
            predictions.filter(F.isnotnull(self.label))
            .groupBy(F.col(self.label).alias("label"))
            .agg(F.count("*").alias("rows"), F.count_if(is_correct).alias("hits"))
            .withColumn("recall", F.col("hits") / F.col("rows"))
        )
        table = lake.register(f"gold/models/{self.name}_recall")
        table.overwrite(recall_df)
        accuracy, mean_recall = (
            table.read().agg(F.sum("hits") / F.sum("rows"), F.avg("recall")).first()
        )
        logger.info(
            "%s: accuracy %s, mean recall %s; per label in %s",
            self.name,
            accuracy,
            mean_recall,
            table.path,
        )
        return accuracy

    def _with_vector(self, df: DataFrame) -> DataFrame:
        def impute_non_finite(value: Column) -> Column:
            sentinel = F.when(value == math.inf, _MAX_VALUE_SENTINEL).otherwise(
                -_MAX_VALUE_SENTINEL
            )
            return F.when(F.abs(value) < math.inf, value).otherwise(sentinel)

        values = [
            impute_non_finite(F.col(name).cast("double")) for name in self.features
        ]
        return df.withColumn("_features", array_to_vector(F.array(*values)))
