"""Linear text classifiers with weights stored in a DataFrame: naive Bayes and logistic regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    size,
    transform,
)

from tonewire.functions.arrays import bind, evaluate_once, count_occurrences
from tonewire.models.logistic import minimise_log_loss
from tonewire.operators.joins import lookup
from tonewire.operators.matrix import WordMatrix
from tonewire.sources.storage import checkpoint, write_table

MAX_CLASSES = 100

_WEIGHTS_SCHEMA = "feature string, weights array<double>"
_CLASSES_SCHEMA = "label string, intercept double"

# Labels whose probabilities differ by less than this are tied.
_TIE_TOLERANCE = 1e-9

# The intercept is trained as the weight of this feature, which is added to every example and sorts first.
_INTERCEPT_FEATURE = ""


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier that scores each label as its intercept plus the weights of all feature occurrences.

    ``intercepts`` lists the labels in code-point order, and ``weights`` has one ``(feature, weights)`` row
    per known feature, with one weight per label. The weights table can be arbitrarily large.
    """

    intercepts: dict[str, float]
    weights: DataFrame

    def save(self, base_dir: str, name: str) -> None:
        """Write the model as two Parquet tables under ``base_dir/name``."""
        classes = pa.table(
            {
                "label": list(self.intercepts),
                "intercept": list(self.intercepts.values()),
            }
        )
        spark = self.weights.sparkSession
        write_table(
            spark.createDataFrame(classes, _CLASSES_SCHEMA),
            f"{base_dir}/{name}",
            "classes",
        )
        write_table(self.weights, f"{base_dir}/{name}", "weights")

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, name: str) -> LinearModel:
        """Load a model written by ``save``."""
        classes = (
            spark.read.schema(_CLASSES_SCHEMA)
            .parquet(f"{base_dir}/{name}/classes")
            .collect()
        )
        return cls(
            dict(sorted(classes)),
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{base_dir}/{name}/weights"),
        )

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, the ``predicted`` label and its ``probability`` for rows with a ``features`` array.

        Unknown features are ignored, and ties resolve to the first label. A model without labels predicts null.
        """
        if not self.intercepts:
            null_columns = {
                "predicted": lit(None).cast("string"),
                "probability": lit(None).cast("double"),
            }
            return df.select(*keys).withColumns(null_columns)
        features = df.select(*keys, explode_outer("features").alias("feature"))
        scores = (
            coalesce(F.sum(col("weights")[i]), lit(0.0)) + intercept
            for i, intercept in enumerate(self.intercepts.values())
        )
        scored = (
            lookup(features, self.weights, "feature", "left")
            .groupBy(*keys)
            .agg(array(*scores).alias("scores"))
        )
        is_max = transform(
            "chances", lambda prob: prob >= array_max("chances") - _TIE_TOLERANCE
        )
        best_index = array_position(is_max, True).cast("int") - 1
        return scored.select(*keys, evaluate_once(chances=_softmax("scores"))).select(
            *keys,
            lit(list(self.intercepts))[best_index].alias("predicted"),
            col("chances")[best_index].alias("probability"),
        )


def fit_naive_bayes(examples: DataFrame) -> LinearModel:
    """Fit multinomial naive Bayes with add-one smoothing on materialized ``(label, features)`` rows."""
    classes = _collect_class_counts(examples)
    if not classes:
        return _build_prior_only_model(examples.sparkSession, classes)
    label_counts = array(*(count_if(col("label") == row.label) for row in classes))
    occurrences = examples.select("label", explode("features").alias("feature"))
    counts = occurrences.groupBy("feature").agg(label_counts.alias("counts"))
    vocab_size = counts.count()
    log_probs = (
        log((col("counts")[i] + 1) / max(row.uses + vocab_size, 1))
        for i, row in enumerate(classes)
    )
    return LinearModel(
        _log_priors(classes),
        counts.select("feature", array(*log_probs).alias("weights")),
    )


def fit_logistic(examples: DataFrame, penalty: float, tolerance: float) -> LinearModel:
    """Fit logistic regression on materialized ``(id, label, features)`` rows, with a weight for every feature.

    Minimises the mean log-loss plus ``penalty`` times the sum of squared weights, until the gradient norm is at
    most ``tolerance``. The weights are then within about ``tolerance / (2 * penalty)`` of the optimum.
    With two labels, the first is the reference class and all of its weights are 0.
    """
    classes = _collect_class_counts(examples)
    if len(classes) < 2:
        return _build_prior_only_model(examples.sparkSession, classes)
    labels = [row.label for row in classes]
    bags = examples.select(
        "id",
        "label",
        count_occurrences(array_append("features", _INTERCEPT_FEATURE)).alias("bag"),
    )
    sparse_rows = bags.select(
        "id",
        (array_position(lit(labels), col("label")) - 1).alias("outcome"),
        col("bag.word").alias("words"),
        col("bag.n").cast("array<double>").alias("weights"),
    )
    with WordMatrix(checkpoint(sparse_rows), "id") as matrix:
        fitted = matrix.word_vectors(
            *minimise_log_loss(matrix, len(labels), penalty, tolerance)
        )
    weights = checkpoint(fitted.toDF("feature", "weights"))
    (intercepts,) = (
        weights.filter(col("feature") == _INTERCEPT_FEATURE).select("weights").first()
    )
    return LinearModel(
        dict(zip(labels, intercepts)),
        weights.filter(col("feature") != _INTERCEPT_FEATURE),
    )


def _collect_class_counts(examples: DataFrame) -> list[Row]:
    """Collect ``(label, examples, uses)`` rows sorted by label, where ``uses`` counts feature occurrences."""
    counts = examples.groupBy("label").agg(
        count("*").alias("examples"), F.sum(size("features")).alias("uses")
    )
    classes = counts.orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"The examples have over {MAX_CLASSES} different labels; is this the right column?"
        )
    return classes


def _log_priors(classes: Sequence[Row]) -> dict[str, float]:
    total = sum(row.examples for row in classes)
    return {row.label: math.log(row.examples / total) for row in classes}


def _build_prior_only_model(spark: SparkSession, classes: Sequence[Row]) -> LinearModel:
    return LinearModel(_log_priors(classes), spark.createDataFrame([], _WEIGHTS_SCHEMA))


def _softmax(scores_col: str) -> Column:
    exp_scores = transform(scores_col, lambda score: exp(score - array_max(scores_col)))
    return bind(
        exp_scores,
        lambda exps: transform(
            exps, lambda e: e / aggregate(exps, lit(0.0), lambda acc, x: acc + x)
        ),
    )
