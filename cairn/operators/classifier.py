"""Multinomial logistic regression of a label on sparse features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.vectors import dense_from_sparse
from cairn.operators.summary import sparse_shape
from cairn.runtime import guard

#: Weight of the squared coefficients in the loss, halved as the estimator does.
PENALTY = 0.01
#: Labels are few: the model has one row of coefficients for each.
MAX_LABELS = 1_000


def dense_points(df: DataFrame, features: str) -> DataFrame:
    """``df`` with the sparse column ``features`` as the array ``x``, absent positions being 0.

    Points of different sizes, and null or non-finite values, fail the job.
    """
    _, size = sparse_shape(df, features)
    parts = F.col(features)
    wrong = F.exists(parts["values"], lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    bad = F.coalesce((parts["size"] != size) | wrong, F.lit(True))
    dense = dense_from_sparse(parts["size"], parts["indices"], parts["values"])
    return df.withColumn("x", guard(dense, bad, f"points must have {size} finite features")).drop(features)


@dataclass(frozen=True)
class Classifier:
    """A fitted model and the labels, ascending, that its classes stand for."""

    labels: list[float]
    model: LogisticRegressionModel

    def predict(self, df: DataFrame, x: str) -> DataFrame:
        """``df`` with ``probabilities``, one for each label, and the most probable label ``predicted``."""
        scored = self.model.transform(df.withColumn("_x", array_to_vector(x)))
        labels = F.lit(self.labels)
        return scored.select(
            *df.columns,
            vector_to_array("_probability").alias("probabilities"),
            F.element_at(labels, F.col("_class").cast("int") + 1).alias("predicted"),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """``label, intercept, weights``."""
        rows = zip(self.labels, self.model.interceptVector.tolist(), self.model.coefficientMatrix.toArray().tolist())
        return spark.createDataFrame(list(rows), "label double, intercept double, weights array<double>")


def fit(df: DataFrame, label: str, x: str) -> Classifier:
    """Fit the probability of each label, proportional to exp(intercept + weights * x).

    The loss is the mean negative log-probability of the points' own labels
    plus half of ``PENALTY`` times the sum of all squared weights.
    """
    labels = sorted(r[0] for r in df.select(label).distinct().limit(MAX_LABELS + 1).collect())
    if not 2 <= len(labels) <= MAX_LABELS:
        raise ValueError(f"a classifier needs 2 to {MAX_LABELS} labels")
    place = F.array_position(F.lit(labels), F.col(label)).cast("double") - 1
    model = LogisticRegression(
        featuresCol="_x", labelCol="_place", probabilityCol="_probability", predictionCol="_class",
        rawPredictionCol="_raw", family="multinomial", regParam=PENALTY, standardization=False,
        maxIter=1_000, tol=1e-12,
    ).fit(df.select(array_to_vector(x).alias("_x"), place.alias("_place")))
    return Classifier(labels, model)
