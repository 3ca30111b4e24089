"""Logistic regression for the probability that a company's EPS rises in its next fiscal year."""

from __future__ import annotations

import math
import operator
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    signum,
    stddev_pop,
    tanh,
    try_divide,
    when,
)

from valuesieve.distributed.ranking import with_rank
from valuesieve.functions.criteria import SCREEN_METRICS
from valuesieve.operators.metrics import newer

FIRST_PREDICTED_YEAR = 2022
_FEATURES_PER_METRIC = 4
_SMALL_RATIO = 0.1
# Fitted parameters are rounded so that predictions do not depend on task completion order.
_DECIMALS = 8


def label_years(
    years: DataFrame, first_predicted_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Return the metrics with an ``eps_rose`` label and ``for_training`` and ``held_out`` flags."""
    held_out = col("fiscal_year") >= first_predicted_year
    label_known_by_cutoff = newer("fiscal_year") <= first_predicted_year
    eps_rose = newer("eps") > col("eps")
    return years.select(
        "symbol",
        "period_end",
        *SCREEN_METRICS,
        eps_rose.alias("eps_rose"),
        (~held_out & eps_rose.isNotNull() & label_known_by_cutoff).alias(
            "for_training"
        ),
        held_out.alias("held_out"),
    )


def _symlog(metric: str) -> Column:
    """Apply a symmetric log transform, since tiny denominators give ratios long tails."""
    return signum(metric) * (log(F.abs(metric) + _SMALL_RATIO) - math.log(_SMALL_RATIO))


def _build_features(centres: list[float], spreads: list[float]) -> list[Column]:
    features = []
    for metric, centre, spread in zip(SCREEN_METRICS, centres, spreads, strict=True):
        scaled = coalesce(tanh((_symlog(metric) - centre) / spread), lit(0.0))
        is_missing = col(metric).isNull().cast("double")
        is_negative = when(col(metric) < 0, 1.0).otherwise(0.0)
        features += [scaled, F.abs(scaled), is_missing, is_negative]
    return features


@dataclass(frozen=True)
class RiseModel:
    """Feature scaling parameters and logistic regression coefficients.

    Each metric has four weights: scaled value, magnitude, null indicator and negative indicator.
    """

    centres: list[float]
    spreads: list[float]
    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, training: DataFrame) -> RiseModel:
        """Fit on rows with the nine metrics and ``eps_rose``, scanning the input once per pass."""
        row_count, positive_count, means, stddevs = training.agg(
            count("*"),
            count_if("eps_rose"),
            array(*(avg(_symlog(metric)) for metric in SCREEN_METRICS)),
            array(*(stddev_pop(_symlog(metric)) for metric in SCREEN_METRICS)),
        ).first()
        centres = [round(mean or 0.0, _DECIMALS) for mean in means]
        spreads = [round(stddev or 0.0, _DECIMALS) or 1.0 for stddev in stddevs]
        if positive_count in (0, row_count):
            zero_weights = [0.0] * (_FEATURES_PER_METRIC * len(SCREEN_METRICS))
            return cls(
                centres,
                spreads,
                zero_weights,
                math.log((positive_count + 1) / (row_count - positive_count + 1)),
            )

        examples = training.select(
            array_to_vector(array(*_build_features(centres, spreads))).alias(
                "features"
            ),
            col("eps_rose").cast("double").alias("label"),
        )
        model = GeneralizedLinearRegression(family="binomial", regParam=0.01).fit(
            examples
        )
        weights = [round(float(weight), _DECIMALS) for weight in model.coefficients]
        return cls(centres, spreads, weights, round(model.intercept, _DECIMALS))

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> RiseModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        return cls(**model_df.first().asDict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a single-row DataFrame that can be saved as a table."""
        values = (lit(value).alias(name) for name, value in asdict(self).items())
        return spark.range(1, numPartitions=1).select(*values)

    def probability(self) -> Column:
        """Return the probability of an EPS rise from the nine metrics, any of which may be null."""
        terms = map(
            operator.mul, _build_features(self.centres, self.spreads), self.weights
        )
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of the labelled predictions.

    The AUC is computed exactly from the ranks of the positive examples, using mean ranks for ties.
    """
    label = col("eps_rose")
    labelled = predictions.filter(label.isNotNull())
    labelled = labelled.select("probability", "eps_rose", F.hash("*").alias("row_hash"))
    rank_stats = (
        with_rank(labelled, "rank", col("probability"), spread_by="row_hash")
        .groupBy("rank")
        .agg(
            count("*").alias("rows"),
            count_if(label).cast("double").alias("rises"),
            F.sum((col("probability") - label.cast("double")) ** 2).alias(
                "squared_error"
            ),
        )
    )
    row_count = F.sum("rows")
    positive_count = F.sum("rises")
    rank_sum = F.sum(col("rises") * (col("rank") + (col("rows") - 1) / 2))
    return rank_stats.agg(
        coalesce(row_count, lit(0)).alias("row_count"),
        try_divide(
            rank_sum - positive_count * (positive_count + 1) / 2,
            positive_count * (row_count - positive_count),
        ).alias("roc_auc"),
        try_divide(F.sum("squared_error"), row_count).alias("brier_score"),
    )
