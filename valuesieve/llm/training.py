"""Shared classifier training utilities: size-limited stratified sampling and an optimiser."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, octet_length

from valuesieve.llm.frames import lot
from valuesieve.workspace import materialize, small_table

_OVERSAMPLE_FACTOR = 1.5


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the size of a training sample. Texts are never truncated."""

    rows: int = 3000
    text_bytes: int = 12 << 20


def count_by_label(examples: DataFrame) -> dict:
    """Return the row count for each non-null ``label``."""
    labelled = examples.filter(col("label").isNotNull())
    return dict(sorted(labelled.groupBy("label").count().collect()))


def _presample_by_class(
    examples: DataFrame, class_counts: dict, target_rows: int, key: str
) -> DataFrame:
    """Sample slightly more than ``target_rows`` per class, filtering before the shuffle."""
    fractions = [
        (label, _OVERSAMPLE_FACTOR * target_rows / count)
        for label, count in class_counts.items()
    ]
    if len(fractions) == 1:
        # A constant label would leave no join key.
        ((label, fraction),) = fractions
        return examples.filter(
            (col("label") == label) & (lot(key) < fraction)
        ).distinct()
    schema = f"label {dict(examples.dtypes)['label']}, share DOUBLE"
    fractions_df = broadcast(small_table(examples.sparkSession, fractions, schema))
    is_sampled = (examples["label"] == fractions_df["label"]) & (
        lot(key) < fractions_df["share"]
    )
    return examples.join(fractions_df, is_sampled, "left_semi").distinct()


def with_sampled_labels(
    docs: DataFrame, labels: DataFrame, label: str, limit: SampleLimit = SampleLimit()
) -> DataFrame:
    """Sample at most ``limit.rows`` documents per class, with ``label`` joined on ``doc_id``.

    The labels are sampled first and broadcast, so the join does not shuffle any text.
    """
    doc_labels = labels.select("doc_id", col(label).alias("label"))
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(lot("doc_id"), "doc_id")
    )
    presampled = _presample_by_class(
        doc_labels, count_by_label(doc_labels), limit.rows, "doc_id"
    ).withColumn("turn", row_number)
    sampled = presampled.filter(col("turn") <= limit.rows).select(
        "doc_id", col("label").alias(label)
    )
    return docs.drop(label).join(broadcast(materialize(sampled)), "doc_id")


def stratified_sample(
    examples: DataFrame, class_counts: dict, limit: SampleLimit
) -> DataFrame:
    """Sample distinct rows for each ``label`` in ``class_counts``, independently of partitioning.

    The ``filled`` column, in [0, 1), is the fraction of ``limit`` used by the preceding rows of the
    class, so filtering on it gives a smaller stratified sample.
    """
    label_window = Window.partitionBy("label").orderBy(lot("text"), *examples.columns)
    byte_length = octet_length("text")
    used_fraction = greatest(
        (F.row_number().over(label_window) - 1) / limit.rows,
        (F.sum(byte_length).over(label_window) - byte_length) / limit.text_bytes,
    )
    presampled = _presample_by_class(examples, class_counts, limit.rows, "text")
    return presampled.withColumn("filled", used_fraction).filter(col("filled") < 1)


def collect_sample(examples: DataFrame, limit: SampleLimit) -> dict[str, list]:
    """Collect the columns of ``stratified_sample`` as lists, in deterministic row order."""
    sample = stratified_sample(examples, count_by_label(examples), limit).toArrow()
    return sample.sort_by([("filled", "ascending"), ("label", "ascending")]).to_pydict()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


class Adagrad:
    """Optimiser that updates one weight array in place with per-weight adaptive learning rates."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, damping: float = 1e-6
    ) -> None:
        self._weights, self._rate = weights, learning_rate
        self._squares = np.full_like(weights, damping)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient**2
        self._weights -= self._rate * gradient / np.sqrt(self._squares)

    def step_rows(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse update to ``rows``, summing the gradients of duplicate indices."""
        order = np.argsort(rows, kind="stable")
        rows, group_starts = np.unique(rows[order], return_index=True)
        gradient = np.add.reduceat(gradients[order], group_starts)
        self._squares[rows] += gradient**2
        self._weights[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])
