"""Toxicity scores from a convolutional text classifier (Kim, 2014) written in NumPy.

Filters of several widths are convolved over hashed word embeddings and max-pooled, so one abusive
phrase counts the same in a long text as in a short one. Alongside the trained embeddings, a static
channel holds each word's log-count ratio (Wang and Manning, 2012), which lets the filters identify
the most informative words from a few hundred examples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, floor, lit

from valuesieve.llm.frames import (
    apply_text_udf,
    to_numpy_columns,
    text_bytes,
    with_struct_fields,
    with_lookup_column,
)
from valuesieve.llm.training import Adagrad, SampleLimit, collect_sample, sigmoid
from valuesieve.llm.words import TokenizedTexts, normalise_text
from valuesieve.workspace import materialize

FILTER_WIDTHS = (1, 2, 3)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_FILTERS_PER_WIDTH = 8
_NUM_EMBEDDINGS = 1 << 19
_CHANNELS = 8
_STEM_BYTES = 6
_NUM_HASHES = 3
_WORDS_AT_ONCE = 16_384
_BATCH = 16
_EPOCHS, _MIN_STEPS = 3, 300
_PRIOR_TEXTS = 8
_DROPOUT = 0.3
_THRESHOLD_STEPS = 1000


def _embedding_indices(texts: list[bytes]) -> list[np.ndarray]:
    """Return the embedding indices of each text's words, followed by padding (index 0).

    Two indices hash the full word, so words stay distinguishable if one of them collides. The third
    hashes the stem, which inflected forms share.
    """
    words = TokenizedTexts.of([normalise_text(text) for text in texts])
    word_hashes = words.hashes()
    hashes = np.stack(
        [word_hashes, word_hashes >> 32, words.hashes(_STEM_BYTES) >> 8], axis=1
    )
    indices = (hashes % (_NUM_EMBEDDINGS - 1) + 1).astype(np.int32)
    padding = np.zeros((_MAX_FILTER_WIDTH, _NUM_HASHES), np.int32)
    return [
        np.concatenate([seq, padding]) for seq in np.split(indices, words.bounds[1:-1])
    ]


class ToxicityModel:
    """Text CNN with embedding, convolution, max pooling, ReLU and sigmoid output layers."""

    def __init__(self, rng: np.random.Generator) -> None:
        widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        # All filters share one matrix, in which the narrower ones are masked.
        self.mask = np.repeat(
            np.arange(_MAX_FILTER_WIDTH) < widths[:, None], _CHANNELS, axis=1
        )
        self.filters = (rng.normal(0, 0.1, self.mask.shape) * self.mask).astype(
            np.float32
        )
        self.filters[:, 0] = 1
        self.filter_bias = -rng.uniform(0.5, 2.5, len(widths)).astype(np.float32)
        self.embeddings = np.zeros((_NUM_EMBEDDINGS, _CHANNELS), np.float32)
        self.output = np.full(len(widths), 0.1, np.float32)
        self.output_bias = np.array([-2.0], np.float32)

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum response over a text and its word position."""
        pooled = np.full(len(self.filters), -np.inf)
        positions = np.zeros(len(self.filters), int)
        for start in range(0, len(rows) - _MAX_FILTER_WIDTH + 1, _WORDS_AT_ONCE):
            vectors = self.embed(
                rows[start : start + _WORDS_AT_ONCE + _MAX_FILTER_WIDTH - 1]
            )
            count = len(vectors) - _MAX_FILTER_WIDTH + 1
            responses = (
                self.filters
                @ np.hstack(
                    [vectors[i : i + count] for i in range(_MAX_FILTER_WIDTH)]
                ).T
            )
            chunk_argmax = responses.argmax(axis=1)
            chunk_max = responses[np.arange(len(chunk_argmax)), chunk_argmax]
            positions = np.where(chunk_max > pooled, start + chunk_argmax, positions)
            pooled = np.maximum(chunk_max, pooled)
        return pooled, positions

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(rows[..., i], axis=0) for i in range(_NUM_HASHES)
        )

    def score(self, texts: list[bytes]) -> np.ndarray:
        pooled = np.array([self.pool(rows)[0] for rows in _embedding_indices(texts)])
        activations = np.maximum(pooled + self.filter_bias, 0)
        return sigmoid((activations * self.output).sum(axis=1) + self.output_bias)


class _ClassFrequencyRatios:
    """Ratio of toxic to clean document frequency for each row of the embedding table."""

    def __init__(self, distinct_rows: list[np.ndarray], labels: np.ndarray) -> None:
        self._counts = np.zeros((2, _NUM_EMBEDDINGS), np.float32)
        for rows, label in zip(distinct_rows, labels, strict=True):
            self._counts[label, rows] += 1
        self._shares = (np.bincount(labels, minlength=2)[:, None] + 1) / (
            len(labels) + 2
        )

    def of(self, rows: np.ndarray, without_one: int | None = None) -> np.ndarray:
        """Return the smoothed log-count ratios of ``rows``.

        Pass a training text's label as ``without_one`` to use leave-one-out counts, so that the
        text is treated like unseen data.
        """
        counts = self._counts[:, rows]
        if without_one is not None:
            counts[without_one] -= 1
        clean, toxic = np.log(counts / self._shares + _PRIOR_TEXTS)
        return (toxic - clean) / _NUM_HASHES


def fit_network(texts: list[bytes], labels: list[int], seed: int = 0) -> ToxicityModel:
    """Train the network by backpropagation on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    model = ToxicityModel(rng)
    labels = np.array(labels, np.int64)
    if not texts:
        return model
    examples = [_embedding_indices([text])[0] for text in texts]
    distinct_rows = [np.unique(rows)[1:] for rows in examples]
    log_ratios = _ClassFrequencyRatios(distinct_rows, labels)
    sample_weights = 1 / np.bincount(labels)[labels]
    steps = max(math.ceil(_EPOCHS * len(texts) / _BATCH), _MIN_STEPS)

    embedding_optimiser = Adagrad(model.embeddings, 0.01, damping=1e-3)
    dense_params = (model.filters, model.filter_bias, model.output, model.output_bias)
    optimisers = [
        Adagrad(weights, lr) for weights, lr in zip(dense_params, (0.02, 0.1, 0.1, 0.5))
    ]
    for batch in rng.choice(
        len(texts), (steps, _BATCH), p=sample_weights / sample_weights.sum()
    ):
        rows, windows = [], []
        for i in batch:
            model.embeddings[distinct_rows[i], 0] = log_ratios.of(
                distinct_rows[i], without_one=labels[i]
            )
            # Max pooling passes the gradient to one window per filter, so only those are kept.
            rows.append(
                examples[i][
                    model.pool(examples[i])[1][:, None] + np.arange(_MAX_FILTER_WIDTH)
                ]
            )
            windows.append(model.embed(rows[-1]).reshape(model.filters.shape))
        pooled = (np.array(windows) * model.filters).sum(axis=2) + model.filter_bias
        activation_mask = (
            (pooled > 0) * (rng.random(pooled.shape) > _DROPOUT) / (1 - _DROPOUT)
        )
        errors = (
            sigmoid((activation_mask * pooled) @ model.output + model.output_bias)
            - labels[batch]
        )

        pooled_grad = errors[:, None] * model.output * activation_mask
        embedding_grad = (pooled_grad[..., None] * model.filters).reshape(-1, _CHANNELS)
        embedding_optimiser.step_rows(
            np.ravel(rows), np.repeat(embedding_grad, _NUM_HASHES, axis=0)
        )
        model.embeddings[0] = 0
        filter_grad = (pooled_grad[..., None] * windows).sum(axis=0) * model.mask
        gradients = (
            filter_grad,
            pooled_grad.sum(axis=0),
            errors @ (activation_mask * pooled),
            errors.sum(),
        )
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(gradient)
    model.embeddings[1:, 0] = log_ratios.of(np.arange(1, _NUM_EMBEDDINGS))
    return model


def train_toxicity_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    bound: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of the rows labelled 0 or 1, limited to ``bound`` per class.

    Other labels, including null, are ignored, and rows are deduplicated. With no training examples,
    every text gets the same low score.
    """
    examples = docs.filter(col(label).isin(0, 1)).select(
        text_bytes(text).alias("text"), col(label).cast("int").alias("label")
    )
    sample = collect_sample(examples, bound)
    return fit_network(sample["text"], sample["label"], seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 computed independently for each full text.

    Null text is treated as empty. Duplicate rows get equal scores, and empty input gives an empty
    DataFrame.
    """
    scores = apply_text_udf(lambda texts: [model.score(texts)], "toxicity DOUBLE", text)
    return with_struct_fields(docs, scores)


@dataclass(frozen=True)
class Thresholds:
    """Per-language toxicity thresholds, with a default for all other languages."""

    by_language: DataFrame
    default: float

    def flag(self, scored: DataFrame, *, language: str = "lang") -> DataFrame:
        """Add or replace ``threshold`` and ``flagged`` (true when ``toxicity >= threshold``)."""
        threshold = coalesce("threshold", lit(self.default))
        columns = {"threshold": threshold, "flagged": col("toxicity") >= threshold}
        return with_lookup_column(scored, language, self.by_language).withColumns(
            columns
        )


def _find_best_threshold(counts: pa.Table) -> float:
    steps, *class_counts = to_numpy_columns(counts, "step", "clean", "toxic")
    histogram = np.array(
        [np.bincount(steps, weights, _THRESHOLD_STEPS + 1) for weights in class_counts]
    )
    false_positives, true_positives = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
    f1 = (
        2
        * true_positives
        / np.maximum(true_positives + false_positives + true_positives[0], 1)
    )
    best_steps = np.flatnonzero(f1 == f1.max())
    return int(best_steps[len(best_steps) // 2]) / _THRESHOLD_STEPS


def calibrate_thresholds(
    scored: DataFrame,
    *,
    language: str = "lang",
    label: str = "toxic",
    min_examples: int = 10,
) -> Thresholds:
    """Find each language's F1-maximising threshold, in steps of 0.001, using all labelled rows.

    Ties resolve to the middle threshold. Null languages and those with fewer than ``min_examples``
    of either label fall back to the global threshold, which is 0.5 if no row is toxic. Any number
    of languages is supported. The rows should be held out from training, since the model is
    overconfident on its training data.
    """
    labelled = scored.filter(col(label).isin(0, 1) & col("toxicity").isNotNull())
    step = floor(col("toxicity") * _THRESHOLD_STEPS)
    class_counts = (count_if(col(label) == value) for value in (0, 1))
    counts = (
        labelled.groupBy(language, step)
        .agg(*class_counts)
        .toDF("lang", "step", "clean", "toxic")
    )
    counts = materialize(counts)

    def calibrate_language(group: pa.Table) -> pa.Table:
        has_enough_examples = (
            min(map(sum, to_numpy_columns(group, "clean", "toxic"))) >= min_examples
        )
        result = pa.table(
            {"lang": group["lang"][:1], "threshold": [_find_best_threshold(group)]}
        )
        return result if has_enough_examples else result[:0]

    schema = f"lang {counts.dtypes[0][1]}, threshold DOUBLE"
    by_language = (
        counts.dropna(subset="lang")
        .groupBy("lang")
        .applyInArrow(calibrate_language, schema)
    )
    global_counts = (
        counts.groupBy("step").sum("clean", "toxic").toDF("step", "clean", "toxic")
    )
    return Thresholds(by_language, _find_best_threshold(global_counts.toArrow()))
