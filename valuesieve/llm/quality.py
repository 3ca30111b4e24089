"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each document is a sparse vector of hashed words, structural statistics and metadata. Every feature
has a weight and a latent vector, and each feature pair contributes the dot product of its vectors.
These interactions let the model learn, for example, that heavy repetition is normal in a long text
but signals low quality in a short one. The pairwise term equals half of (the square of the sum
minus the sum of the squares), so it takes time linear in the number of features.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from valuesieve.llm.frames import apply_text_udf, text_bytes, with_struct_fields
from valuesieve.llm.training import Adagrad, SampleLimit, collect_sample, sigmoid
from valuesieve.llm.words import TokenizedTexts, hash_ngrams

_WORD_SLOTS = 1 << 18
_METADATA_SLOTS = 1 << 14
_NUM_STATISTICS = 11
_STATISTIC_BINS = 16
_STATISTICS_OFFSET = _WORD_SLOTS + _METADATA_SLOTS
_BINS_OFFSET = _STATISTICS_OFFSET + _NUM_STATISTICS
_TOTAL_SLOTS = _BINS_OFFSET + _NUM_STATISTICS * (_STATISTIC_BINS + 1)
_BYTE_CLASSES = tuple(
    map(str.encode, (string.ascii_uppercase, string.digits, string.punctuation))
)
_BATCH = 16
_EPOCHS, _MIN_STEPS = 3, 400
_WEIGHT_DECAY = 1e-4

Features = tuple[np.ndarray, np.ndarray]


def _compute_text_statistics(
    text: bytes, hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute language-independent text statistics, each scaled to [0, 1]."""
    n_bytes = max(len(text), 1)
    n_words = max(len(hashes), 1)
    lines = text.splitlines() or [b""]
    trigrams = np.sort(hash_ngrams(hashes, 3))
    statistics = [
        *(
            (len(text) - len(text.translate(None, chars))) / n_bytes
            for chars in _BYTE_CLASSES
        ),
        len(word_counts) / n_words,
        word_counts.max(initial=0) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        1 - len(set(lines)) / len(lines),
        n_bytes / n_words / 16,
        math.log2(1 + n_words / len(lines)) / 12,
        math.log2(n_words) / 16,
    ]
    return np.minimum(statistics, 1)


def extract_document_features(
    texts: list[bytes], metadata: Sequence[Sequence] = ()
) -> list[Features]:
    """Return each text's feature slots and values. ``metadata`` holds one list per column."""
    words = TokenizedTexts.of(texts)
    features = []
    for text, hashes, *categories in zip(
        texts, np.split(words.hashes(), words.bounds[1:-1]), *metadata
    ):
        word_slots, counts = np.unique(
            (hashes % _WORD_SLOTS).astype(np.int32), return_counts=True
        )
        statistics = _compute_text_statistics(text, hashes, counts)
        bins = (
            np.arange(_NUM_STATISTICS) * (_STATISTIC_BINS + 1)
            + statistics * _STATISTIC_BINS
        )
        category_hashes = [
            xxh64_intdigest(repr(value).encode(), seed)
            for seed, value in enumerate(categories)
        ]
        one_hot_slots = [
            *(_BINS_OFFSET + bins),
            *(_WORD_SLOTS + h % _METADATA_SLOTS for h in category_hashes),
        ]
        slots = np.concatenate(
            [word_slots, _STATISTICS_OFFSET + np.arange(_NUM_STATISTICS), one_hot_slots]
        )
        sqrt_tf = np.sqrt(counts / max(len(hashes), 1))
        values = np.concatenate(
            [
                sqrt_tf,
                statistics,
                np.full(len(one_hot_slots), len(one_hot_slots) ** -0.5),
            ]
        )
        features.append((slots.astype(np.int32), values.astype(np.float32)))
    return features


class FactorisationMachine:
    """Second-order model with a global bias, plus a weight and ``rank`` latent factors per slot."""

    def __init__(self, slots: int, rank: int, rng: np.random.Generator) -> None:
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(slots, np.float32)
        self.factors = 0.01 * rng.standard_normal((slots, rank), np.float32)

    def logit(self, features: Features) -> float:
        slots, values = features
        factors = self.factors.take(slots, axis=0)
        interactions = ((values @ factors) ** 2 - values**2 @ factors**2).sum() / 2
        return float(self.bias[0] + values @ self.weights.take(slots) + interactions)

    def fit(
        self, examples: list[Features], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the logistic loss with Adagrad on random mini-batches.

        Features present in fewer than two examples are masked out, since they could only overfit.
        """
        doc_freq = np.zeros(len(self.weights), np.int32)
        for slots, _ in examples:
            doc_freq[slots] += 1
        self.factors[doc_freq < 2] = 0
        bias_opt = Adagrad(self.bias, 0.1)
        weight_opt = Adagrad(self.weights, 0.5, damping=0.01)
        factor_opt = Adagrad(self.factors, 0.05, damping=0.01)
        steps = max(math.ceil(_EPOCHS * len(examples) / _BATCH), _MIN_STEPS)
        for batch_indices in rng.integers(len(examples), size=(steps, _BATCH)):
            batch = [examples[i] for i in batch_indices]
            errors = (
                sigmoid([self.logit(example) for example in batch])
                - labels[batch_indices]
            )
            slots, values = map(np.concatenate, zip(*batch, strict=True))
            values *= doc_freq[slots] > 1
            sizes = np.array([len(example_slots) for example_slots, _ in batch])
            scaled = values[:, None] * self.factors[slots]
            totals = np.repeat(
                np.add.reduceat(scaled, np.cumsum(sizes) - sizes), sizes, axis=0
            )
            weight_grads = np.repeat(errors, sizes) * values
            factor_grads = weight_grads[:, None] * (totals - scaled)
            bias_opt.step(errors.sum())
            weight_opt.step_rows(
                slots, weight_grads + _WEIGHT_DECAY * self.weights[slots]
            )
            factor_opt.step_rows(
                slots, factor_grads + _WEIGHT_DECAY * self.factors[slots]
            )


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the names of the metadata columns it expects."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, texts: list[bytes], *metadata: list) -> np.ndarray:
        return sigmoid(
            [
                self.machine.logit(features)
                for features in extract_document_features(texts, metadata)
            ]
        )


def _categorical_columns(metadata: Sequence[str]) -> dict[str, Column]:
    return {f"fact_{i}": col(name).cast("string") for i, name in enumerate(metadata)}


def train_quality_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    bound: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> QualityModel:
    """Train a model on a sample of the rows labelled 0 or 1, capped at ``bound`` per class.

    ``metadata`` names categorical columns, in which null is its own category. Rows with other
    labels are ignored, and duplicate rows count once. With no training examples, all scores are
    close to 0.5.
    """
    category_cols = _categorical_columns(metadata)
    examples = docs.filter(col(label).isin(0, 1)).select(
        text_bytes(text), col(label).cast("int"), *category_cols.values()
    )
    sample = collect_sample(examples.toDF("text", "label", *category_cols), bound)
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(_TOTAL_SLOTS, rank, rng)
    features = [
        extract_document_features([doc_text], [[value] for value in categories])[0]
        for doc_text, *categories in zip(
            sample["text"], *map(sample.get, category_cols), strict=True
        )
    ]
    if features:
        machine.fit(features, np.array(sample["label"]), rng)
    return QualityModel(machine, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``quality_score`` in [0, 1] for each full text, treating null as empty."""
    category_cols = _categorical_columns(model.metadata).values()
    scores = apply_text_udf(
        lambda *cols: [model.score(*cols)], "quality_score DOUBLE", text, *category_cols
    )
    return with_struct_fields(docs, scores)
