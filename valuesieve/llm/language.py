"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-versus-one linear support vector machines (SVMs) over hashed byte n-grams. The
SVM for two similar languages is trained on only those two, so its weights focus on the features
that distinguish them. The SVMs are trained in parallel in Spark tasks.

Languages outside the listed families are clustered by text similarity into families, which are
split into branches. This keeps the count at about two SVMs per language, however many there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from valuesieve.llm.frames import apply_text_udf, text_bytes, with_struct_fields
from valuesieve.llm.training import (
    SampleLimit,
    stratified_sample,
    count_by_label,
    sigmoid,
)
from valuesieve.llm.words import normalise_text
from valuesieve.workspace import materialize, small_table, default_task_count

UNDETERMINED = "und"
# ISO 639-1 codes by language family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 16
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
_BYTES_AT_ONCE = 1 << 16
_BRANCHING_FACTOR = 4
_PROFILE_SLOTS = 1021
_PENALTY = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.02
# A text exactly on an SVM's margin scores 0.98.
_SCORE_SLOPE = 4.0

Features = tuple[np.ndarray, np.ndarray]
LanguageGroup = tuple[str, ...]


def gram_features(text: bytes) -> Features:
    """Return hashed byte 2-, 3- and 4-gram indices and their square-rooted relative frequencies."""
    padded = b" " + normalise_text(text).replace(b"\n", b" ") + b" "
    windows = np.ndarray(len(padded) - 1, "<u4", padded + b"  ", strides=(1,))
    hash_batches = (
        (windows[start : start + _BYTES_AT_ONCE] & _NGRAM_MASKS) * _NGRAM_MULTIPLIERS
        >> 32 - _FEATURE_BITS
        for start in range(0, len(windows), _BYTES_AT_ONCE)
    )
    if len(windows) <= _BYTES_AT_ONCE:
        indices, counts = np.unique(next(hash_batches), return_counts=True)
    else:
        histogram = sum(
            np.bincount(batch.ravel(), minlength=1 << _FEATURE_BITS)
            for batch in hash_batches
        )
        indices = np.flatnonzero(histogram)
        counts = histogram[histogram > 0]
    return indices, np.sqrt(
        counts / (len(_NGRAM_MASKS) * len(windows)), dtype=np.float32
    )


def fit_svm(examples: list[Features], labels: list[int]) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent.

    Follows Hsieh et al. (ICML 2008). There is no intercept, so a text that resembles neither class
    gets a margin near zero.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            )
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


class OneVsOneClassifier:
    """A classifier with one SVM per pair of language groups. Unused features take no memory."""

    def __init__(
        self,
        groups: list[LanguageGroup],
        classifiers: Mapping[tuple[LanguageGroup, LanguageGroup], Features],
    ) -> None:
        self.sides = groups
        self._pairs = np.triu_indices(len(groups), 1)
        pair_weights = [classifiers[pair] for pair in combinations(groups, 2)]
        sentinel = np.array([(1 << _FEATURE_BITS) - 1], np.uint16)
        self._slots = np.unique(
            np.concatenate([sentinel, *(indices for indices, _ in pair_weights)])
        )
        self._weights = np.zeros((len(self._slots), len(pair_weights)), np.float16)
        for pair_id, (indices, weights) in enumerate(pair_weights):
            self._weights[np.searchsorted(self._slots, indices), pair_id] = weights

    def winner(self, features: Features) -> tuple[LanguageGroup, float]:
        """Return the group with the most votes and its minimum margin, which breaks ties."""
        if len(self.sides) == 1:
            return self.sides[0], np.inf
        indices, values = features
        rows = np.searchsorted(self._slots, indices.astype(np.uint16))
        values = values * (self._slots.take(rows) == indices)
        margins = np.full((len(self.sides),) * 2, np.inf)
        margins[self._pairs] = values @ self._weights.take(rows, axis=0)
        margins.T[self._pairs] = -margins[self._pairs]
        min_margins = margins.min(axis=1)
        best = np.lexsort((-min_margins, -(margins > 0).sum(axis=1)))[0]
        return self.sides[best], min_margins[best]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier ``between`` families, plus one ``within`` each multi-language family or branch.

    Families and branches are represented as tuples of language codes.
    """

    between: OneVsOneClassifier
    within: dict[LanguageGroup, OneVsOneClassifier]
    family_names: dict[LanguageGroup, str]

    def predict(self, text: bytes) -> tuple[str, str, float]:
        """Return the predicted family, language and confidence score for a text."""
        if not self.family_names or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, UNDETERMINED, 0.0
        features = gram_features(text)
        group, min_margin = self.between.winner(features)
        family = self.family_names[group]
        while len(group) > 1:
            group, margin = self.within[group].winner(features)
            min_margin = min(min_margin, margin)
        return family, group[0], float(sigmoid(_SCORE_SLOPE * min_margin))


def _build_ngram_profile(rows: pa.Table) -> pa.Table:
    """Aggregate a language's n-gram features into a low-dimensional unit vector."""
    texts = rows.sort_by("filled")["text"].to_pylist()
    profile = sum(
        np.bincount(indices % _PROFILE_SLOTS, values, _PROFILE_SLOTS)
        for indices, values in map(gram_features, texts)
    )
    unit_vector = (profile / np.linalg.norm(profile)).astype(np.float32)
    return pa.table({"label": rows["label"][:1], "profile": [unit_vector.tobytes()]})


def _bisect_languages(
    codes: LanguageGroup, profiles: Mapping[str, np.ndarray]
) -> list[LanguageGroup]:
    """Split the languages in half along the first principal component of their profiles."""
    vectors = np.array([profiles[code] for code in codes])
    projections = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False).U[
        :, 0
    ]
    halves = np.array_split(np.argsort(projections, kind="stable"), 2)
    return [tuple(codes[i] for i in sorted(half)) for half in halves]


def _iter_branches(
    codes: LanguageGroup, profiles: Mapping[str, np.ndarray]
) -> Iterator[tuple[LanguageGroup, list[LanguageGroup]]]:
    """Yield ``(group, children)`` for ``codes`` and, recursively, every branch below it."""
    if len(codes) <= _BRANCHING_FACTOR:
        yield codes, [(code,) for code in codes]
        return
    children = sorted(
        child
        for half in _bisect_languages(codes, profiles)
        for child in _bisect_languages(half, profiles)
    )
    yield codes, children
    for child in children:
        yield from _iter_branches(child, profiles)


def _build_language_tree(
    codes: LanguageGroup, sample: DataFrame
) -> dict[LanguageGroup, list[LanguageGroup]]:
    profiles = {}
    if len(codes) > _BRANCHING_FACTOR:
        profiles_df = sample.groupBy("label").applyInArrow(
            _build_ngram_profile, "label STRING, profile BINARY"
        )
        profiles = {
            code: np.frombuffer(profile, np.float32)
            for code, profile in profiles_df.collect()
        }
    return dict(_iter_branches(codes, profiles))


def _fit_pair_classifier(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("filled", "ascending"), ("label", "ascending")])
    examples = [gram_features(text.as_py()) for text in rows["text"]]
    weights = fit_svm(examples, rows["sign"].to_pylist())
    indices = np.flatnonzero(weights).astype(np.uint16)
    sparse_columns = [indices.tobytes()], [
        weights[indices].astype(np.float16).tobytes()
    ]
    return pa.table(
        [rows["machine"][:1], *sparse_columns], ["machine", "slots", "weights"]
    )


def _fit_pair_classifiers(
    sample: DataFrame, pairs: list[tuple[LanguageGroup, LanguageGroup]]
) -> dict:
    # Languages in a group share one sample limit, so no task holds more than twice that much text.
    assignments = small_table(
        sample.sparkSession,
        [
            (pair_id, language, sign, 1 / len(group))
            for pair_id, pair in enumerate(pairs)
            for group, sign in zip(pair, (1, -1), strict=True)
            for language in group
        ],
        "machine INT, label STRING, sign INT, quota DOUBLE",
    )
    fitted = (
        sample.join(broadcast(assignments), "label")
        .filter(col("filled") < col("quota"))
        .repartitionById(
            min(len(pairs) + 1, default_task_count(sample.sparkSession)), col("machine")
        )
        .groupBy("machine")
        .applyInArrow(_fit_pair_classifier, "machine INT, slots BINARY, weights BINARY")
    )
    return {
        pairs[pair_id]: (
            np.frombuffer(indices, np.uint16),
            np.frombuffer(weights, np.float16),
        )
        for pair_id, indices, weights in fitted.collect()
    }


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    families: Mapping[str, Iterable[str]] = FAMILIES,
    bound: SampleLimit = SampleLimit(rows=1500, text_bytes=6 << 20),
) -> LanguageModel:
    """Train on every language in ``docs``, capping each language's sample at ``bound``.

    Rows with a null language or no letters are ignored, and duplicate rows count once. Up to four
    languages outside ``families`` each form their own family; more are clustered into four, named
    by their first code with a ``+`` suffix. Each such language adds at most 0.5 MB to the model.
    """
    examples = docs.filter(col(text).rlike(r"\p{L}")).select(
        text_bytes(text).alias("text"), col(language).alias("label")
    )
    label_counts = count_by_label(examples)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family = defaultdict(tuple)
    for code in label_counts:
        codes_by_family[family_by_code.get(code)] += (code,)

    sample = materialize(stratified_sample(examples, label_counts, bound))
    unlisted_codes = codes_by_family.pop(None, ())
    tree = _build_language_tree(unlisted_codes, sample)
    family_names = {
        group: group[0] + "+" * (len(group) > 1) for group in tree.pop(unlisted_codes)
    }
    family_names |= {family: name for name, family in codes_by_family.items()}
    tree |= {
        family: [(code,) for code in family] for family in codes_by_family.values()
    }
    roots = sorted(family_names)
    pairs = [
        pair
        for siblings in (roots, *tree.values())
        for pair in combinations(siblings, 2)
    ]
    classifiers = _fit_pair_classifiers(sample, pairs)
    within = {
        group: OneVsOneClassifier(children, classifiers)
        for group, children in tree.items()
        if len(group) > 1
    }
    return LanguageModel(OneVsOneClassifier(roots, classifiers), within, family_names)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and ``lang_score``, classifying each full text separately.

    The score ranges from 0 to 1 and is near 0.5 when the minimum margin is near zero. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Exact
    ties go to the code that sorts first. Existing columns with those three names are replaced.
    Duplicate rows get identical results, and empty input produces empty output.
    """

    def predict_batch(texts: list[bytes]) -> list[tuple]:
        return list(zip(*map(model.predict, texts), strict=True))

    schema = "lang_family STRING, lang_pred STRING, lang_score DOUBLE"
    return with_struct_fields(docs, apply_text_udf(predict_batch, schema, text))
