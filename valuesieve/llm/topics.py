"""Assign approximate topics to an unlabelled corpus so a data mixture can be balanced by topic.

Each text is reduced to a compact sketch by signed feature hashing of its longer words. Sketches are
mean-centred per language, since the clusters would otherwise just reflect language, and then
clustered with spherical k-means over all documents. Sketches are integer vectors, so sums do not
depend on aggregation order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, posexplode, sort_array, struct

from valuesieve.llm.frames import (
    apply_text_udf,
    to_numpy_columns,
    with_struct_fields,
    with_lookup_column,
)
from valuesieve.llm.words import TokenizedTexts
from valuesieve.workspace import materialize

_DIMENSIONS = 128
_MIN_WORD_BYTES = 5
_STEM_BYTES = 6


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _compute_sketches(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    words = TokenizedTexts.of([text.lower() for text in texts])
    is_long_word = np.diff(words.starts) > _MIN_WORD_BYTES
    slots = (words.hashes(_STEM_BYTES)[is_long_word] % (2 * _DIMENSIONS)).astype(
        np.int64
    )
    slots += words.owners()[is_long_word] * 2 * _DIMENSIONS
    counts = np.bincount(slots, minlength=len(texts) * 2 * _DIMENSIONS)
    sketches = np.sqrt(counts.reshape(-1, _DIMENSIONS, 2)) @ [1, -1]
    return words.counts(), [
        row.tobytes() for row in np.rint(127 * _l2_normalise(sketches)).astype(np.int8)
    ]


def _to_sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.int8)
    return sketches.reshape(-1, _DIMENSIONS).astype(np.int64)


def _sum_by_group(
    vectors: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros((n_groups, _DIMENSIONS), np.int64)
    np.add.at(sums, group_ids, vectors)
    return sums


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dict_array = batch["lang"].dictionary_encode(null_encoding="encode")
        lang_ids = dict_array.indices.to_numpy()
        sums = list(
            _sum_by_group(
                _to_sketch_matrix(batch), lang_ids, len(dict_array.dictionary)
            )
        )
        yield pa.record_batch(
            {"lang": dict_array.dictionary, "rows": np.bincount(lang_ids), "sums": sums}
        )


def _compute_language_means(sketches: DataFrame) -> DataFrame:
    """Compute the rounded ``mean`` sketch for each ``lang``."""
    schema = (
        f"{sketches.select('lang').schema.toDDL()}, rows BIGINT, sums ARRAY<BIGINT>"
    )
    means_by_slot = sort_array(collect_list(struct("slot", "mean")))
    return (
        sketches.mapInArrow(_sum_by_language, schema)
        .select("lang", "rows", posexplode("sums").alias("slot", "total"))
        .groupBy("lang", "slot")
        .agg(F.round(F.sum("total") / F.sum("rows")).cast("tinyint").alias("mean"))
        .groupBy("lang")
        .agg(means_by_slot["mean"].alias("mean"))
    )


class _Clustering:
    """Spherical k-means model with one unit-length centroid per topic."""

    def __init__(self, topics: int, seed: int) -> None:
        self.centres = _l2_normalise(
            np.random.default_rng(seed).normal(size=(topics, _DIMENSIONS))
        )

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sketch centred on its language mean, and its nearest topic."""
        centred = _to_sketch_matrix(batch) - batch["mean"].flatten().to_numpy().reshape(
            -1, _DIMENSIONS
        )
        return centred, (centred @ self.centres.T).argmax(axis=1)

    def partial_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the centred sketches by topic within one partition."""
        sums = np.zeros(self.centres.size, np.int64)
        for batch in batches:
            sums += _sum_by_group(*self.assign(batch), len(self.centres)).ravel()
        yield pa.record_batch({"slot": np.arange(len(sums)), "total": sums})

    def update(self, slots: np.ndarray, totals: np.ndarray) -> None:
        """Set the centroids to the normalised totals of ``partial_sums``."""
        sums = np.zeros(self.centres.shape)
        sums.flat[slots] = totals
        self.centres = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalise(sums), self.centres
        )

    def label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = pa.array(self.assign(batch)[1], pa.int32())
            yield batch.drop_columns(["sketch", "mean"]).append_column("topic", topics)


def build_document_profiles(
    docs: DataFrame, *, topics: int = 8, iterations: int = 4, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``topic``.

    ``n_tokens`` counts whitespace-delimited tokens and is 0 for null or empty text. Texts are never
    truncated. Each language, including null, has its own mean, with no limit on the number of
    languages. Ties resolve to the first topic. Duplicate rows are each counted, empty input
    produces empty output, and other columns are ignored.
    """
    sketch_col = apply_text_udf(
        _compute_sketches, "n_tokens BIGINT, sketch BINARY", "text"
    )
    sketches = with_struct_fields(
        docs.select("doc_id", "source", "lang", "text"), sketch_col
    )
    sketches = materialize(sketches.drop("text").hint("rebalance"))
    sketches = with_lookup_column(sketches, "lang", _compute_language_means(sketches))
    clustering = _Clustering(topics, seed)
    for _ in range(iterations):
        partial_sums = sketches.mapInArrow(
            clustering.partial_sums, "slot BIGINT, total BIGINT"
        )
        totals = partial_sums.groupBy("slot").agg(F.sum("total").alias("total"))
        clustering.update(*to_numpy_columns(totals.toArrow(), "slot", "total"))
    schema = sketches.drop("sketch", "mean").withColumn("topic", lit(0)).schema
    return materialize(sketches.mapInArrow(clustering.label, schema))
