"""Passage-level deduplication with sharded Aho-Corasick automata.

The corpus is hash-partitioned into shards of a few megabytes, the only shuffle of the full text.

1. Every window of words gets an anchor (minimizer): the minimum hash of its short n-grams. Equal
   windows have equal anchors and adjacent windows usually share one, so the few anchors that
   occur in multiple shards identify the candidate duplicate windows.
2. Window hashes confirm which candidates are duplicates. Each duplicate is linked to its previous
   occurrence, and consecutive links are merged into passages.
3. Each passage is extracted from the earlier text and sent to the shard of the later one. Passages
   repeated within a shard are detected locally.
4. Each shard compiles its passages into automata and streams all its documents through them. Only
   byte-for-byte matches are removed.

A shard emits each distinct window once. Hot windows are first linked within blocks of shards, and
only each block's earliest occurrence is linked across blocks. At most two other windows link to
any window, so neither common phrases nor heavily duplicated documents cause task skew.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from valuesieve.llm.frames import ROW_TAG, to_numpy_columns, with_row_tags
from valuesieve.llm.words import TokenizedTexts, hash_ngrams, find_word_offsets

SHARD_BYTES = 4 << 20
# Per-row overhead in a task, excluding the text.
_ROW_BYTES = 64
# A position stores the word index within the shard in these low bits and the shard id above them.
_WORD_BITS = 32
# An anchor with more windows than this is a hot key; its windows are routed individually.
_CROWDED_WINDOWS = 2000
_SHARDS_PER_BLOCK = 10_000
# An automaton uses about 80 bytes per passage byte; its longest passage sets the recursion depth.
_AUTOMATON_BYTES = 1 << 20
_PASSAGE_WINDOWS = 200
_LONG_WORD_BYTES = 65
_LONG_WORD_RE = re.compile(rb"\S{%d,}" % _LONG_WORD_BYTES)

_ANCHOR_SCHEMA = "anchor BIGINT, shard BIGINT, windows BIGINT"
_CANDIDATE_SCHEMA = "route BIGINT, crowded BOOLEAN, doc_id BIGINT, position BIGINT, hashes ARRAY<BIGINT>"
_LINK_SCHEMA = "source BIGINT, target BIGINT, windows BIGINT"
_PASSAGE_SCHEMA = "shard BIGINT, doc_id BIGINT, position BIGINT, passage BINARY"
_REPORT_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def _find_constant_runs(*arrays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all arrays are constant."""
    is_run_start = np.ones(len(arrays[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in arrays]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _consecutive_run_keys(positions: np.ndarray) -> np.ndarray:
    """Return keys that are constant within each run of consecutive ``positions``."""
    return positions - np.arange(len(positions))


def _digest(word: re.Match) -> bytes:
    return hashlib.sha256(word[0]).hexdigest().encode().ljust(_LONG_WORD_BYTES, b"#")


class _Shard:
    """The sorted documents of one shard, with words indexed consecutively across documents."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.window = window
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.base = self.number << _WORD_BITS
        self.texts = self.rows["text"].fill_null(b"").to_pylist()
        self.words = TokenizedTexts.of(self.texts)
        if np.diff(self.words.starts).max(initial=0) > _LONG_WORD_BYTES:
            self.words = TokenizedTexts.of(
                [_LONG_WORD_RE.sub(_digest, text) for text in self.texts]
            )

    def doc_ids(self, words: np.ndarray) -> np.ndarray:
        """Return the document id for each word index in ``words``."""
        ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[np.searchsorted(self.words.bounds, words, side="right") - 1]

    def window_starts(self) -> np.ndarray:
        return np.flatnonzero(self.words.remaining() >= self.window)

    def anchors(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the anchor of the window that would start at each word."""
        # Longer n-grams have fewer chance matches; shorter ones anchor more consecutive windows.
        ngram_size = math.ceil(0.4 * self.window)
        ngram_hashes = hash_ngrams(word_hashes, ngram_size).view(np.int64)
        n_windows = max(len(word_hashes) - self.window + 1, 0)
        min_hashes = ngram_hashes[:n_windows].copy()
        for offset in range(1, self.window - ngram_size + 1):
            np.minimum(
                min_hashes, ngram_hashes[offset : offset + n_windows], out=min_hashes
            )
        return min_hashes

    def own_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window count of each passage repeated within the shard.

        Passages are split wherever any duplicate starts or ends, so they share no window and every
        duplicate consists of whole passages.
        """
        starts = self.window_starts()
        hashes = hash_ngrams(self.words.hashes(), self.window)[starts]
        order = np.argsort(hashes)
        run_starts, run_lengths = _find_constant_runs(hashes[order])
        sources = np.empty_like(starts)
        sources[order] = np.repeat(
            np.minimum.reduceat(starts[order], run_starts), run_lengths
        )
        duplicates = starts[sources < starts]
        sources = sources[sources < starts]

        run_starts, windows = _find_constant_runs(
            _consecutive_run_keys(duplicates), _consecutive_run_keys(sources)
        )
        split_points = np.sort(
            np.r_[sources[run_starts], sources[run_starts] + windows]
        )
        unique_sources = np.flatnonzero(np.bincount(sources))
        run_starts, windows = _find_constant_runs(
            np.searchsorted(split_points, unique_sources, side="right")
        )
        return unique_sources[run_starts], windows

    def passage(self, first_word: int, windows: int) -> bytes:
        """Return the words covered by consecutive windows, with a space before and after each."""
        starts = self.words.starts
        return (
            b" "
            + self.words.data[
                starts[first_word] : starts[first_word + windows + self.window - 1]
            ]
        )


def _link_windows(candidates: pa.Table) -> pa.Table:
    """Link each run of windows at ``target`` to its previous occurrence at ``source``."""
    counts = pc.list_value_length(candidates["hashes"]).to_numpy()
    hashes = pc.list_flatten(candidates["hashes"]).to_numpy()
    routes, doc_ids, run_starts = to_numpy_columns(
        candidates, "route", "doc_id", "position"
    )
    positions = np.repeat(
        run_starts - (np.cumsum(counts) - counts), counts
    ) + np.arange(len(hashes))
    routes = np.repeat(routes, counts)
    doc_ids = np.repeat(doc_ids, counts)

    order = np.lexsort((positions, doc_ids, routes, hashes))
    earlier, later = order[:-1], order[1:]
    is_duplicate = (hashes[earlier] == hashes[later]) & (
        routes[earlier] == routes[later]
    )
    sources = np.full(len(hashes), -1)
    sources[later[is_duplicate]] = positions[earlier[is_duplicate]]
    sources, targets = sources[sources >= 0], positions[sources >= 0]
    run_starts, windows = _find_constant_runs(
        _consecutive_run_keys(sources), _consecutive_run_keys(targets)
    )
    return pa.table(
        {
            "source": sources[run_starts],
            "target": targets[run_starts],
            "windows": windows,
        }
    )


def _earliest_hot_windows(candidates: pa.Table) -> pa.Table:
    """Return each block's first occurrence of every hot window, routed by its unsalted hash."""
    hot_windows = candidates.filter(candidates["crowded"])
    sorted_windows = hot_windows.sort_by(
        [("doc_id", "ascending"), ("position", "ascending")]
    )
    earliest = sorted_windows.take(
        np.unique(sorted_windows["route"], return_index=True)[1]
    )
    return earliest.set_column(0, "route", pc.list_flatten(earliest["hashes"]))


def _build_automata(passages: list[bytes]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each passage to its first index in ``passages``."""
    starts, counts = _find_constant_runs(
        np.cumsum([len(passage) for passage in passages]) // _AUTOMATON_BYTES
    )
    for start, count in zip(starts, counts, strict=True):
        automaton = ahocorasick.Automaton()
        for index in reversed(range(start, start + count)):
            automaton.add_word(passages[index].decode("latin-1"), index)
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _repeated_word_mask(shard: _Shard, passages: pa.Table) -> np.ndarray:
    """Return a mask of the words in passage matches that come after the source occurrence."""
    passages = passages.sort_by([("doc_id", "ascending"), ("position", "ascending")])
    patterns = passages["passage"].to_pylist()
    words = shard.words
    shard_text = " " + words.data.decode("latin-1")
    match_dtype = np.dtype((np.int64, 2))
    matches = [
        np.fromiter(automaton.iter(shard_text), match_dtype)
        for automaton in _build_automata(patterns)
    ]
    end_offsets, pattern_ids = np.concatenate([np.empty(0, match_dtype), *matches]).T

    lengths = np.array([pattern.count(b" ") - 1 for pattern in patterns], np.int64)[
        pattern_ids
    ]
    starts = np.searchsorted(words.starts, end_offsets) - lengths
    doc_ids = shard.doc_ids(starts)
    source_doc_ids, sources = (
        values[pattern_ids]
        for values in to_numpy_columns(passages, "doc_id", "position")
    )
    is_later = (doc_ids > source_doc_ids) | (doc_ids == source_doc_ids) & (
        shard.base + starts > sources
    )
    is_duplicate = is_later & (words.remaining()[starts] >= lengths)
    start_counts = np.bincount(starts[is_duplicate], minlength=len(words) + 1)
    end_counts = np.bincount((starts + lengths)[is_duplicate], minlength=len(words) + 1)
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the given word spans from ``text``, including the whitespace before each."""
    word_offsets = find_word_offsets(text)
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor : word_offsets[start - 1, 1]] if start else b"")
        cursor = word_offsets[end - 1, 1]
    return b"".join([*segments, text[cursor:]]).strip()


def _list_anchors(shard: _Shard) -> pa.Table:
    """Return the shard's distinct anchors with their window counts."""
    anchors = shard.anchors(shard.words.hashes())[shard.window_starts()]
    anchors, windows = np.unique(anchors, return_counts=True)
    shard_ids = np.full(len(anchors), shard.number)
    return pa.table({"anchor": anchors, "shard": shard_ids, "windows": windows})


def _hash_candidates(shard: _Shard, shared: pa.Table) -> pa.Table:
    """Hash the distinct windows with ``shared`` anchors, grouped into runs by routing key."""
    word_hashes, starts = shard.words.hashes(), shard.window_starts()
    anchors = shard.anchors(word_hashes)
    hashes = hash_ngrams(word_hashes, shard.window).view(np.int64)

    def has_anchor_in(anchor_table: pa.Table) -> np.ndarray:
        return pc.is_in(anchors[starts], anchor_table["anchor"]).to_numpy(
            zero_copy_only=False
        )

    starts = starts[has_anchor_in(shared)]
    starts = np.sort(starts[np.unique(hashes[starts], return_index=True)[1]])
    is_hot = has_anchor_in(shared.filter(shared["crowded"]))
    routes = np.where(is_hot, hashes[starts], anchors[starts])
    run_starts, _ = _find_constant_runs(routes, _consecutive_run_keys(starts))
    return pa.table(
        {
            "route": routes[run_starts],
            "crowded": is_hot[run_starts],
            "doc_id": shard.doc_ids(starts[run_starts]),
            "position": shard.base + starts[run_starts],
            "hashes": pa.ListArray.from_arrays(
                np.r_[run_starts, len(starts)], hashes[starts]
            ),
        }
    )


def _extract_passages(shard: _Shard, links: pa.Table) -> pa.Table:
    """Extract the shard's passages that are repeated later, keyed by the duplicate's shard."""
    sources, targets, windows = to_numpy_columns(
        links.sort_by("target"), "source", "target", "windows"
    )
    run_starts, _ = _find_constant_runs(
        sources - (np.cumsum(windows) - windows), targets - sources
    )
    local_starts, local_windows = shard.own_passages()
    passage_spans = zip(
        np.r_[
            targets[run_starts] >> _WORD_BITS, np.full(len(local_starts), shard.number)
        ].tolist(),
        np.r_[sources[run_starts] - shard.base, local_starts].tolist(),
        np.r_[np.add.reduceat(windows, run_starts), local_windows].tolist(),
        strict=True,
    )
    # Only single-word windows can form a consecutive run across a document boundary.
    max_windows = _PASSAGE_WINDOWS if shard.window > 1 else 1
    chunks = [
        (target, start + offset, min(count - offset, max_windows))
        for target, start, count in passage_spans
        for offset in range(0, count, max_windows)
    ]
    shard_ids, starts, counts = np.array(chunks, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "shard": shard_ids,
            "doc_id": shard.doc_ids(starts),
            "position": shard.base + starts,
            "passage": pa.array(map(shard.passage, starts, counts), pa.binary()),
        }
    )


def _remove_repeats(shard: _Shard, passages: pa.Table) -> pa.Table:
    """Remove duplicates of ``passages`` from the shard's documents and report the removed spans."""
    removal_masks = np.split(
        _repeated_word_mask(shard, passages), shard.words.bounds[1:-1]
    )
    texts = shard.rows["text"].to_pylist()
    spans = [[] for _ in removal_masks]
    n_removed = np.array([np.count_nonzero(mask) for mask in removal_masks], np.int64)
    for row in np.flatnonzero(n_removed):
        runs = np.flatnonzero(
            np.diff(removal_masks[row], prepend=False, append=False)
        ).reshape(-1, 2)
        texts[row], spans[row] = _remove_spans(texts[row], runs), list(
            map(tuple, runs.tolist())
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.table(
        {
            "others": shard.rows["others"],
            "text": pa.array(texts, pa.binary()),
            "n_words": shard.words.counts(),
            "n_removed": n_removed,
            "removed_spans": pa.array(spans, pa.list_(span_type)),
        }
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Filter to anchors that occur in multiple shards, flagging hot keys as ``crowded``."""
    by_anchor = Window.partitionBy("anchor")
    flags = {
        "shared": F.count("*").over(by_anchor) > 1,
        "crowded": F.sum("windows").over(by_anchor) > _CROWDED_WINDOWS,
    }
    return (
        anchors.withColumns(flags).filter("shared").select("anchor", "shard", "crowded")
    )


def _build_links(candidates: DataFrame, n_shards: int) -> DataFrame:
    """Link every duplicate window to an earlier occurrence, keyed by that occurrence's shard."""

    def apply_by_route(func: Callable, rows: DataFrame, schema: str) -> DataFrame:
        return rows.groupBy(pmod("route", lit(n_shards))).applyInArrow(func, schema)

    block = floor(shiftright("position", _WORD_BITS) / _SHARDS_PER_BLOCK)
    salt = when(col("crowded"), block).otherwise(0)
    salted = candidates.withColumn("route", col("route").bitwiseXOR(salt))
    links = apply_by_route(_link_windows, salted, _LINK_SCHEMA)
    if n_shards > _SHARDS_PER_BLOCK:
        earliest = apply_by_route(_earliest_hot_windows, salted, _CANDIDATE_SCHEMA)
        links = links.union(apply_by_route(_link_windows, earliest, _LINK_SCHEMA))
    return links.withColumn("shard", shiftright("source", _WORD_BITS))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def remove_repeated_passages(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 20,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller integer id, or at a smaller offset in
    the same document. Words are split on ASCII whitespace and compared without normalization. Every
    row is returned, with ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word indices,
    end exclusive) added or overwritten.

    A text with nothing to remove is unchanged, even if null. Otherwise the remaining words keep
    their preceding whitespace. Null ids sort last, and ties on id are broken arbitrarily, so a
    duplicate row is treated like any other copy. A 64-bit hash collision can leave a duplicate in
    place but never removes other text. Texts are read in full regardless of length, and empty input
    produces empty output.
    """
    other_cols = [name for name in docs.columns if name != text]
    rows = docs.select(
        col(doc_id).cast("long").alias("doc_id"),
        col(text).cast("binary").alias("text"),
        struct(
            *(_quoted_col(name).alias(f"c{i}") for i, name in enumerate(other_cols))
        ).alias("others"),
    )
    total_bytes = rows.agg(
        F.sum(coalesce(length("text"), lit(0)) + _ROW_BYTES)
    ).first()[0]
    n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)
    shard = pmod(xxhash64("doc_id", "text", ROW_TAG), lit(n_shards))
    # All four steps read the same columns in one plan, which lets Spark reuse this shuffle.
    sharded = with_row_tags(rows).withColumn("shard", shard).drop(ROW_TAG)

    def apply_by_shard(
        func: Callable, inputs: DataFrame, schema: StructType | str
    ) -> DataFrame:
        corpus = sharded.toDF(*sharded.columns).groupBy("shard")
        cogrouped = corpus.cogroup(inputs.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard_rows, input_rows: func(_Shard(shard_rows, window), input_rows),
            schema,
        )

    anchors = sharded.groupBy("shard").applyInArrow(
        lambda shard_rows: _list_anchors(_Shard(shard_rows, window)), _ANCHOR_SCHEMA
    )
    candidates = apply_by_shard(
        _hash_candidates, _find_shared_anchors(anchors), _CANDIDATE_SCHEMA
    )
    passages = apply_by_shard(
        _extract_passages, _build_links(candidates, n_shards), _PASSAGE_SCHEMA
    )
    report_schema = StructType.fromDDL(_REPORT_SCHEMA)
    schema = StructType([rows.schema["others"], rows.schema["text"], *report_schema])
    deduplicated = apply_by_shard(_remove_repeats, passages, schema)

    restored_cols = {name: col("others")[f"c{i}"] for i, name in enumerate(other_cols)}
    restored_cols[text] = col("text").cast("string")
    output_cols = [
        restored_cols[name].alias(name)
        for name in docs.columns
        if name.lower() not in report_schema.names
    ]
    return deduplicated.select(*output_cols, *report_schema.names)
