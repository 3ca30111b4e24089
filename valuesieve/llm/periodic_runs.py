"""Detect periodic word-level repetition, such as the loops found in generated text.

In a text's self-similarity matrix, a run of period ``q`` is a contiguous segment of the diagonal at
lag ``q``. A single-pass sparse dynamic programme visits only matching cells: each earlier
occurrence of a word extends the match at that lag, and a sufficiently long match is emitted as a
run as soon as it ends. Documents are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, when

from valuesieve.llm.frames import apply_text_udf, with_struct_fields
from valuesieve.llm.words import TokenizedTexts, hash_ngrams, mix64, find_word_offsets

RUNS_TYPE = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"
_NEAR_LAGS = 16


class Run(NamedTuple):
    """A span of ``length`` words starting at word ``start``, with minimal period ``period``."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be 3 or more")

    def matches_needed(self, lag: int) -> int:
        """Return how many consecutive words must equal the word ``lag`` positions earlier."""
        return max(self.min_words, self.min_repeats * lag) - lag

    def fewest_matches(self) -> int:
        """Return the minimum of ``matches_needed`` over all lags."""
        return min(map(self.matches_needed, range(1, max(self.min_words, 1) + 1)))


class _EncodedWords:
    """Dictionary-encoded words, also packed as bytes to compare two periods in a single call."""

    def __init__(self, words: Sequence[Hashable]) -> None:
        word_to_id: dict[Hashable, int] = {}
        self.ids = [word_to_id.setdefault(word, len(word_to_id)) for word in words]
        self.distinct = len(word_to_id)
        self._view = memoryview(array("I", self.ids))
        self._packed = self._view.tobytes()

    def match_of_a_period(self, pos: int, lag: int) -> int:
        """Return the match length at ``lag`` ending at word ``pos``, or 0 if under one period."""
        start = pos + 1 - 2 * lag
        period = self._view[start + lag : pos + 1]
        if start < 0 or not self._packed.startswith(period, start * period.itemsize):
            return 0
        while start and self.ids[start - 1] == self.ids[start - 1 + lag]:
            start -= 1
        return pos + 1 - lag - start


def scan_runs(
    words: Sequence[Hashable], criteria: RunCriteria = RunCriteria()
) -> Iterator[Run]:
    """Yield each run as soon as the word following it has been read.

    Visiting all pairs of equal words would take quadratic time on a small vocabulary. Runs at large
    lags are necessarily long, so the lookback for new diagonals is limited to twice the largest
    power of two that divides the word's index. Every run is still detected within its third period,
    with its full length up to that point.
    """
    encoded = _EncodedWords(words)
    ids = encoded.ids
    max_lag = len(words) // criteria.min_repeats
    occurrences: list[list[int]] = [[] for _ in range(encoded.distinct + 1)]
    matches: dict[int, int] = {}
    # A unique sentinel word terminates the diagonals that reach the end of the text.
    for pos, word_id in enumerate([*ids, encoded.distinct]):
        extended = {
            lag: length + 1
            for lag, length in matches.items()
            if ids[pos - lag] == word_id
        }
        if len(extended) < len(matches):
            yield from _emit_completed_runs(pos, matches, extended, criteria)
        lookback = min(max(_NEAR_LAGS, 2 * (pos & -pos)), max_lag)
        for prev_pos in reversed(occurrences[word_id]):
            if (lag := pos - prev_pos) > lookback:
                break
            if lag <= _NEAR_LAGS:
                extended.setdefault(lag, 1)
            elif not _is_implied(lag, extended) and (
                length := encoded.match_of_a_period(pos, lag)
            ):
                extended[lag] = length
        occurrences[word_id].append(pos)
        matches = extended


def _is_implied(lag: int, matches: dict[int, int]) -> bool:
    """Return whether ``lag`` is a multiple of an active match's period and within its span."""
    return any(
        lag % period == 0 and lag < length + period
        for period, length in matches.items()
    )


def _emit_completed_runs(
    pos: int, matches: dict[int, int], extended: dict[int, int], criteria: RunCriteria
) -> Iterator[Run]:
    """Yield runs ending just before ``pos``, deduplicated to the smallest lag for each span."""
    seen_starts = set()
    for lag in sorted(matches.keys() - extended.keys()):
        start = pos - matches[lag] - lag
        if matches[lag] >= criteria.matches_needed(lag) and start not in seen_starts:
            seen_starts.add(start)
            yield Run(start, pos - start, lag)


def _find_candidate_spans(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Return the ``[start, end)`` word spans covered by n-grams that repeat within their text.

    Every run lies within one of these spans. A hash collision can only widen a span.
    """
    ngram_starts = np.flatnonzero(words.remaining() >= ngram_size)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)[ngram_starts]
    ngram_hashes += mix64(words.owners()[ngram_starts].astype(np.uint64))
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(ngram_starts), bool)
    is_repeated[order[duplicates]] = is_repeated[order[duplicates + 1]] = True
    repeated = ngram_starts[is_repeated]
    # Adjacent n-grams that do not overlap share no run, and may even belong to different texts.
    breaks = np.flatnonzero(np.diff(repeated) >= ngram_size)
    span_starts = np.r_[repeated[:1], repeated[breaks + 1]]
    return np.c_[span_starts, np.r_[repeated[breaks], repeated[-1:]] + ngram_size]


def _find_runs_per_text(
    words: TokenizedTexts, criteria: RunCriteria
) -> list[list[Run]]:
    runs: list[list[Run]] = [[] for _ in words.counts()]
    spans = _find_candidate_spans(words, criteria.fewest_matches())
    text_indices = np.searchsorted(words.bounds, spans[:, 0], "right") - 1
    for (start, end), text_idx in zip(
        spans.tolist(), text_indices.tolist(), strict=True
    ):
        offset = start - int(words.bounds[text_idx])
        span = words.data[words.starts[start] : words.starts[end]].split()
        runs[text_idx] += (
            run._replace(start=run.start + offset) for run in scan_runs(span, criteria)
        )
    return list(map(sorted, runs))


def _collapse(text: bytes, runs: list[Run]) -> tuple[int, bytes | None]:
    """Drop the repeated words of each run, along with the whitespace preceding each word.

    Return the number of words dropped and the collapsed text, which is None if there are no runs.
    """
    if not runs:
        return 0, None
    word_ends = find_word_offsets(text)[:, 1]
    keep_mask = np.ones(len(word_ends) + 1, bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    byte_mask = np.repeat(keep_mask, np.diff(word_ends, prepend=0, append=len(text)))
    return int((~keep_mask).sum()), np.frombuffer(text, np.uint8)[byte_mask].tobytes()


def collapse_runs(
    docs: DataFrame, criteria: RunCriteria = RunCriteria(), *, text: str = "text"
) -> DataFrame:
    """Collapse runs in ``text`` to their first period; add ``runs``, ``n_words``, ``n_dropped``.

    Words are split on ASCII whitespace, indexed from 0 and compared byte for byte. A run extends as
    far as its minimal period holds. Runs may overlap or be nested, and are sorted by start and then
    period. A word is dropped if it falls after the first period of any run that contains it.

    Texts without runs are unchanged, including null and empty texts, which have no words. There is
    no limit on text or period length. Rows are processed independently, so duplicate rows and null
    ids get no special handling, and empty input produces empty output. Other columns pass through,
    except that existing columns named like the three new ones are overwritten.
    """
    collapsed_col = f"shortened_{uuid.uuid4().hex}"

    def collapse_batch(texts: list[bytes]) -> tuple:
        words = TokenizedTexts.of(texts)
        runs = _find_runs_per_text(words, criteria)
        return runs, words.counts(), *zip(*map(_collapse, texts, runs), strict=True)

    schema = (
        f"runs {RUNS_TYPE}, n_words BIGINT, n_dropped BIGINT, {collapsed_col} BINARY"
    )
    annotated = with_struct_fields(docs, apply_text_udf(collapse_batch, schema, text))
    return annotated.withColumn(
        text, coalesce(col(collapsed_col).cast("string"), text)
    ).drop(collapsed_col)


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats, or null if there are no runs.

    Repeat counts are compared exactly, and ties resolve to the first run.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)
