"""Vectorised tokenization and hashing of text batches, using flat arrays to avoid Python loops."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_intdigest

SPACE = ord(" ")
_WHITE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION_RE = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each window of ``ngram_size`` consecutive ``hashes``."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


def normalise_text(text: bytes) -> bytes:
    """Lowercase ``text`` and replace punctuation with spaces."""
    if not text.isascii():
        text = _UNICODE_PUNCTUATION_RE.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return text.lower().translate(_PUNCTUATION)


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return one row per word with its start (inclusive) and end (exclusive) byte offsets."""
    is_word_byte = np.frombuffer(text.translate(_WHITE_SPACE), np.uint8) != SPACE
    return np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False)).reshape(
        -1, 2
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` begins at ``data[starts[i]]`` and is followed by exactly one space. Text ``t`` holds
    the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        raw = np.frombuffer(b" ".join([*texts, b""]).translate(_WHITE_SPACE), np.uint8)
        is_word_byte = raw != SPACE
        is_word_end = ~is_word_byte & np.roll(is_word_byte, 1)
        data = raw[is_word_byte | is_word_end]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
        return cls(data.tobytes(), np.r_[0, np.flatnonzero(data == SPACE) + 1], bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        starts = self.starts[:-1]
        sizes = np.diff(self.starts) - 1
        if prefix_bytes:
            sizes = np.minimum(sizes, prefix_bytes)
        # Two eight-byte loads cover nearly every word; only longer ones are hashed individually.
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(prefixes + sizes.astype(np.uint64) * _GOLDEN)
        long_idx = np.flatnonzero(sizes > 8)
        hashes[long_idx] = mix64(
            hashes[long_idx] + uint64_view[starts[long_idx] + sizes[long_idx] - 8]
        )
        fallback_idx = long_idx[sizes[long_idx] > 16]
        spans = zip(
            starts[fallback_idx].tolist(), sizes[fallback_idx].tolist(), strict=True
        )
        hashes[fallback_idx] = [
            xxh64_intdigest(self.data[start : start + size]) for start, size in spans
        ]
        return hashes
