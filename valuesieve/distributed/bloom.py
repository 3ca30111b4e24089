"""A bounded-size Bloom filter for key sets that are too large to broadcast.

Spark injects a runtime Bloom filter into a join only when the small side has a selective predicate,
and never below an aggregate. This filter is a table, built and probed with built-in functions. All
bits for a key are in one 64-bit word (Putze et al., 2007), so a probe is a single broadcast lookup.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from valuesieve.workspace import materialize

MAX_WORDS = 1 << 21
# The false positive rate is about 1 in 70 at this load factor, and 1 in 5 at three times the load.
KEYS_PER_WORD = 6
MAX_USEFUL_KEYS = 4 * KEYS_PER_WORD * MAX_WORDS
_BITS_PER_KEY = 5


class BloomFilter:
    """Bloom filter over ``column`` in ``keys_df``, sized for ``num_keys`` keys."""

    def __init__(self, keys_df: DataFrame, column: str, num_keys: int) -> None:
        num_words = min(max(math.ceil(num_keys / KEYS_PER_WORD), 1), MAX_WORDS)
        key_hash = xxhash64(column)
        self._word = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        )
        one = lit(1).cast("long")
        bits = (
            call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        )
        self._bits = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        words_df = keys_df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._table = materialize(words_df)

    def _is_set(self) -> Column:
        has_bits = col("_bits").bitwiseAND(self._bits) == self._bits
        return (col("_word") == self._word) & has_bits

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, plus possible false positives, without shuffling ``df``."""
        return df.join(broadcast(self._table), self._is_set(), "left_semi")
