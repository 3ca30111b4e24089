"""Extract symbols from file names. Dots within a symbol, as in ``AA.B.json``, are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import left, length, regexp_replace, when


def file_stem(file_name: Column) -> Column:
    """Strip the last extension. Names without one, such as ``X`` and ``.keep``, are unchanged."""
    return regexp_replace(file_name, r"(?s)\A(\.*+[^.].*)\.[^.]*+\z", "$1")


def symbol_from_file_name(file_name: Column, suffix: str) -> Column:
    """Extract the symbol from a ``<symbol><suffix>`` file name; null for any other name."""
    symbol_length = length(file_name) - len(suffix)
    matches_pattern = file_name.endswith(suffix) & (symbol_length > 0)
    return when(matches_pattern, left(file_name, symbol_length))
