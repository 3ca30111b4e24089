"""I-Match fingerprints with lexicon randomisation, using only built-in Spark functions.

The lexicon holds the terms that are neither common nor rare. A document's signature is the hash of
its sorted distinct lexicon terms (Chowdhury et al., 2002), so it ignores word order, repetition,
stop words and typos. Changing a single lexicon term changes the signature, so additional signatures
are computed over random subsets of the lexicon (Kolcz et al., 2004). Subset sizes decrease
geometrically. Larger edits leave fewer subsets unchanged, which gives a graded similarity measure
for both short and long documents.

Short, unusual and very common texts contain few lexicon terms, if any. Every fingerprint therefore
ends with a second block of signatures, computed in the same way over all of the text's terms.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    lit,
    log,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from valuesieve.distributed.skew import salted_join
from valuesieve.functions.evaluation import once
from valuesieve.workspace import materialize

MAX_BROADCAST_TERMS = 2_000_000
MAX_BROADCAST_DIGESTS = 2_000_000
# Smaller subsets of all terms often contain only a stop word, so unrelated texts would match.
MIN_SHARE_OF_ALL_TERMS = 1 / 64
_SIGNATURE_DIGITS = 16


@dataclass(frozen=True)
class Lexicon:
    """A table of ``size`` 64-bit ``term`` hashes, with the fraction in each subset (``shares``)."""

    terms: DataFrame
    size: int
    shares: Sequence[float]
    seed: int

    def cuts(self, min_fraction: float = 0.0) -> list[int]:
        """Return hash ring boundaries, where subset ``i`` spans boundary ``i`` to ``i + 1``.

        Terms are hashes, so a hash range is both a random subset and a slice of any sorted array.
        Ranges are contiguous and wrap around, so each term is in about the same number of subsets.
        """
        widths = (
            int(fraction * 2**64)
            for fraction in self.shares
            if fraction >= min_fraction
        )
        start = random.Random(self.seed).getrandbits(64)
        return [
            boundary % 2**64 - 2**63 for boundary in accumulate(widths, initial=start)
        ]


def _distinct_terms(text: Column) -> Column:
    """Return the distinct 64-bit hashes of a text's lowercased alphanumeric tokens."""
    words = regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _distinct_texts(docs: DataFrame, text: str) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. If duplicates are few, only they are shuffled."""
    texts_df = docs.select(col(text).alias("text"), xxhash64(text).alias("digest"))
    duplicates_df = materialize(texts_df.groupBy("digest").count().filter("count > 1"))
    n_groups, n_duplicate_rows = duplicates_df.agg(F.count("*"), F.sum("count")).first()
    n_distinct = docs.count() - (n_duplicate_rows or 0) + n_groups
    digests_df = broadcast(duplicates_df.drop("count"))
    if n_groups > MAX_BROADCAST_DIGESTS:
        return texts_df.select("text").distinct(), n_distinct
    unique_df = texts_df.join(digests_df, "digest", "left_anti").select("text")
    return (
        unique_df.union(
            texts_df.join(digests_df, "digest", "left_semi").select("text").distinct()
        ),
        n_distinct,
    )


def build_lexicon(
    docs: DataFrame,
    *,
    text: str = "text",
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    subsets: int = 24,
    shrink: float = 0.78,
    seed: int = 0,
) -> Lexicon:
    """Build a lexicon of the terms with an IDF between ``min_idf`` and ``max_idf``.

    IDF is ``ln(documents / documents with the term)``. Texts, including nulls, are deduplicated
    first so duplicates cannot push their terms out of the range. Terms that occur in only one
    document are dropped, and empty input produces no terms. Subset ``i`` (zero-based) includes each
    term with probability ``shrink ** (i + 1)``. Regardless of corpus size, the lexicon has at most
    ``exp(max_idf)`` times as many terms as an average document.
    """
    if not (subsets >= 1 and 0 < shrink < 1 and shrink**subsets > 2**-60):
        raise ValueError(
            "shrink must lie between 0 and 1 and leave every subset a share"
        )
    texts_df, n_docs = _distinct_texts(docs, text)
    idf = log(lit(n_docs) / col("count"))
    terms_df = materialize(
        texts_df.select(explode(_distinct_terms(col("text"))).alias("term"))
        .groupBy("term")
        .count()
        .filter((col("count") > 1) & idf.between(min_idf, max_idf))
        .select("term")
    )
    return Lexicon(
        terms_df, terms_df.count(), [shrink ** (i + 1) for i in range(subsets)], seed
    )


def _join_lexicon(
    doc_terms_df: DataFrame, lexicon: Lexicon, key: Sequence[str]
) -> DataFrame:
    """Flag lexicon terms as ``in_band``. In a shuffle join, hot terms are salted by document."""
    lexicon_df = lexicon.terms.withColumn("in_band", lit(True))
    if lexicon.size <= MAX_BROADCAST_TERMS:
        return doc_terms_df.join(broadcast(lexicon_df), "term", "left")
    hashed_df = doc_terms_df.withColumn("owner", xxhash64(*key))
    return salted_join(hashed_df, lexicon_df, ["term"], spread_by="owner", how="left")


def _with_signatures(
    rows: DataFrame, terms_col: str, boundaries: list[int]
) -> DataFrame:
    """Replace the distinct terms in ``terms_col`` with signatures of the full set and each subset.

    The boundaries are sorted into the term array, where their positions delimit the subsets. One
    loop handles all subsets, since an expression per subset would generate a method too large for
    the JVM to compile.
    """
    size = F.size(terms_col)
    ranks = [sorted(boundaries).index(boundary) for boundary in boundaries]
    boundary_positions = transform(
        terms_col, lambda term, pos: when(term.isin(boundaries), pos)
    )

    def hash_subset(start_rank: Column, end_rank: Column) -> Column:
        start = get("places", start_rank)
        count = pmod(get("places", end_rank) - start, size)
        subset = transform(
            sequence(start, start + count - 1), lambda pos: get("twice", pos)
        )
        return when(
            count > pmod(end_rank - start_rank, len(boundaries)), xxhash64(subset)
        ).otherwise(0)

    full_signature = when(size > len(boundaries), xxhash64(terms_col)).otherwise(0)
    subset_signatures = zip_with(lit(ranks[:-1]), lit(ranks[1:]), hash_subset)
    return (
        rows.withColumn(
            terms_col, once(sort_array(concat(terms_col, lit(np.array(boundaries)))))
        )
        .withColumn("twice", once(concat(terms_col, terms_col)))
        .withColumn("places", once(array_compact(boundary_positions)))
        .withColumn(terms_col, concat(array(full_signature), subset_signatures))
    )


def imatch_signatures(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    key: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``carry`` and a ``signatures`` array with the same layout for all documents.

    Lexicon signatures come first: one for the full lexicon and one per subset. Signatures over all
    terms follow. The signature of an empty term set is 0, so all texts without terms, including
    nulls, match. Texts are never truncated, and empty input produces empty output.

    Rows with the same key, including null, are merged into one document with the union of their
    terms. The passthrough columns in ``carry`` are shuffled once per document rather than once per
    term. All other columns are ignored.
    """
    key_aliases = [f"key_{i}" for i in range(len(key))]
    terms = sort_array(_distinct_terms(coalesce(col(text), lit(""))))
    doc_terms_df = (
        docs.select(*key, terms, struct(lit(0), *carry))
        .toDF(*key_aliases, "terms", "carried")
        .withColumn("head", struct("terms", "carried"))
        .select(*key_aliases, "head", posexplode_outer("terms").alias("at", "term"))
        .withColumn("head", when(coalesce("at", lit(0)) == 0, col("head")))
    )
    aggregated_df = (
        _join_lexicon(doc_terms_df, lexicon, key_aliases)
        .filter(col("in_band") | col("head").isNotNull())
        .groupBy(*key_aliases)
        .agg(
            collect_set(when(col("in_band"), col("term"))).alias("band"),
            array_distinct(flatten(collect_set("head.terms"))).alias("terms"),
            F.min("head.carried").alias("carried"),
        )
    )
    signatures_df = _with_signatures(aggregated_df, "band", lexicon.cuts())
    signatures_df = _with_signatures(
        signatures_df, "terms", lexicon.cuts(MIN_SHARE_OF_ALL_TERMS)
    )
    output_columns = [
        col(key_alias).alias(name)
        for key_alias, name in zip(key_aliases, key, strict=True)
    ]
    output_columns += [col("carried")[name].alias(name) for name in carry]
    return signatures_df.select(
        *output_columns, concat("band", "terms").alias("signatures")
    )


def signature_similarity(signatures: Column, others: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those that are empty in both documents.

    Two documents without any terms have similarity 1.
    """
    matches = array_compact(
        zip_with(signatures, others, lambda a, b: when((a != 0) | (b != 0), a == b))
    )
    match_fraction = F.size(array_remove(matches, False)) / F.size(matches)
    return when(signatures == others, 1.0).otherwise(match_fraction)


def signatures_to_hex(signatures: Column) -> Column:
    """Encode the signatures as a single string, with 16 lowercase hex digits per signature."""
    hex_strings = transform(
        signatures, lambda value: lpad(F.hex(value), _SIGNATURE_DIGITS, "0")
    )
    return lower(array_join(hex_strings, ""))
