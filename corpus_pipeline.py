"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and writes its result to shared storage. A lost
executor therefore recomputes at most part of one stage, and an interrupted run resumes from the
first incomplete stage.

Every stage processes texts without truncation, returns empty output for empty input, and drops any
input columns outside the ``documents`` schema, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from valuesieve.llm.jobs import build_document_mixture, read_corpus_table
from valuesieve.llm.language import identify_languages, train_language_model
from valuesieve.llm.packing import estimate_group_count, pack_chunks, tokenize_and_chunk
from valuesieve.llm.passages import remove_repeated_passages
from valuesieve.llm.simhash import drop_near_duplicates
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.tables import fingerprint_input_files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by language score and fill a null ``lang`` with the predicted language.

    Null texts and texts without letters are dropped, as are all rows if no document has a ``lang``.
    Duplicate rows are kept or dropped together, and the score threshold is inclusive.
    """
    scored_df = identify_languages(docs, train_language_model(docs))
    filtered_df = scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping all rows with the smallest id in each near-duplicate group.

    Null and empty texts form one group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages and drop documents that lose all their words.

    Null, empty and short texts are unchanged. Duplicate rows are treated like any other duplicate.
    """
    cleaned_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def draw_balanced_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens using smoothed mixture weights.

    A null source or language is its own category. Rows with the same id are sampled together, and
    rows with a null id are dropped. Null and empty texts have zero weight.
    """
    sampled_ids_df = build_document_mixture(docs).filter("selected").select("doc_id")
    return docs.join(sampled_ids_df, "doc_id", "left_semi").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position in a packed sequence.

    Null texts are treated as empty, and duplicate rows are each packed. Chunks of equal length are
    placed in id order.
    """
    packed_df = pack_chunks(tokenize_and_chunk(docs), estimate_group_count(docs))
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", draw_balanced_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each under ``out_dir`` or a new shared directory.

    Each output table is named after its stage and a fingerprint of its input files. A rerun with
    the same ``out_dir`` reuses a completed table if those files are unchanged.
    """
    outputs = Outputs(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = outputs.table(f"{name}-{fingerprint_input_files(docs)}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
