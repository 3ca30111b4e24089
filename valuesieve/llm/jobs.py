"""Jobs that run the operators with production parameters on the tables in a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
    when,
)

from valuesieve.llm import alignment, best_fit, mixing, packing, quality, toxicity
from valuesieve.llm.curve_search import nearest_neighbours
from valuesieve.llm.extraction import extract_main_text, train_extractor
from valuesieve.llm.frames import ROW_TAG
from valuesieve.llm.language import identify_languages, train_language_model
from valuesieve.llm.page_layouts import build_training_pages
from valuesieve.llm.passages import remove_repeated_passages
from valuesieve.llm.simhash import cluster_by_simhash
from valuesieve.llm.topics import build_document_profiles
from valuesieve.llm.training import with_sampled_labels
from valuesieve.sources.tables import table_path
from valuesieve.workspace import materialize, stage

MIXTURE_DIMENSIONS = ("topic", "lang", "source")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, out of ``n_folds`` stable, balanced folds."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def build_document_mixture(docs: DataFrame) -> DataFrame:
    """Sample half the tokens using temperature-scaled target shares.

    Returns each document's profile and sampling decision, plus the mixture's ``target_gap``.
    """
    profiles = build_document_profiles(docs)
    targets = mixing.compute_temperature_targets(
        profiles, MIXTURE_DIMENSIONS, token_share=mixing.TOKEN_SHARE
    )
    mixture = mixing.fit_mixture(profiles, targets)
    return mixing.sample_mixture(profiles, mixture).withColumn(
        "target_gap", lit(mixture.gap)
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected for a mixture balanced by source, language and topic."""
    return build_document_mixture(read_corpus_table(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each with an id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0)
    ).neighbours


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    score = col("lang_score").alias("score")
    columns = ("doc_id", held_out.alias("held_out"), "lang_pred", score, "lang_family")
    return predictions.select(*columns)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, with a checksum of each chunk's token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(docs).select(
        "doc_id",
        ROW_TAG,
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return packing.pack_chunks(chunks, packing.estimate_group_count(docs)).drop(ROW_TAG)


def extract_pages(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text, training on ``labelled`` if given, else on the pages alone."""
    pages = read_corpus_table(spark, data_dir, "pages")
    examples = build_training_pages(pages) if labelled is None else labelled
    extracted = extract_main_text(pages, train_extractor(examples))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and report per-document stats."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    digest = sha2(trim(normalised_text), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(docs)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out of training.

    ``predicted`` uses a global threshold; ``flagged`` uses per-language thresholds. The latter are
    calibrated on out-of-fold scores from a two-fold split of the training labels.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = in_fold(1, 3)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )

    def train_and_score(docs_to_score: DataFrame, train_labels: DataFrame) -> DataFrame:
        model = toxicity.train_toxicity_model(
            with_sampled_labels(docs, train_labels, "toxic")
        )
        return materialize(toxicity.score_toxicity(docs_to_score, model).drop("text"))

    fold0_scores, fold2_scores = (
        train_and_score(docs.filter(in_fold(i, 3)), labels.filter(~in_fold(i, 3)))
        for i in (0, 2)
    )
    thresholds = toxicity.calibrate_thresholds(
        fold0_scores.union(fold2_scores).join(labels, "doc_id")
    )
    return thresholds.flag(train_and_score(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out of training.

    Size class is the only metadata feature, to avoid biasing scores by source or language.
    """
    size_class = floor(log2(coalesce(length("text"), lit(0)) + 1)).alias("size_class")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", size_class
    )
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    examples = with_sampled_labels(docs, labels, "quality")
    model = quality.train_quality_model(examples, metadata=["size_class"])
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively linked by a SimHash Hamming distance of at most two."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_best_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 1024-token sequences, splitting only those that are longer."""
    chunks = best_fit.chunk_documents(read_corpus_table(spark, data_dir, "documents"))
    checksummed = chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return best_fit.pack_with_lower_bounds(checksummed).pieces


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's two tokenizations and score its links by corpus frequency."""
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = alignment.align_tokens(read_corpus_table(spark, data_dir, "documents"))
    aligned = stage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.score_links(aligned, alignment.count_pairs(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
