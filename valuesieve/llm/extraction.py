"""Extract the main text of web pages by labelling blocks with a conditional random field (CRF).

Whether a block belongs to the article depends on its neighbours as much as on its own features: a
two-word paragraph inside an article is kept, while a long comment below it is dropped. The CRF
therefore labels all blocks of a page jointly.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from valuesieve.llm.block_features import compute_ancestries, extract_observations
from valuesieve.llm.crf import ChainModel, fit_chain_model
from valuesieve.llm.frames import apply_text_udf, text_bytes, with_struct_fields
from valuesieve.llm.html_blocks import Page, parse_page
from valuesieve.llm.training import (
    SampleLimit,
    stratified_sample,
    count_by_label,
    collect_sample,
)

BLOCK_SEPARATOR = "\n\n"
TRAINING_SAMPLE_BOUND = SampleLimit(rows=2000, text_bytes=32 << 20)


def _parse_html_bytes(html: bytes) -> Page:
    return parse_page(html.decode(errors="replace"))


def _extract_tagged_article(page: Page) -> str | None:
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) != 1:
        return None
    ancestries, texts = compute_ancestries(page), []
    for block in page.blocks:
        ancestry = ancestries[block.element]
        is_nested_boilerplate = (
            ancestry.furniture is not None
            and ancestry.furniture.depth > articles[0].depth
        )
        is_headline = block.element.tag == "h1"
        if "in article" in ancestry.tags and (is_headline or not is_nested_boilerplate):
            if not is_headline and (
                ancestry.container is not articles[0] or block.element.names
            ):
                return None
            texts.append(block.text)
    return BLOCK_SEPARATOR.join(texts)


def label_by_markup(
    pages: DataFrame, *, html: str = "html", bound: SampleLimit = TRAINING_SAMPLE_BOUND
) -> DataFrame:
    """Return ``html`` and ``main_text`` for sampled pages that have exactly one ``<article>``.

    The markup provides weak labels for training when no hand-labelled data exists. Pages whose
    article has nested containers or named elements are skipped, as these may be comments or ads.
    """
    examples_df = pages.select(text_bytes(html).alias("text"), lit(1).alias("label"))
    sample_df = stratified_sample(examples_df, count_by_label(examples_df), bound)
    sample_df = sample_df.select(col("text").cast("string").alias("html"))

    def label_batch(texts: list[bytes]) -> list[list]:
        return [[_extract_tagged_article(_parse_html_bytes(text)) for text in texts]]

    return with_struct_fields(
        sample_df, apply_text_udf(label_batch, "main_text STRING", "html")
    ).dropna()


def block_labels(page: Page, main_text: str) -> list[bool]:
    """Return whether each block belongs to ``main_text``, which separates blocks by blank lines.

    If a text occurs more often in the page than in the article, such as a headline repeated in the
    menu, blocks outside boilerplate and links take priority.
    """
    remaining_counts = Counter(
        " ".join(text.split()) for text in main_text.split(BLOCK_SEPARATOR)
    )
    ancestries = compute_ancestries(page)
    labels = [False] * len(page.blocks)
    sort_keys = [
        (ancestries[block.element].furniture is not None, block.link_chars)
        for block in page.blocks
    ]
    for index in sorted(range(len(labels)), key=sort_keys.__getitem__):
        remaining_counts[page.blocks[index].text] -= 1
        labels[index] = remaining_counts[page.blocks[index].text] >= 0
    return labels


def train_extractor(
    labelled_df: DataFrame,
    *,
    html: str = "html",
    main_text: str = "main_text",
    bound: SampleLimit = TRAINING_SAMPLE_BOUND,
    seed: int = 0,
) -> ChainModel:
    """Train on a sample of the pages with non-null ``main_text``, capped by ``bound``.

    Duplicate rows count once. A model trained on no pages extracts nothing.
    """
    examples_df = labelled_df.filter(col(main_text).isNotNull()).select(
        text_bytes(html).alias("text"),
        text_bytes(main_text).alias("main"),
        lit(1).alias("label"),
    )
    sample = collect_sample(examples_df, bound)
    sequences = []
    label_sequences = []
    for page, main_bytes in zip(
        map(_parse_html_bytes, sample["text"]), sample["main"], strict=True
    ):
        sequences.append(extract_observations(page))
        label_sequences.append(block_labels(page, main_bytes.decode(errors="replace")))
    return fit_chain_model(sequences, label_sequences, seed)


def extract_page_text(html: bytes, model: ChainModel) -> str:
    """Return the text of the page's blocks that the model labels as main content."""
    page = _parse_html_bytes(html)
    content_blocks = compress(page.blocks, model.decode(extract_observations(page)))
    return BLOCK_SEPARATOR.join(block.text for block in content_blocks)


def extract_main_text(
    pages: DataFrame, model: ChainModel, *, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with each page's content blocks, in order, separated by blank lines.

    Pages are processed in full. Character references are decoded, and whitespace within a block,
    including ``<br>``, collapses to one space. Null pages, empty pages and pages without an article
    produce an empty string. Unclosed and unmatched tags are tolerated. Rows are processed
    independently, so duplicates get the same text and empty input produces empty output. When two
    label sequences tie, the ambiguous blocks are dropped.
    """

    def extract_batch(texts: list[bytes]) -> list[list]:
        return [[extract_page_text(text, model) for text in texts]]

    return with_struct_fields(pages, apply_text_udf(extract_batch, "text STRING", html))
