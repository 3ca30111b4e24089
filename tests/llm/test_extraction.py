import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from valuesieve.llm.block_features import extract_observations
from valuesieve.llm.crf import ChainModel, Observation, pair_marginals
from valuesieve.llm.extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from valuesieve.llm.html_blocks import parse_page
from valuesieve.llm.jobs import extract_pages

PAGE_SCHEMA = "page_id BIGINT, html STRING, main_text STRING"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <a\thref> <svg> </svg> <![ <!-- --> &# & < > x"


def make_synthetic_page(seed):
    """Return (page_id, html, main_text) for a page with no semantic containers or class hints."""
    main_blocks = [
        generate_text(seed, 5),
        *(generate_text(seed + i, (seed * i) % 60 + 1) for i in range(1, seed % 5 + 2)),
    ]
    article = f"<h1>{main_blocks[0]}</h1>" + "".join(
        f"<p>{text}" for text in main_blocks[1:]
    )
    comments = f"<div><div><p>{generate_text(-seed, 40)}</div></div>" * (seed % 3)
    html = f'<div><a href="/">home</a></div><div>{article}</div>{comments}<div>&copy; site</div>'
    return seed, html, "\n\n".join(main_blocks)


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        make_df(
            spark, [make_synthetic_page(seed) for seed in range(1, 80)], PAGE_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>b</b>c<br>d\n e<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        ("<div>a<p>b</p>c</div></div>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<p>a<svg><title>icon</title></svg> b<![if x]><button>c</button><p>d<a hr",
            ["a b", "d"],
        ),
        ("<div><button><div>x</div>y</div><p>a", ["a"]),
        ("a &#" + "9" * 5000 + ";", ["a \N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("<svg>" + "<div>" * 50_000 + "</b>" * 50_000 + "</svg>after", ["after"]),
    ],
    ids=range(8),
)
def test_parse_page_extracts_text_blocks(html, texts):
    assert [block.text for block in parse_page(html).blocks] == texts


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split(" "))).map("".join))
def test_arbitrary_markup_yields_one_observation_per_block(html):
    page = parse_page(html)
    assert len(extract_observations(page)) == len(page.blocks)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_enumeration(seed):
    scores = np.random.default_rng(seed).normal(size=(6, 4))
    paths = np.array(list(product((0, 1), repeat=6)))
    pairs = 2 * np.c_[np.zeros(len(paths), int), paths[:, :-1]] + paths
    path_scores = scores[np.arange(6), pairs].sum(axis=1)
    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    assert pair_marginals(scores) == pytest.approx(
        np.tensordot(path_probs, np.eye(4)[pairs], 1)
    )
    model = ChainModel(
        {"f": 1.0}, dict(zip("abcdef", scores - [0, 1, 0, 1], strict=True))
    )
    decoded = model.decode([Observation(["f", "unknown"], step) for step in "abcdef"])
    assert decoded == paths[path_scores.argmax()].tolist()


def test_decode_excludes_blocks_with_tied_scores():
    chain = [Observation(features, "step") for features in (["sure"], [], ["sure"], [])]
    assert ChainModel({"sure": 1.0}, {}).decode(chain) == [True, False, True, False]


def test_inline_element_attributes_apply_only_when_it_spans_the_block():
    html = '<p><i class="a"> x <i>y</i> z</i><p><i class="b">x</i> y</p><ins id="c"><div>z</div>'
    assert [block.element.words for block in parse_page(html).blocks] == [
        ("a",),
        (),
        ("c",),
    ]


def test_unseen_pages_are_extracted_exactly(spark, model):
    pages = make_df(
        spark, [make_synthetic_page(seed) for seed in range(100, 160)], PAGE_SCHEMA
    )
    assert all(
        row.text == row.main_text for row in extract_main_text(pages, model).collect()
    )


def test_handles_edge_case_pages_duplicates_and_conflicting_columns(spark, model):
    pages = make_df(
        spark,
        [(i, html, None) for i, html in enumerate(EDGE_CASE_TEXTS)] * 2,
        PAGE_SCHEMA,
    )
    actual = by_id(
        extract_main_text(with_conflicting_columns(pages, "text"), model).distinct(),
        "page_id",
    )
    assert [actual[i].text for i in range(3)] == [""] * 3
    assert all(
        row.text in ("", " ".join((row.html or "").split())) for row in actual.values()
    )


def test_extracts_nothing_without_labelled_pages(spark):
    empty_df = make_df(spark, [], PAGE_SCHEMA)
    page_df = make_df(spark, [make_synthetic_page(1)], PAGE_SCHEMA)
    untrained = train_extractor(label_by_markup(empty_df))
    assert extract_main_text(page_df, untrained).first().text == ""
    assert extract_main_text(empty_df, untrained).collect() == []


def test_label_by_markup_keeps_only_unambiguous_single_article_pages(spark):
    html = '<nav>a</nav><article><header><h1>b</h1>c</header><p>d<div class="ad">e</div></article>'
    ambiguous_page = (4, html.replace('"ad"', '"unknown"'), None)
    pages = make_df(
        spark,
        [(1, html, None), (2, html * 2, None), make_synthetic_page(3), ambiguous_page],
        PAGE_SCHEMA,
    )
    assert [tuple(row) for row in label_by_markup(pages).collect()] == [
        (html, "b\n\nd")
    ]


def test_job_extracts_article_text_from_each_page(spark, large_corpus):
    actual = by_id(extract_pages(spark, large_corpus), "page_id")
    for page in table(large_corpus, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        parts = re.split(
            "</?(?:h1|p)>", article.replace("<b>", "").replace("<br>", " ")
        )
        expected = "\n\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        assert tuple(actual[page["page_id"]])[1:] == (
            page["url"],
            expected,
            len(expected),
        )
