"""Test page extraction on hand-written layouts that are not explicitly used for training."""

import random
import re
from statistics import mean

import pytest

from tests.llm import corpora
from tests.llm.pages import PAGES
from valuesieve.llm.jobs import extract_pages
from valuesieve.llm.page_layouts import generate_synthetic_pages

UNSEEN = generate_synthetic_pages(
    [corpora.generate_text(i, 150) + "." for i in range(50)], 400, seed=1
)
PAGES_PER_LAYOUT = 10
# Test-only templates. Main text placeholders: ~H headline, ~P prose, ~B paragraphs.
# Boilerplate placeholders: ~n links, ~s a few words, ~m a sentence, ~l prose.
LAYOUTS = {
    "only paragraphs": "~B",
    "only text": "~P",
    "no container": '<nav>~n</nav><div class="cookie">~m</div><h1>~H</h1>~B<footer>~m</footer>',
    "nested sections": (
        '<nav>~n</nav><main><h1>~H</h1><div class="lead"><p>~P</p></div><section><h2>~H</h2>~B'
        "<section><h3>~H</h3>~B</section></section><div><div>~B</div></div></main>"
    ),
    "marked paragraphs": (
        '<nav>~n</nav><main><p class="notice">~m</p><h1>~H</h1>~B<p class="advert">~m</p>~B</main>'
    ),
    "only divs": (
        '<div class="menu">~n</div><div class="post"><div class="title">~H</div>'
        '<div class="para">~P</div><div class="para">~P</div></div><div class="footer">~m</div>'
    ),
    "roles": (
        '<div role="banner">~m</div><div role="main"><h1>~H</h1>~B</div>'
        '<div role="complementary"><p>~l</p></div><div role="contentinfo">~m</div>'
    ),
    "table": "<table><tr><td>~s<tr><td>~n<td><h1>~H</h1>~B<tr><td>&copy; ~m</table>",
}


def filled(layout, seed):
    """Render ``layout`` with generated text and return the HTML and expected main text."""
    rng, main_blocks = random.Random(seed), []

    def generate_words(min_words, max_words, suffix=""):
        return (
            corpora.generate_text(
                rng.randrange(10**6), rng.randint(min_words, max_words)
            )
            + suffix
        )

    def add_main_block(*args):
        main_blocks.append(generate_words(*args))
        return main_blocks[-1]

    renderers = {
        "H": lambda: add_main_block(3, 9),
        "P": lambda: add_main_block(15, 100, "."),
        "B": lambda: "".join(
            f"<p>{add_main_block(5, 100, '.')}</p>" for _ in range(rng.randint(1, 6))
        ),
        "n": lambda: "<ul>"
        + f'<li><a href="/">{generate_words(1, 2)}</a>' * 5
        + "</ul>",
        "s": lambda: generate_words(1, 3),
        "m": lambda: generate_words(6, 25, "."),
        "l": lambda: generate_words(20, 90, "."),
    }
    return re.sub("~(.)", lambda match: renderers[match[1]](), layout), "\n\n".join(
        main_blocks
    )


@pytest.fixture(scope="module")
def extracted(spark, corpus, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("pages")
    htmls = [
        filled(layout, seed)[0]
        for layout in LAYOUTS.values()
        for seed in range(PAGES_PER_LAYOUT)
    ]
    htmls += [page["html"] for page in corpora.table(corpus, "pages")]
    htmls += [None, *(html for html, _ in (*PAGES.values(), *UNSEEN))]
    rows = [(i, None, html) for i, html in enumerate(htmls)]
    pages = corpora.make_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    pages.write.parquet(f"{input_dir}/pages.parquet")
    results = extract_pages(spark, str(input_dir)).collect()
    return {htmls[row.page_id]: row.text for row in results}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_exact_main_text(extracted, name):
    pages = [filled(LAYOUTS[name], seed) for seed in range(PAGES_PER_LAYOUT)]
    assert (
        sum(extracted[html] == main_text for html, main_text in pages)
        >= 0.9 * PAGES_PER_LAYOUT
    )


@pytest.mark.parametrize("name", PAGES)
def test_handles_misleading_and_unknown_markup_names(extracted, name):
    html, main_text = PAGES[name]
    assert extracted[html] == main_text


def test_handles_unseen_synthetic_layouts_and_null_html(extracted):
    assert mean(extracted[html] == main_text for html, main_text in UNSEEN) > 0.9
    assert extracted[None] == ""
