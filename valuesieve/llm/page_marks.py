"""Classify HTML elements by tag, class, id and role to provide extraction model features."""

from __future__ import annotations

import re

from valuesieve.llm.html_blocks import HEADING_TAGS, Element

FURNITURE, HINT = "furniture", "hint"
CONTENT_TAGS = frozenset(("article", "main"))

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = (
    "ad advert advertisement advertising alert banner breadcrumb byline comment complementary "
    "consent contentinfo cookie copyright dialog disqus foot footer gdpr header hidden login "
    "masthead menu modal nav navigation newsletter notice pager pagination popup promo rail "
    "related replies reply respond share sharing side signup social sponsor sponsored subscribe "
    "tag toolbar widget"
).split()
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_HEADING_WORDS = frozenset(("heading", "headline", "title"))
# Keywords that describe only position or presentation.
_LAYOUT_WORDS = (
    "area bar block bottom box button col column container form global inline inner item js left "
    "link list outer page panel primary reader right secondary section site slot sub thread top "
    "unit user wrap wrapper"
).split()

_BOILERPLATE_PATTERN = f"(?:{'|'.join(_BOILERPLATE_WORDS)})s?"
_NEUTRAL_PATTERN = (
    f"(?:{'|'.join(sorted({*_LAYOUT_WORDS, *_CONTENT_WORDS, *_HEADING_WORDS}))})s?"
)
# Also match compound names such as "commentlist", but only if every part is a known keyword.
_BOILERPLATE_WORD_RE = re.compile(
    f"(?:{_NEUTRAL_PATTERN})?{_BOILERPLATE_PATTERN}(?:{_NEUTRAL_PATTERN}|{_BOILERPLATE_PATTERN})?"
)
_NEUTRAL_WORD_RE = re.compile(rf"{_NEUTRAL_PATTERN}|\d+")


def classify_boilerplate(element: Element) -> str | None:
    """Return ``FURNITURE`` for clear boilerplate, ``HINT`` for an ambiguous match, else ``None``.

    "related-posts" is boilerplate, while "related-work" and matches in heading anchors are hints.
    """
    if element.tag in _BOILERPLATE_TAGS:
        return FURNITURE
    label = None
    for name in element.names:
        unmatched_words = [
            word for word in name if not _BOILERPLATE_WORD_RE.fullmatch(word)
        ]
        if len(unmatched_words) < len(name):
            is_heading_anchor = element.is_anchor and element.tag in HEADING_TAGS
            if (
                all(map(_NEUTRAL_WORD_RE.fullmatch, unmatched_words))
                and not is_heading_anchor
            ):
                return FURNITURE
            label = HINT
    return label


def is_content(element: Element) -> bool:
    return element.tag in CONTENT_TAGS or not _CONTENT_WORDS.isdisjoint(element.words)


def is_heading(element: Element) -> bool:
    return element.tag in HEADING_TAGS or not _HEADING_WORDS.isdisjoint(element.words)
