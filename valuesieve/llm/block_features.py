"""Block features for the extraction model, based on DOM ancestry, text and position."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from valuesieve.llm.crf import Observation
from valuesieve.llm.html_blocks import HEADING_TAGS, Element, Page
from valuesieve.llm.page_marks import (
    CONTENT_TAGS,
    FURNITURE,
    HINT,
    classify_boilerplate,
    is_content,
    is_heading,
)

# Tags that structure text and are not treated as layout containers.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre span table tbody tfoot th "
    "thead tr ul".split()
)
_FURNITURE_DISCOUNT, _HINT_DISCOUNT = 0.005, 0.03
_CONTENT_BONUS, _HEADLINE_BONUS = 10, 30
_MAX_DISTANCE = 3
_SHORT_CHARS = 40
_STEM_CHARS = 6
_MAX_NEAREST_WORDS = 8
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+")


class Ancestry(NamedTuple):
    """Context derived from an element and its ancestors.

    ``furniture``, ``hint`` and ``content`` are the innermost elements classified as boilerplate,
    possible boilerplate and content, respectively. ``container`` is the innermost layout container.
    """

    tags: frozenset[str]
    furniture: Element | None
    hint: Element | None
    content: Element | None
    container: Element


def compute_ancestries(page: Page) -> dict[Element, Ancestry]:
    body, *elements = page.elements
    ancestries = {body: Ancestry(frozenset(), None, None, None, body)}
    parents = {element.parent for element in elements}
    for element in elements:
        tags, boilerplate, hint, content, container = ancestries[element.parent]
        tag = element.tag
        category = classify_boilerplate(element)
        if category == FURNITURE:
            boilerplate = element
        elif category == HINT:
            hint = element
        if category != FURNITURE and is_content(element):
            content = element
        # A td or div with child blocks is a layout container; otherwise it acts as a paragraph.
        if tag not in _TEXT_TAGS and (tag not in ("div", "td") or element in parents):
            container = element
        ancestries[element] = Ancestry(
            tags | {f"in {tag}"}, boilerplate, hint, content, container
        )
    return ancestries


def _find_headline(page: Page, ancestries: dict[Element, Ancestry]) -> int | None:
    """Return the block index of the most likely page headline, or None if there is none."""
    best_index, best_score = None, 0
    for index, block in enumerate(page.blocks):
        tag = block.element.tag
        if tag in ("h1", "h2", "div") and is_heading(block.element):
            ancestry = ancestries[block.element]
            score = (
                2 * (tag == "h1")
                + 2 * (block.text in page.title)
                + (ancestry.content is not None)
            )
            score += 2 * (ancestry.furniture is None) - 2 * (block.link_chars > 0)
            if score > best_score:
                best_index, best_score = index, score
    return best_index


def _ancestor_chain(element: Element | None) -> list[Element]:
    chain = []
    while element:
        chain.append(element)
        element = element.parent
    return chain


def _common_ancestor_distances(page: Page, anchor: Element) -> dict[Element, int]:
    """Map each element to the distance from ``anchor`` up to their lowest common ancestor."""
    distances = {
        element: distance for distance, element in enumerate(_ancestor_chain(anchor))
    }
    for element in page.elements:
        if element not in distances:
            distances[element] = distances[element.parent]
    return distances


def _find_main_container(
    page: Page,
    ancestries: dict[Element, Ancestry],
    headline_container: Element,
    headline_distances: dict[Element, int],
) -> Element:
    """Return the container with the most non-link text, boosting content and headline sections."""
    scores: Counter[Element] = Counter()
    for block in page.blocks:
        ancestry = ancestries[block.element]
        is_near_headline = (
            ancestry.container is headline_container
            or headline_container.depth > 0
            and headline_distances[block.element] == 0
        )
        weight = (
            _FURNITURE_DISCOUNT
            if ancestry.furniture
            else _HINT_DISCOUNT if ancestry.hint else 1
        )
        weight *= (_CONTENT_BONUS if ancestry.content else 1) * (
            _HEADLINE_BONUS if is_near_headline else 1
        )
        if block.element.tag not in HEADING_TAGS:
            scores[ancestry.container] += weight * (len(block.text) - block.link_chars)
    return max(scores, key=scores.get, default=headline_container)


def _extract_stems(text: str) -> list[str]:
    """Return the word prefixes of a short text, with numbers normalised to ``#``."""
    words = _WORD_PATTERN.findall(text.lower()) if len(text) <= _SHORT_CHARS else ()
    return ["#" if word.isdigit() else word[:_STEM_CHARS] for word in words]


def _ancestor_name_stems(
    page: Page, wrappers: set[Element]
) -> dict[Element, tuple[str, ...]]:
    """Map each element to its own and its ancestors' name stems, excluding ``wrappers``."""
    stems_by_element: dict[Element, tuple[str, ...]] = {}
    for element in page.elements:
        stems = (
            ()
            if element in wrappers
            else (word[:_STEM_CHARS] for word in element.words)
        )
        stems_by_element[element] = (*stems, *stems_by_element.get(element.parent, ()))[
            :_MAX_NEAREST_WORDS
        ]
    return stems_by_element


def _caption_stems(
    page: Page, ancestries: dict[Element, Ancestry], wrappers: set[Element]
) -> dict:
    """Map each element to the caption stems of its enclosing containers, excluding ``wrappers``.

    A container's caption is its first block, if that block is short.
    """
    first_texts: dict[Element, str] = {}
    for block in page.blocks:
        first_texts.setdefault(ancestries[block.element].container, block.text)
    stems_by_element: dict[Element, tuple[str, ...]] = {}
    for element in page.elements:
        stems = (
            _extract_stems(first_texts[element])
            if element in first_texts and element not in wrappers
            else ()
        )
        stems_by_element[element] = (*stems_by_element.get(element.parent, ()), *stems)[
            :_MAX_NEAREST_WORDS
        ]
    return stems_by_element


def _link_densities(page: Page) -> dict[Element, int]:
    """Return the link density of each element's subtree, rounded to quarters (0 to 4)."""
    total_chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        total_chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for element in reversed(page.elements):
        total_chars[element.parent] += total_chars[element]
        link_chars[element.parent] += link_chars[element]
    return {
        element: round(4 * link_chars[element] / size)
        for element, size in total_chars.items()
        if size
    }


def extract_observations(page: Page) -> list[Observation]:
    """Return each block's features and the type of transition from the previous block.

    Positions are relative to two anchors: the headline's container and the main text
    container.
    """
    ancestries = compute_ancestries(page)
    headline_index = _find_headline(page, ancestries)
    headline_container = page.elements[0]
    if headline_index is not None:
        headline_container = ancestries[page.blocks[headline_index].element].container
        if headline_container.tag == "header" or "header" in headline_container.words:
            headline_container = headline_container.parent

    headline_distances = _common_ancestor_distances(page, headline_container)
    main_container = _find_main_container(
        page, ancestries, headline_container, headline_distances
    )
    main_ancestors = set(_ancestor_chain(main_container))
    main_distances = _common_ancestor_distances(page, main_container)
    # The nearest content tag delimits the article, however deeply its sections are nested.
    scope = next(
        (
            ancestor
            for ancestor in _ancestor_chain(main_container)
            if ancestor.tag in CONTENT_TAGS
        ),
        None,
    )
    has_single_container = all(
        ancestries[block.element].container is main_container for block in page.blocks
    )
    wrappers = (
        main_ancestors
        if headline_index is None
        else set(_ancestor_chain(headline_container))
    )
    name_stems = _ancestor_name_stems(page, wrappers)
    caption_stems = _caption_stems(page, ancestries, wrappers)
    link_densities = _link_densities(page)

    observations, prev_container = [], None
    for index, block in enumerate(page.blocks):
        element, text = block.element, block.text
        tags, boilerplate, hint, content, container = ancestries[element]
        # A boilerplate marker on a wrapper of the whole article (e.g. "with-sidebar") is a weak signal.
        category = (
            "outer"
            if boilerplate in main_ancestors
            else FURNITURE if boilerplate else "plain"
        )
        if hint and category != FURNITURE and hint not in wrappers:
            category = HINT
        main_distance = min(main_distances[element], _MAX_DISTANCE)
        headline_distance = min(headline_distances[element], _MAX_DISTANCE)
        headline_side = (
            "none"
            if headline_index is None
            else (index > headline_index) - (index < headline_index)
        )
        block_type = "heading" if is_heading(element) else element.tag
        link_density = -(-4 * block.link_chars // len(text))
        scope_tag = (
            scope and main_distances[element] <= main_distances[scope] and scope.tag
        )
        matches_main = (container.tag, container.names) == (
            main_container.tag,
            main_container.names,
        )
        features = [
            f"tag {element.tag}",
            f"marks {category} {content is not None}",
            f"{category} {headline_side}",
            f"outside {main_distance > 0} {headline_distance > 0}",
            f"core {main_distance} {container is main_container} {category}",
            f"home {headline_distance} {container is headline_container} {headline_side} {headline_container.depth > 0} {category}",
            f"place {main_distance} {headline_distance} {block_type} {category}",
            f"like core {matches_main} {category}",
            f"twin {matches_main and container.parent is main_container.parent} {bool(main_container.names)} {category}",
            f"scope {scope_tag} {category}",
            f"marked itself {boilerplate is element}",
            f"undivided {has_single_container} {category} {link_density > 2}",
            f"container {container.tag} {main_distance} {category}",
            f"size {min(len(text).bit_length(), 10)}",
            f"links {link_density}",
            f"links {link_density} {block_type} {headline_side}",
            f"stop {text[-1] in '.!?'} copyright {'©' in text}",
            f"container links {link_densities[container]} {container in wrappers}",
            *sorted(tags),
            *(f"name {stem}" for stem in dict.fromkeys(name_stems[element])),
            *(f"under {stem}" for stem in dict.fromkeys(caption_stems[element])),
            *(
                f"word {stem}"
                for stem in _extract_stems(text)
                if index != headline_index
            ),
        ]
        if category == HINT:
            features += [
                f"hint {'heading' if is_heading(hint) else hint.tag} {hint.is_anchor}",
                f"hint links {link_densities[hint]} {hint.is_anchor}",
                f"hint anchor {hint.is_anchor}",
                f"hint echoed {not set(name_stems[hint]).isdisjoint(caption_stems[hint] or _extract_stems(text))}",
            ]
        if prev_container is None or container is prev_container:
            transition = "within" if prev_container else "first"
        elif container.parent is prev_container or prev_container.parent is container:
            transition = "nested"
        else:
            transition = (
                "beside" if container.parent is prev_container.parent else "away"
            )
        observations.append(Observation(features, f"{transition} {category}"))
        prev_container = container
    return observations
