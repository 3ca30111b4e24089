"""Generate training pages for an unlabelled crawl by rendering its articles in random layouts.

Pages with explicit article markup provide few examples of comments, sidebars, notices, misleading
class names or a missing ``<article>``. In synthetic pages, each block is labelled by how it was
generated rather than by its name.
"""

from __future__ import annotations

import random
import zlib
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from valuesieve.llm.extraction import BLOCK_SEPARATOR, label_by_markup
from valuesieve.llm.training import SampleLimit
from valuesieve.workspace import small_table

SOURCE_PAGE_LIMIT = SampleLimit(rows=150, text_bytes=4 << 20)
SYNTHETIC_PAGE_COUNT = 1500
_MIN_TEXTS = 100
# Placeholder text used when too few input pages have article markup.
FALLBACK_TEXT = (
    "The village lies at the end of a long valley, where two streams meet below an old stone mill. "
    "Most of its people once worked in the fields or the forest. Today many of them travel to the "
    "town every morning, and the school has only three classes left. Last spring the council "
    "bought the mill, mended its roof and opened a small museum there. Visitors can see how grain "
    "was ground and taste bread from the oven in the yard. Nobody had expected more than a few "
    "hundred guests, but by autumn over nine thousand had come. Now there is talk of a bus line, "
    "a second inn and a path along the water. Not everyone is pleased about that."
)

CONTENT_CLASS_NAMES = (
    "content main-content post post-body entry-content article-body story text".split()
)
BOILERPLATE_MARKUP = {
    "header": ("header", "header masthead site-header top topbar"),
    "menu": ("nav", "nav menu navbar navigation breadcrumb links"),
    "notice": ("dialog", "cookie-notice consent notice alert popup gdpr"),
    "advert": (
        "aside",
        "ad ads advert banner promo sponsored adsbygoogle werbung publicidad",
    ),
    "sidebar": ("aside", "sidebar side widget related rail more"),
    "form": ("form", "newsletter subscribe signup login search"),
    "share": ("footer", "share social tags byline meta"),
    "comments": (
        "section",
        "comments comment-list commentlist replies discussion responses",
    ),
    "footer": ("footer", "footer site-footer foot copyright bottom legal"),
}
# Comment and ad labels in English, German, French, Spanish, Italian and Dutch, followed by
# section headings that count as main content.
COMMENT_LABELS = (
    "Comments Responses Kommentare Commentaires Comentarios Commenti Reacties".split()
)
COMMENT_HEADINGS = (
    "{word}",
    "{n} {word}",
    "{word} ({n})",
    "Reader {word}",
    "Leave a reply",
)
AD_LABELS = (
    "Advertisement Sponsored Anzeige Werbung Publicité Publicidad Pubblicità".split()
)
SECTION_HEADINGS = "Introduction Background Results Discussion Conclusion History Notes Analysis".split()
# Boilerplate keywords that can also be the topic of a legitimate section or paragraph.
TOPICS = "related social share side advertising cookies notice sponsor reply menu banner".split()
PARAGRAPH_CLASS_NAMES = "lead intro summary note caption quote highlight".split()


class RandomPageLayout:
    """Build one random page whose parts are identified by semantic tags, class names or neither."""

    def __init__(self, seed: int, texts: list[str]) -> None:
        self.random = random.Random(seed)
        self.texts = texts
        self.style = self.random.choice(["tags", "tags", "names", "names", "bare"])
        self.has_classes = self.chance(0.75)
        self.main: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        words = self.random.choice(self.texts).split()
        count = self.random.randint(min_words, max_words)
        start = self.random.choice([-count, self.random.randrange(len(words))])
        return " ".join(words[start:][:count])

    def line(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{escape(self.words(min_words, max_words))}</{tag}>"

    def link(self, max_words: int) -> str:
        return f'<a href="/">{escape(self.words(1, max_words))}</a>'

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 5))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def unknown_name(self) -> str:
        return "".join(self.random.choices("bcdfgjkqvwxz", k=5))

    def box(self, inner_html: str, name: str | None = None, tag: str = "div") -> str:
        attribute = "id" if name and self.chance(0.2) else "class"
        name = name or self.unknown_name() * self.has_classes
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def furniture(self, kind: str, inside: bool) -> str:
        tag, class_names = BOILERPLATE_MARKUP[kind]
        inner_html = getattr(self, kind)()
        name = self.random.choice(class_names.split())
        if kind in ("comments", "advert") and self.chance(0.4):
            return self.unlisted(
                kind, self.comments(named=False) if kind == "comments" else inner_html
            )
        if self.style != "bare" and self.chance(0.15):
            return f'<div class="{self.unknown_name()}-{name}">{inner_html}</div>'
        if kind == "menu" and inner_html.startswith("<ul>") and self.chance(0.25):
            return inner_html
        if self.style == "bare" or not inside and self.chance(0.25):
            return (
                f"<form>{inner_html}</form>" if kind == "form" else self.box(inner_html)
            )
        if kind in ("notice", "advert", "share") and self.chance(0.3):
            return self.box(
                escape(self.words(2, 40)), name, self.random.choice(["p", "span"])
            )
        if self.style == "tags" and kind != "comments" and self.chance(0.7):
            return f"<{tag}>{inner_html}</{tag}>"
        return self.box(
            inner_html,
            name,
            tag if self.style == "tags" and self.chance(0.5) else "div",
        )

    def unlisted(self, kind: str, inner_html: str) -> str:
        """Render comments or an ad identifiable only by a heading or a localized class or id."""
        label = self.random.choice(AD_LABELS)
        tag = self.random.choice(["div", "section"])
        heading = f"<div>{label}</div>"
        if kind == "comments":
            label = self.random.choice(COMMENT_LABELS)
            level = self.random.choice(["h2", "h3"])
            template = self.random.choice(COMMENT_HEADINGS)
            heading = f"<{level}>{template.format(word=label, n=self.random.randint(1, 99))}</{level}>"
        if self.chance(0.5):
            return self.box(heading + inner_html, None, tag)
        return self.box(heading * self.chance(0.3) + inner_html, label.lower(), tag)

    def some(self, probability: float, *kinds: str, inside: bool = False) -> str:
        return "".join(
            self.furniture(kind, inside) for kind in kinds if self.chance(probability)
        )

    def header(self) -> str:
        site_name = (
            f"<h1>{self.link(3)}</h1>" if self.chance(0.3) else self.line("div", 1, 3)
        )
        return (
            site_name
            + self.line("p", 3, 12) * self.chance(0.5)
            + self.links(2) * self.chance(0.5)
        )

    def menu(self) -> str:
        return self.links(2)

    def notice(self) -> str:
        return self.line(self.random.choice(["p", "span"]), 8, 50) + self.link(
            2
        ) * self.chance(0.5)

    def advert(self) -> str:
        return self.line(self.random.choice(["p", "span"]), 3, 25) + self.link(
            4
        ) * self.chance(0.5)

    def sidebar(self) -> str:
        heading = self.line(self.random.choice(["h2", "h3", "h4"]), 1, 3)
        description = self.line("p", 10, 120) * self.chance(0.6)
        return (
            heading * self.chance(0.6) + description + self.links(9) * self.chance(0.6)
        )

    def form(self) -> str:
        return (
            self.line("p", 4, 25)
            + self.line("label", 1, 3)
            + "<input><button>Send</button>"
        )

    def share(self) -> str:
        return escape(self.words(1, 4)) + " " + self.links(1)

    def comments(self, named: bool = True) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.style == "tags" else "div"]
        )
        name = (
            "comment" if named and self.style != "bare" and self.chance(0.7) else None
        )
        author_tag = self.random.choice(["b", "h4", "div"])
        body_name = self.random.choice([None, "content", "text"])
        entries, has_author = [], self.chance(0.6)
        for _ in range(self.random.randint(1, 4)):
            text = "".join(
                self.line("p", 3, 90) for _ in range(self.random.randint(1, 2))
            )
            text = self.box(text, body_name) if name and body_name else text
            entries.append(
                self.box(self.line(author_tag, 1, 3) * has_author + text, name, tag)
            )
        heading = self.line(self.random.choice(["h2", "h3"]), 1, 2)
        return heading * self.chance(0.6) + "".join(entries)

    def footer(self) -> str:
        notice = "&copy; " * self.chance(0.7) + escape(self.words(3, 35))
        links = self.links(2) * self.chance(0.4)
        return links + (f"<p>{notice}</p>" if self.chance(0.5) else notice)

    def kept(self, tag: str, min_words: int, max_words: int) -> str:
        self.main.append(self.words(min_words, max_words))
        words = escape(self.main[-1]).split()
        if len(words) > 4 and self.chance(0.25):
            words[1], words[2] = f'<a href="/">{words[1]}', f"{words[2]}</a>"
        text = " ".join(words)
        name = self.random.choice([None, self.random.choice(PARAGRAPH_CLASS_NAMES)])
        if self.chance(0.06):
            text = self.box(text, name, "span")
        return (
            self.box(text, name, tag) if self.chance(0.08) else f"<{tag}>{text}</{tag}>"
        )

    def titled_section(self, paragraph_tag: str) -> str:
        """Render a section with a heading-derived anchor id that may resemble boilerplate."""
        topic_words = [self.random.choice(TOPICS), self.unknown_name()]
        words = (
            self.random.sample(topic_words, 2)
            if self.chance(0.7)
            else [self.random.choice(SECTION_HEADINGS)]
        )
        self.main.append(" ".join(words) if self.chance(0.7) else self.words(1, 4))
        title = escape(self.main[-1])
        anchor = "-".join(words).lower()
        text = "".join(
            self.kept(paragraph_tag, 4, 70) for _ in range(self.random.randint(1, 2))
        )
        if self.chance(0.35):
            return f'<h2 id="{anchor}">{title}</h2>{text}'
        tag = self.random.choice(["section", "section", "div"])
        return f'<{tag} id="{anchor}"><h2>{title}</h2>{text}</{tag}>'

    def article_part(self, paragraph_tag: str) -> str:
        draw = self.random.random()
        item_range = range(self.random.randint(2, 3))
        if draw < 0.08:
            return self.kept(self.random.choice(["h2", "h3"]), 1, 8) + self.kept(
                paragraph_tag, 5, 90
            )
        if draw < 0.14:
            tag = self.random.choice(["ul", "ol"])
            return (
                f"<{tag}>{''.join(self.kept('li', 1, 20) for _ in item_range)}</{tag}>"
            )
        if draw < 0.17:
            return f"<blockquote>{self.kept('p', 3, 50)}</blockquote>"
        if draw < 0.21:
            return self.kept(self.random.choice(["pre", "blockquote"]), 2, 40)
        if draw < 0.24:
            return f"<table><tr>{''.join(self.kept('td', 1, 6) for _ in item_range)}</tr></table>"
        if draw < 0.26:
            return f"<figure><img>{self.kept('figcaption', 2, 20)}</figure>"
        if draw < 0.33 and self.style != "bare":
            return self.titled_section(paragraph_tag)
        return self.kept(paragraph_tag, 1, self.random.choice([6, 60, 120, 120]))

    def article(self) -> str:
        has_markup = self.style != "bare"
        heading = (
            self.kept("h1" if self.chance(0.85) else "h2", 2, 12)
            if self.chance(0.9)
            else ""
        )
        if heading and self.style == "names" and self.chance(0.15):
            heading = self.box(
                escape(self.main[-1]), self.random.choice(["title", "post-headline"])
            )
        if heading and self.style == "tags" and self.chance(0.25):
            heading = (
                f"<header>{heading}{self.some(0.5, 'share', inside=True)}</header>"
            )
        paragraph_tag = "div" if self.chance(0.1) else "p"
        wrappers = ["<section>{}</section>", self.box("{}")]
        wrapper = self.random.choice(["{}"] * 5 + wrappers)
        is_nested = has_markup and self.chance(0.25)
        body = ""
        for _ in range(self.random.randint(1, 4)):
            parts = "".join(
                self.article_part(paragraph_tag)
                for _ in range(self.random.randint(1, 3))
            )
            while is_nested and self.chance(0.5):
                parts = self.random.choice(wrappers).format(parts)
                parts += self.article_part(paragraph_tag) if self.chance(0.5) else ""
            body += wrapper.format(parts)
            body += self.some(
                0.08 * has_markup, "advert", "sidebar", "form", "notice", inside=True
            )
        if self.chance(0.3):
            body = self.box(
                body, self.random.choice(CONTENT_CLASS_NAMES) if has_markup else None
            )
        inner_html = heading + body + self.some(0.15 * has_markup, "share", inside=True)
        inner_html += self.some(0.35 * has_markup, "comments", inside=True)
        inner_html = (
            self.some(0.05 * has_markup, "notice", "advert", "menu", inside=True)
            + inner_html
        )
        if self.style == "tags":
            tag = self.random.choice(["article", "article", "main"])
            name = "post has-comments" if self.chance(0.1) else None
            return self.box(inner_html, name, tag)
        if self.chance(0.08):
            return inner_html
        return self.box(
            inner_html, self.random.choice(CONTENT_CLASS_NAMES) if has_markup else None
        )

    def plain_page(self) -> tuple[str, str]:
        """Return the HTML and main text of a page with no boilerplate."""
        if self.chance(0.3):
            html = self.kept("body", 1, self.random.choice([5, 100]))
        else:
            html = "".join(
                self.article_part("p") for _ in range(self.random.randint(1, 5))
            )
        return self.box(html) if self.chance(0.4) else html, BLOCK_SEPARATOR.join(
            self.main
        )

    def page(self) -> tuple[str, str]:
        if self.chance(0.04):
            return self.plain_page()
        boilerplate_rate = self.random.choice([0.0, 0.5, 1, 1, 1, 1, 1, 1])
        content = self.article() if self.style == "bare" or self.chance(0.95) else ""
        content += self.some(0.4 * boilerplate_rate, "comments") + self.some(
            0.2 * boilerplate_rate, "advert", "form"
        )
        if self.style == "tags" and "<main>" not in content and self.chance(0.4):
            content = f"<main>{content}</main>"
        columns = self.random.sample(
            [content, self.some(0.6 * boilerplate_rate, "sidebar")], 2
        )
        if self.style != "tags" and self.chance(0.15):
            footer_row = f"<tr><td>{self.footer()}" * self.chance(0.5)
            header_row = f"<tr><td>{self.header()}" * self.chance(0.5)
            content = (
                f"<table>{header_row}<tr><td>{'<td>'.join(columns)}{footer_row}</table>"
            )
        elif self.chance(0.5):
            content = self.box(
                "".join(columns), self.random.choice([None, "main", "has-sidebar"])
            )
        else:
            content = "".join(columns)
        top = self.some(0.7 * boilerplate_rate, "header", "menu")
        top += self.some(0.3 * boilerplate_rate, "notice", "advert")
        body = (
            top
            + content
            + self.some(0.8 * boilerplate_rate, "footer")
            + self.some(0.2 * boilerplate_rate, "notice")
        )
        if self.chance(0.25):
            body = self.box(body, None, "form" if self.chance(0.15) else "div")
        title = self.main[0] if self.main and self.chance(0.7) else self.words(2, 8)
        html = f"<html><head><title>{escape(title)}</title></head><body>{body}</body></html>"
        return html, BLOCK_SEPARATOR.join(self.main)


def generate_synthetic_pages(
    articles: list[str], count: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``count`` (HTML, main text) pairs by sampling paragraphs from ``articles``."""
    texts = [
        text
        for article in sorted(articles)
        for text in article.split(BLOCK_SEPARATOR)
        if text
    ]
    texts += [FALLBACK_TEXT] * (_MIN_TEXTS - len(texts))
    return [
        RandomPageLayout(zlib.crc32(b"%d %d" % (seed, i)), texts).page()
        for i in range(count)
    ]


def build_training_pages(
    pages: DataFrame, *, html: str = "html", count: int = SYNTHETIC_PAGE_COUNT
) -> DataFrame:
    """Return ``html`` and ``main_text`` for a sample of ``pages`` plus ``count`` synthetic pages.

    The sample is capped by ``SOURCE_PAGE_LIMIT``.
    """
    source_pages = label_by_markup(pages, html=html, bound=SOURCE_PAGE_LIMIT)
    source_pages = source_pages.select(make_valid_utf8("html"), "main_text").collect()
    labelled = [
        *source_pages,
        *generate_synthetic_pages([page.main_text for page in source_pages], count),
    ]
    return small_table(pages.sparkSession, labelled, "html STRING, main_text STRING")
