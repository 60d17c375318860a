"""Weakly supervised training data for the block labeller.

Pages whose markup identifies the article are labelled automatically. A crawl may contain few
distinct layouts, so their words are also used to generate synthetic pages with random layouts.
Training randomly masks the identifying markup so that the labeller generalizes to pages without it.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from shelfcast.llm.html_blocks import Block

# Tag names and dot-prefixed class tokens that identify the sections of a page.
ARTICLE_MARKERS = (
    "article",
    "main",
    ".article",
    ".content",
    ".entry",
    ".main",
    ".post",
    ".story",
)
BOILERPLATE_MARKERS = {
    "menu": (
        "nav",
        ".nav",
        ".navbar",
        ".navigation",
        ".menu",
        ".breadcrumb",
        ".breadcrumbs",
    ),
    "header": ("header", ".header", ".masthead", ".topbar"),
    "footer": ("footer", ".footer", ".contentinfo", ".copyright", ".legal"),
    "sidebar": ("aside", ".sidebar", ".side", ".complementary", ".related", ".widget"),
    "links": (".share", ".social", ".tags", ".pagination"),
    "consent": (".cookie", ".cookies", ".consent", ".gdpr"),
    "notice": ("dialog", ".notice", ".alert", ".popup", ".modal", ".hidden"),
    "advert": (
        ".ad",
        ".ads",
        ".advert",
        ".advertisement",
        ".banner",
        ".promo",
        ".sponsored",
    ),
    "form": ("form", ".newsletter", ".subscribe", ".signup", ".search"),
    "comments": (".comment", ".comments", ".replies", ".reply", ".discussion"),
}

_ALL_BOILERPLATE_MARKERS = frozenset(
    marker for markers in BOILERPLATE_MARKERS.values() for marker in markers
)
ALL_MARKERS = _ALL_BOILERPLATE_MARKERS | frozenset(ARTICLE_MARKERS)


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Flag blocks marked as article and not as boilerplate, allowing an ``h1`` inside a header."""
    return [
        not block.path.isdisjoint(ARTICLE_MARKERS)
        and block.path & _ALL_BOILERPLATE_MARKERS
        <= ({"header", ".header"} if "h1" in block.path else set())
        for block in blocks
    ]


class SyntheticPageGenerator:
    """Generates pages from the given words, with random layouts and section markers."""

    def __init__(self, words: Sequence[str], seed: int):
        self.words = words or ["text"]
        self.random = random.Random(seed)

    def page(self) -> str:
        """Generate a page with boilerplate before, within and after the article."""
        preamble = self._clutter(0.55, "consent", "header", "menu", "advert")
        preamble += self._clutter(0.2, "notice", "sidebar", "form")
        body = self._article() + self._clutter(0.45, "links", "comments")
        if self._chance(0.4):
            body = self._marked(ARTICLE_MARKERS, body)
        body += self._clutter(0.4, "sidebar", "advert", "form")
        for _ in range(self.random.randrange(3)):
            body = f"<div>{body}</div>"
        page = (
            preamble
            + body
            + self._clutter(0.8, "footer")
            + self._clutter(0.2, "consent")
        )
        return f"<html><body>{page}</body></html>" if self._chance(0.85) else page

    def _article(self) -> str:
        headline = self._leaf("h1", 12) * self._chance(0.85)
        parts = [f"<header>{headline}</header>" if self._chance(0.15) else headline]
        for _ in range(self._run_length(round(2 ** self.random.uniform(0, 4.5)), 0.03)):
            parts.append(self._passage())
            parts.append(self._clutter(0.03, "advert", "sidebar", "form", "notice"))
        if self._chance(0.3):
            tag = self.random.choice(["div", "section"])
            parts[1:] = [f"<{tag}>", *parts[1:], f"</{tag}>"]
        parts.append(self._clutter(0.15, "links", "menu", "footer", "comments"))
        return self._marked(ARTICLE_MARKERS, "".join(parts))

    def _passage(self) -> str:
        tag = self.random.choice(
            ["p"] * 16 + "h2 h2 h3 ul ol table blockquote pre div".split()
        )
        if tag in ("ul", "ol"):
            return f"<{tag}>{self._several(lambda: self._leaf('li', 25))}</{tag}>"
        if tag == "table":
            cell_tag = self.random.choice(["td", "td", "th"])
            return f"<table><tr>{self._several(lambda: self._leaf(cell_tag, 8))}</tr></table>"
        if tag == "p" and self._chance(0.03):
            return f"<p>{self._link()}</p>"
        if tag == "p" and self._chance(0.2):
            return f"<p>{self._text(50)} {self._link()} {self._text(50)}</p>"
        return self._leaf(
            tag, 10 if tag.startswith("h") else 4 if self._chance(0.15) else 150
        )

    def _clutter(self, probability: float, *kinds: str) -> str:
        selected_kinds = [kind for kind in kinds if self._chance(probability)]
        return "".join(
            self._marked(BOILERPLATE_MARKERS[kind], self._filling(kind))
            for kind in selected_kinds
        )

    def _filling(self, kind: str) -> str:
        if self._chance(0.08):
            # Hard negative: only markup and position distinguish this boilerplate from an article.
            return self._several(self._passage)
        title = self._leaf(self.random.choice(["h2", "h3", "h4"]), 4) * self._chance(
            0.5
        )
        prose = self._leaf("p", 40) if self._chance(0.5) else self._text(30)
        links = self._several(self._link)
        if self._chance(0.6):
            links = f"<ul>{self._several(lambda: f'<li>{self._link()}</li>')}</ul>"
        if kind in ("menu", "links"):
            return links
        if kind == "comments":
            tag = self.random.choice(["div", "li", "article", ""])
            has_author = self._chance(0.5)
            return title + self._several(
                lambda: self._comment(tag, has_author), chance_of_many=0.04
            )
        if kind in ("form", "consent", "notice"):
            controls = self._leaf("label", 4) * (kind == "form") + self._leaf(
                "button", 2
            )
            return prose + controls * self._chance(0.7)
        if kind == "advert":
            return prose + self._link() * self._chance(0.3)
        return title * (kind == "sidebar") + self.random.choice(
            [prose, links, prose + links]
        )

    def _comment(self, tag: str, has_author: bool) -> str:
        body = self._leaf("div", 3) * has_author + self._leaf("p", 80)
        return f"<{tag}>{body}</{tag}>" if tag else body

    def _marked(self, markers: Sequence[str], content: str) -> str:
        marker = markers[0] if self._chance(0.2) else self.random.choice(markers)
        if not marker.startswith("."):
            return f"<{marker}>{content}</{marker}>"
        tag = self.random.choice(
            ["div", "div", "div", "section"] + ["p"] * ("<" not in content)
        )
        return f'<{tag} class="{marker[1:]}">{content}</{tag}>'

    def _several(
        self, generate: Callable[[], str], chance_of_many: float = 0.005
    ) -> str:
        n_parts = self._run_length(self.random.randint(1, 5), chance_of_many)
        return " ".join(generate() for _ in range(n_parts))

    def _run_length(self, default_length: int, chance_of_many: float) -> int:
        """Sample a run length, occasionally long so the labeller's state learns not to drift."""
        return (
            round(2 ** self.random.uniform(4, 8))
            if self._chance(chance_of_many)
            else default_length
        )

    def _link(self) -> str:
        return f'<a href="/">{self._text(5)}</a>'

    def _leaf(self, tag: str, max_words: int) -> str:
        return f"<{tag}>{self._text(max_words)}</{tag}>"

    def _text(self, max_words: int) -> str:
        n_words = round(max_words ** (self.random.random() ** 0.5))
        return escape(" ".join(self.random.choices(self.words, k=n_words)))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
