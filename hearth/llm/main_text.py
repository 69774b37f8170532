"""The main text of web pages by rules for blocks, in two passes.

A page falls into blocks of text at block-level tags.  The first pass decides blocks
whose surroundings, link density, length and density of stop words leave no doubt.
Short or undecided blocks then take the label of the nearest decided neighbours in
the same part of the page, so a short paragraph of an article stays and a stray
label between menus goes.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.llm.tables import text_string

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with you
au avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une
als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
al como con del el en es la las los no para por que se su un una y
""".split())

PUNCTUATION = string.punctuation + "«»„“”‘’…¿¡"

LONG_CHARS = 70
STOP_DENSITY = 0.3
LINK_DENSITY = 0.5

# Tags that end a block of text, those whose text is never shown, those that hold
# an article, and those that hold what surrounds one.
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
optgroup option p pre search section summary table tbody td tfoot th thead title tr ul
""".split())
HIDDEN_TAGS = frozenset("""
audio button canvas datalist head iframe math noscript object script select style svg template
textarea title video
""".split())
ARTICLE_TAGS = frozenset(("article", "main"))
SURROUNDING_TAGS = frozenset(("aside", "dialog", "footer", "form", "menu", "nav", "search"))
SURROUNDING_ROLES = frozenset(("alert", "alertdialog", "banner", "complementary", "contentinfo",
                               "dialog", "form", "menu", "navigation", "search"))
# Parts of class names and ids that name what surrounds an article.
SURROUNDING_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice
notices pagination popup promo promotion related share sharing sidebar signup social sponsor
sponsored subscribe toolbar widget
""".split())
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINER_TAGS = (BLOCK_TAGS - {"p", "hr", "html", "body", "head", "title"}) | {"span"}


@dataclass
class Block:
    text: str
    link_chars: int
    surrounding: bool
    part: int  # number of the article that holds it, 0 outside


class PageBlocks(HTMLParser):
    """Splits a page into blocks, whether or not its elements are closed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int]] = []
        self.pieces: list[str] = []
        self.link_chars = self.links = self.hidden = self.articles = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, surrounding, part = self.open[-1] if self.open else ("", False, 0)
            self.blocks.append(Block(text, self.link_chars, surrounding, part))
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        elif tag == "body":
            self.hidden = 0
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.pieces.append(" ")
        if tag in BLOCK_TAGS:
            self._end_block()
            self.links = 0
        if tag in CONTAINER_TAGS and tag not in HIDDEN_TAGS:
            _, surrounding, part = self.open[-1] if self.open else ("", False, 0)
            if tag in ARTICLE_TAGS and not part:
                self.articles += 1
                part = self.articles
            given = dict(attrs)
            names = re.split(r"[^a-z]+", f"{given.get('class') or ''} {given.get('id') or ''}".lower())
            surrounding |= (tag in SURROUNDING_TAGS or (tag == "header" and not part)
                            or (given.get("role") or "").lower() in SURROUNDING_ROLES
                            or (tag not in ARTICLE_TAGS and not SURROUNDING_NAMES.isdisjoint(names)))
            if tag == "span" and surrounding != (self.open[-1][1] if self.open else False):
                self._end_block()
            self.open.append((tag, surrounding, part))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN_TAGS - {"script", "style", "title", "textarea"}:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN_TAGS:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in CONTAINER_TAGS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    if tag == "span" and self.open[i][1] != (self.open[i - 1][1] if i else False):
                        self._end_block()
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def first_pass(block: Block) -> bool | None:
    """Whether a block is main text, or None if its rules leave it open."""
    if block.surrounding:
        return False
    if block.link_chars > LINK_DENSITY * len(block.text):
        return False
    words = block.text.lower().split()
    dense = sum(w.strip(PUNCTUATION) in STOP_WORDS for w in words) >= STOP_DENSITY * len(words)
    return True if dense and len(block.text) >= LONG_CHARS else None


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Gives open blocks the label of the nearest decided one in their part of the
    page, the better one if two are as near.  Surroundings do not count as
    neighbours.  A part without any decided block is main text if it is an
    article, or if the page has none."""
    has_article = any(b.part for b in blocks)
    before, after = [None] * len(blocks), [None] * len(blocks)
    for found, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        last: dict[int, int] = {}
        for i in order:
            if labels[i] is not None and not blocks[i].surrounding:
                last[blocks[i].part] = i
            found[i] = last.get(blocks[i].part)
    out = []
    for i, label in enumerate(labels):
        if label is None:
            near = [j for j in (before[i], after[i]) if j is not None]
            distance = min((abs(i - j) for j in near), default=0)
            label = (any(labels[j] for j in near if abs(i - j) == distance) if near
                     else blocks[i].part > 0 or not has_article)
        out.append(label)
    return out


def page_text(html: str) -> str:
    """The main text of a page, a line for each block."""
    blocks = PageBlocks(html).blocks
    kept = second_pass(blocks, [first_pass(b) for b in blocks])
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def main_text(html: Column) -> Column:
    """The main text of a column of pages; empty for NULL and for pages without any.
    U+FFFD stands for bytes that are no UTF-8."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(text_string(p)) for p in pages], pa.string())

    return text(html.cast("string"))
