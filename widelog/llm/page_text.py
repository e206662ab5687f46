"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at block-level tags.  The first pass decides the clear cases: by
the region a block stands in, its share of linked text, its length and its share of stop
words.  The second pass gives each block that is still open, mostly short ones, the label of
the nearest decided block before or after it; headings go with what follows them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this to was we were which with you "
    "als am auch auf aus bei das dem den der des die ein eine einer es für ich im ist mit nach nicht sich sie sind und von war wie wird zu zum "
    "au aux avec ce cette dans de du elle en est et il je la le les leur mais ne nous ou par pas pour que qui sa se son sur un une "
    "al como con del el ella era esta este fue las lo los más muy no para pero por sin su sus todo una y ya".split()
)
#: Tags that never hold the main text, and tags that declare where it is.
ASIDE_TAGS = frozenset("nav header footer aside form button select textarea script style noscript template iframe svg dialog head".split())
MAIN_TAGS = frozenset(["article", "main"])
#: Values in class, id or role that mark a region as no part of the article, written without hyphens and digits.
ASIDE_WORDS = frozenset(
    "ad ads adbox advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header "
    "legal login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted promotion recommended "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "adbanner adcontainer adslot adunit adwrapper commentlist commentsarea cookiebanner cookienotice mainmenu mainnav mainnavigation navmenu "
    "newslettersignup pagefooter relatedarticles relatedlinks relatedposts sharebuttons sitefooter siteheader sitenavigation sociallinks socialshare".split()
)
#: Parts of a hyphenated class that say as much, unless a word before them says otherwise.
ASIDE_PARTS = frozenset("ad ads advert advertisement comment comments cookie newsletter promo related replies sidebar sponsored".split())
UNLESS = frozenset("has with without no not".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new tag of these ends the one before in the same list or table, as authors leave end tags out.
SIBLINGS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "tr": ("tr", "table"), "option": ("option", "select"),
}
#: Scripts that are written without blanks between words; two of their characters count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")
#: A paragraph of at least LONG words is judged by itself, GOOD and BAD being shares of stop words.
LONG, GOOD, BAD, LINKED = 15, 0.2, 0.08, 0.4


@dataclass
class Block:
    """Text between two block-level tags, with the words in links, the region it stands in and whether it is a heading."""

    text: str
    linked: int
    aside: bool
    main: bool
    heading: bool


def _names_aside(mark: str) -> bool:
    """Whether a class, id or role is that of a region beside the article."""
    parts = re.split("[^a-z]+", mark)
    return "".join(parts) in ASIDE_WORDS or any(part in ASIDE_PARTS and before not in UNLESS for before, part in zip(["", *parts], parts))


class _Blocks(HTMLParser):
    """Collects the blocks of a page; tags may be left open or closed out of turn."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool]] = []
        self.depth: Counter[str] = Counter()
        self.asides = 0
        self.declared = False
        self.said: list[str] = []
        self.linked = 0

    def finish(self) -> None:
        text = " ".join("".join(self.said).split())
        if text:
            main, heading = (any(self.depth[t] for t in tags) for tags in (MAIN_TAGS, HEADINGS))
            # A heading in the header of an article is its title.
            aside = self.asides > 0 and not (main and heading and all(name == "header" for name, out in self.open if out))
            self.blocks.append(Block(text, self.linked, aside, main, heading))
        self.said, self.linked = [], 0

    def end_before(self, tag: str) -> None:
        """Close what a new ``tag`` ends without an end tag: a paragraph, or the item before."""
        ended, within = SIBLINGS.get(tag, ("p", "td th caption button"))
        for name, _ in reversed(self.open):
            if name in ended.split():
                return self.handle_endtag(name)
            if name in within.split():
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.finish()
            if self.depth["p"] or tag in SIBLINGS:
                self.end_before(tag)
        elif tag == "br":
            self.said.append(" ")
        if tag in VOID_TAGS:
            return
        marks = [m for k, v in attrs if k in ("class", "id", "role") for m in (v or "").lower().split()]
        aside = tag in ASIDE_TAGS or (tag not in ("html", "body") and tag in BLOCK_TAGS and any(map(_names_aside, marks)))
        if aside and tag not in BLOCK_TAGS:
            self.finish()
        self.open.append((tag, aside))
        self.depth[tag] += 1
        self.asides += aside
        if tag == "main" or (tag == "article" and not self.declared):
            # No class rules out what holds the article; later article tags may be comments or teasers.
            self.open = [(name, out and name in ASIDE_TAGS) for name, out in self.open]
            self.asides = sum(out for _, out in self.open)
            self.declared = self.declared or not self.asides

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in ASIDE_TAGS:
            self.finish()
        while self.depth[tag]:
            name, aside = self.open.pop()
            self.depth[name] -= 1
            self.asides -= aside
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        self.said.append(data)
        if self.depth["a"]:
            self.linked += _length(data)


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page with any text, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish()
    return parser.blocks


def _length(text: str) -> int:
    """The words of a text."""
    return len(text.split()) + len(UNSPACED.findall(text)) // 2


def _stops(text: str) -> float:
    """The share of stop words in a text."""
    tokens = text.split()
    return sum(t.strip(".,;:!?()\"'").lower() in STOP_WORDS for t in tokens) / max(1, len(tokens))


def _links(block: Block) -> bool:
    """Whether too much of a block is linked for a text."""
    return block.linked > LINKED * _length(block.text)


def _decided(block: Block, declared: bool, listed: bool, known: bool) -> bool | None:
    """The first pass: whether a block is main text, None if that is open.

    ``listed`` says that a block next to it in its region is mostly linked.  In a declared
    article a single linked line may be part of the text, but several are a menu.  Where the
    page's language is not ``known``, stop words say nothing, and long blocks are text.
    """
    if block.aside or (declared and not block.main):
        return False
    long, stops = _length(block.text) >= LONG, _stops(block.text)
    if long and (stops >= GOOD or not known) and not _links(block):
        return True
    if _links(block) and (listed or not declared or long):
        return False
    if not declared and long and stops < BAD:
        return False
    return None


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Where a page declares its article, blocks elsewhere are out, and blocks in it are only
    compared with each other, so that short paragraphs of an article stay.  Lists of links in it are out.
    """
    blocks = blocks_of(html or "")
    declared = any(b.main and not b.aside for b in blocks)
    near = [i for i, b in enumerate(blocks) if not declared or (b.main and not b.aside)]
    linked = [_links(blocks[i]) for i in near]
    listed = {i for n, i in enumerate(near) if any(linked[max(n - 1, 0) : n] + linked[n + 1 : n + 2])}
    known = _stops(" ".join(blocks[i].text for i in near if not _links(blocks[i]))) >= BAD
    labels = [_decided(b, declared, i in listed, known) for i, b in enumerate(blocks)]
    before: dict[int, tuple[int, bool]] = {}
    after: dict[int, tuple[int, bool]] = {}
    for order, seen in ((near, before), (near[::-1], after)):
        last = None
        for i in order:
            if labels[i] is not None:
                last = (i, labels[i])
            elif last:
                seen[i] = last
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            ways = (after,) if block.heading and i in after else (before, after)
            sides = [(abs(i - j), not good, good) for j, good in (seen[i] for seen in ways if i in seen)]
            label = min(sides)[2] if sides else declared
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def page_text(html: Column) -> Column:
    """:func:`main_text` of each page; NULL and empty pages give the empty text."""

    @F.pandas_udf("string")
    def column(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return column(F.coalesce(html, F.lit("")))
