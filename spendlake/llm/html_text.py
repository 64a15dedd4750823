"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text at block-level tags. The first pass decides the
clear cases: what lies in menus, page headers, footers, sidebars, notices, adverts,
forms or comments goes, and so do blocks made of links; long blocks and blocks with
many stop words stay. In the second pass every undecided short block takes the label
of the nearest decided block, where blocks of the same section count as nearer, and a
heading looks forward first. Where the first pass finds no text, as in languages whose stop words are not
listed, length alone decides; and a page with text outside menus and the like never comes out empty.

Words are counted by white space, and by characters in scripts written without it. Within an article a
linked block counts as text if the list or section around it does, or if it stands alone between text.

Names such as "sidebar", and forms, tell little by themselves, as they also stand on
wrappers of whole pages. They do not count on what holds the article.

Markup may be broken: tags that are never closed end with their section. Null, empty
and text-free pages have the empty text. Pages are read whole, in one pass of one
linear pattern.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read

#: Comments, declarations and code; what is not closed goes on to the end of the page.
_SKIPPED = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTES = r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)"
#: Other elements whose content is never text of the page.
_UNSEEN = re.compile(
    r"<(/?)(noscript|template|svg|math|iframe|object|textarea|select|title|canvas|video|audio)"
    rf"(?=[\s/>]){_ATTRIBUTES}>", re.I)
#: A tag, also one with a quote that is never closed.
_TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)(?:{_ATTRIBUTES}>|([^>]*)>)")

#: Tags that stay inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks and are tracked.
_SECTIONS = frozenset("article aside body div dialog fieldset footer form header main menu nav ol "
                      "section table ul".split())
_ASIDE = frozenset("aside button dialog fieldset footer menu nav".split())
#: Words in class, id or role that mark sections beside the article.
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|"
    r"disqus|footer|gdpr|legal|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pager|pagination|popup|promo\w*|recommend\w*|related|repl(?:y|ies)|respond|search|shar(?:e|ing)|"
    r"sidebar|signup|social|sponsor\w*|subscri\w*|toolbar|widgets?)(?![a-z])", re.I)
#: Names of what follows an article and can be longer than it.
_AFTER_NAMES = re.compile(r"comment|disqus|recommend|related|repl(?:y|ies)|respond", re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Characters of scripts without spaces between words, by how many make a word.
_UNSPACED = {2: re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"),
             5: re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")}

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it not of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux avec ce dans des du elle en est et il la le les par pas pour que qui sur un une "
    "al con de del el es las lo los no para por que se su una y".split())

LONG_WORDS = 25
STOP_SHARE = 0.25
LEAST_WORDS = 8
LINK_SHARE = 0.5


@dataclass
class Block:
    """A run of text: its words, how many are linked, and where it lies."""
    text: str
    words: int
    linked: int
    section: int
    aside: bool
    heading: bool
    in_article: bool


@dataclass
class Holder:
    """A section marked by its name or as a form, or an article: its sections and blocks."""
    section: int
    first: int
    marks: int
    article: bool
    marked: bool
    follows: bool
    last_section: int = 0
    end: int = 0


def _count(text: str) -> int:
    """The number of words in a text, estimated where they aren't separated."""
    words = len(text.split())
    if not text.isascii():
        words = max(words, *(len(letters.findall(text)) // n for n, letters in _UNSPACED.items()))
    return words


def _names(attributes: str) -> tuple[str, bool]:
    """An element's class, id and role, names in capitals split up, and whether it is hidden."""
    named, hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            named.append(_CAPITAL.sub("-", value))
        hidden = hidden or name == "hidden" or (name == "style" and bool(_UNSEEN_STYLE.search(value)))
    return " ".join(named), hidden


def _judge_marks(found: list[Block], holders: list[Holder]) -> None:
    """Put blocks aside that lie in marked sections, but for sections that hold the article.

    The article is the article or main element with the fewest marks around it and then the most
    text, or, if there is none, most of the text in long blocks.
    """
    free = [0 if b.aside or b.linked > LINK_SHARE * b.words else b.words for b in found]
    text = [0, *accumulate(free)]
    long = [0, *accumulate(n if n >= LONG_WORDS else 0 for n in free)]
    articles = [h for h in holders if h.article and text[h.end] > text[h.first]]
    article = min(articles, key=lambda h: (h.marks, text[h.first] - text[h.end], -h.section), default=None)
    aside_to = at = 0
    before = False  # whether a long block that stays has come
    for holder in holders:
        if not holder.marked:
            continue
        while at < holder.first:
            before = before or (at >= aside_to and free[at] >= LONG_WORDS)
            at += 1
        if article:
            holds = holder.section <= article.section <= holder.last_section
        else:
            holds = 2 * (long[holder.end] - long[holder.first]) > long[-1]
        if holds and not (before and holder.follows):
            continue
        for i in range(max(aside_to, holder.first), holder.end):
            found[i].aside = True
        aside_to = max(aside_to, holder.end)


def _seen(page: str) -> str:
    """The page without unseen elements. One that is never closed ends at its own tag."""
    page = _SKIPPED.sub(" ", page)
    opened: dict[str, list[int]] = {}
    hidden: list[tuple[int, int]] = []
    for tag in _UNSEEN.finditer(page):
        name = tag[2].lower()
        starts = opened.setdefault(name, [])
        if not tag[1]:
            if not (name in ("svg", "math") and tag[3].endswith("/")):
                starts.append(tag.start())
        elif starts:
            hidden.append((starts.pop(), tag.end()))
    parts, at = [], 0
    for start, end in sorted(hidden):
        if start >= at:
            parts.append(page[at:start])
        at = max(at, end)
    return " ".join([*parts, page[at:]])


def blocks(page: str) -> list[Block]:
    """The page's blocks in order."""
    page = _seen(page)
    found: list[Block] = []
    # Open sections: (tag, number, whether it is beside the article, whether it is in one, marks, holder).
    open_ = [("", 0, False, False, 0, None)]
    holders: list[Holder] = []
    parts: list[tuple[str, bool]] = []
    state = {"heading": False, "links": 0}
    at = number = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = sum(_count(t) for t, in_link in parts if in_link)
            _, section, aside, in_article, _, _ = open_[-1]
            found.append(Block(text, _count(text), linked, section, aside,
                               state["heading"], in_article))
        parts.clear()

    def leave(depth: int) -> None:
        for *_, holder in open_[depth:]:
            if holder:
                holder.last_section, holder.end = number, len(found)
        del open_[depth:]

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append((page[at:tag.start()], state["links"] > 0))
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3] or tag[4]
        if name == "a":
            state["links"] = 0 if closing else 1
        elif name == "br":
            parts.append((" ", False))
        if name in INLINE:
            continue
        close()
        state["links"] = 0
        state["heading"] = not closing and len(name) == 2 and name[0] == "h" and name[1] in "123456"
        if name not in _SECTIONS and name not in _ASIDE:
            continue
        if not closing:
            number += 1
            _, _, aside, in_article, marks, _ = open_[-1]
            named, hidden = _names(attributes) if attributes else ("", False)
            aside = aside or name in _ASIDE or (name == "header" and not in_article) or hidden
            marked = name == "form" or (name != "body" and bool(_ASIDE_NAMES.search(named)))
            article = name in ("article", "main")
            marks += marked
            holder = None
            if marked or article:
                holder = Holder(number, len(found), marks, article, marked, bool(_AFTER_NAMES.search(named)))
                holders.append(holder)
            open_.append((name, number, aside, in_article or article, marks, holder))
        else:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == name:
                    leave(depth)
                    break
    parts.append((page[at:], state["links"] > 0))
    close()
    leave(1)
    _judge_marks(found, holders)
    return found


def _links(found: list[Block]) -> list[bool]:
    """Which blocks are links rather than text."""
    linked = [b.linked > LINK_SHARE * b.words for b in found]
    if not any(n and b.in_article for n, b in zip(linked, found)):
        return linked
    around: dict[int, list[int]] = {}
    for b in found:
        total = around.setdefault(b.section, [0, 0])
        total[0] += b.linked
        total[1] += b.words

    def text(i: int) -> bool:
        return 0 <= i < len(found) and found[i].in_article and not found[i].aside and not linked[i]

    return [n and not (b.in_article and (around[b.section][0] <= LINK_SHARE * around[b.section][1]
                                         or (text(i - 1) and text(i + 1))))
            for i, (n, b) in enumerate(zip(linked, found))]


def first_pass(block: Block, links: bool) -> bool | None:
    """Whether a block belongs to the article, or None if it is too short to tell."""
    if block.aside or links:
        return False
    if block.words >= LONG_WORDS:
        return True
    stops = sum(word.strip(".,;:!?").lower() in STOP_WORDS for word in block.text.split())
    if block.words >= LEAST_WORDS and stops >= STOP_SHARE * block.words and not block.heading:
        return True
    return None


def _nearest(labels: list[bool | None], sections: list[int]) -> tuple[list, list]:
    """For each block the label before it, and its distance; a change of section adds to it."""
    near, far = [], []
    label, distance = None, 0
    for i, own in enumerate(labels):
        distance += 1 if i and sections[i] == sections[i - 1] else len(labels)
        near.append(label)
        far.append(distance)
        if own is not None:
            label, distance = own, 0
    return near, far


def main_text(page: str | None) -> str:
    """The article's blocks, one per line."""
    if not page:
        return ""
    found = blocks(page)
    links = _links(found)
    labels = [first_pass(b, n) for b, n in zip(found, links)]
    if True not in labels:
        labels = [True if label is None and b.words >= LEAST_WORDS and not b.heading else label
                  for label, b in zip(labels, found)]
    sections = [b.section for b in found]
    before, since = _nearest(labels, sections)
    after, until = (x[::-1] for x in _nearest(labels[::-1], sections[::-1]))
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label is None:
            forward = after[i] is not None and (
                before[i] is None or until[i] < since[i] or (until[i] == since[i] and block.heading))
            label = after[i] if forward else before[i]
            # A page or article of short blocks only has nothing to go by but its markup.
            if label is None or (not label and block.in_article
                                 and min(since[i], until[i]) >= len(found)):
                label = True
        if label:
            kept.append(block.text)
    return "\n".join(kept or [b.text for b, n in zip(found, links) if not (b.aside or n)])


def extract(page: Column) -> Column:
    """The main text of an html column."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return texts(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return (pages.withColumn("text", extract(F.col("html")))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
