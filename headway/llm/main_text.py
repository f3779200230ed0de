"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines of text, one for each block. Tags and names of
elements tell menus, adverts and other furniture, but not against the text: an
element that holds most of the page is no furniture, and an article that is marked
counts only if no larger text stands beside it. Without such an article, text
lengths are summed over a sliding window of lines. They surge where the article
begins and dive where it ends, and all text between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Lines that the sliding window spans, and the characters in it from which on it is inside an article.
WINDOW_LINES = 3
SURGE_CHARS = 40
# Characters that make a text long enough to speak against a tag or name.
LONG_CHARS = 200

# Elements whose content is no text of the page. What a head may hold is among
# them, so it needs no end tag: its first other element or text is the page's.
_HIDDEN = "script style noscript template svg math iframe object canvas title select textarea".split()
# Elements that stand around an article.
_FURNITURE = frozenset("nav header footer aside form menu dialog button".split())
# Elements that don't end a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that never hold others.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in classes, ids and roles that name reader comments and other furniture.
_COMMENT_NAMES = frozenset("comment comments disqus replies".split())
_FURNITURE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Words that end only names of furniture, whatever comes before.
_SURE_ENDS = frozenset("ad ads comments footer nav sidebar".split())
# Words beside them in compound names: what the furniture belongs to, and its part, holder or place.
_OWNERS = frozenset("article blog main page post site story".split())
_HOLDERS = frozenset(
    "area articles bar block body bottom box button buttons container content form group icons inner item items label left "
    "link links list media message mobile overlay panel posts primary respond right row secondary section signup slot "
    "sticky stories text thread top unit wrap wrapper".split()
)
# What may stand between the links of a menu.
_SEPARATORS = " \t\r\n\f\xa0|/\\>»·•-–—,"
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>" + "|".join(_HIDDEN) + r")\b[^>]*(?<!/)>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!?][^>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Line:
    """One block of text, the innermost furniture around it (or None), whether it
    stands in a marked article or a first-level heading, and how much of it is
    outside links."""

    text: str
    furniture: int | None
    article: bool
    heading: bool
    plain: int


@dataclass
class Furniture:
    """An element that looks like furniture, by its tag or names, and the one around it."""

    around: int | None
    form: bool
    comments: bool


@dataclass
class Page:
    """A page's lines and furniture in order, and whether it marks an article outside all furniture."""

    lines: list[Line]
    furniture: list[Furniture]
    marks_article: bool


def _furniture_word(rest: str) -> str | None:
    """The word by which an element's names call it furniture. In a compound name
    every other word must tell its owner or holder, so ``share-buttons`` is
    furniture, and ``share-price`` and ``search-page`` aren't."""
    for found in _NAMES.finditer(rest):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            *first, last = re.split("[-_]+", name.strip("-_"))
            word = next((one for one in (*first, last) if one in _FURNITURE_NAMES), None)
            told = all(one in _FURNITURE_NAMES | _OWNERS | _HOLDERS for one in first)
            if word and (last in _SURE_ENDS or (told and (last in _FURNITURE_NAMES | _HOLDERS or last.isdigit()))):
                return word
            if name in ("header", "page-header", "site-header"):
                return name
    return None


def read_page(html: str) -> Page:
    """The blocks of a page in order, with references decoded and white space
    turned into single spaces. Unclosed and misplaced tags are tolerated."""
    page = Page([], [], False)
    open_elements: list[tuple[str, int | None, bool]] = []
    inside: int | None = None
    paragraph: int | None = None
    article = heading = in_link = False
    parts: list[str] = []
    plain = 0

    def end_line() -> None:
        nonlocal plain
        text = " ".join("".join(parts).split())
        if text:
            page.lines.append(Line(text, inside if paragraph is None else paragraph, article, heading, min(plain, len(text))))
        parts.clear()
        plain = 0

    def add(raw: str) -> None:
        nonlocal plain
        if raw:
            text = unescape(raw)
            parts.append(text)
            plain += len(text) if not in_link and text.strip(_SEPARATORS) else 0

    def furniture(tag: str, rest: str) -> int | None:
        """The element's place among the furniture, if it looks like some."""
        word = None if tag in ("html", "head", "body", "article", "main") and not article else _furniture_word(rest)
        if word or (tag in _FURNITURE and not (tag == "header" and article)):
            page.furniture.append(Furniture(inside, tag == "form" and not word, word in _COMMENT_NAMES))
            return len(page.furniture) - 1
        return inside

    place = 0
    for found in _PART.finditer(html):
        add(html[place : found.start()])
        place = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found["close"]
        if tag in _INLINE and (found["close"] or not _furniture_word(found["rest"])):
            if not (found["close"] and any(one[0] == tag for one in open_elements)):
                continue
        end_line()
        if tag not in _VOID:
            paragraph = None
        if tag == "h1":
            heading = not found["close"]
        if found["close"]:
            names = [one[0] for one in open_elements]
            if tag in names:
                outermost = len(names) - 1 - names[::-1].index(tag)
                _, inside, article = open_elements[outermost]
                del open_elements[outermost:]
        elif tag == "p":
            paragraph = furniture(tag, found["rest"])
        elif tag not in _VOID and not found["rest"].endswith("/"):
            open_elements.append((tag, inside, article))
            inside = furniture(tag, found["rest"])
            if tag in ("article", "main"):
                article = True
                page.marks_article = page.marks_article or inside is None
    add(html[place:])
    end_line()
    return page


def content_lines(page: Page) -> list[Line]:
    """The lines outside furniture.

    An element that holds most of the page's text is taken for its body, unless
    an article is marked elsewhere: a form if all other text is less, anything else
    but reader comments if its text is long and more than half of all."""
    held = Counter[int | None]()
    for line in page.lines:
        held[line.furniture] += line.plain
    total = held.total()
    hidden = [True] * len(page.furniture)
    for k in reversed(range(len(hidden))):
        one = page.furniture[k]
        most = held[k] > held[None] if one.form else held[k] >= LONG_CHARS and 2 * held[k] > total and not one.comments
        if most and not page.marks_article:
            hidden[k] = False
            held[one.around] += held[k]
    for k, one in enumerate(page.furniture):
        hidden[k] = hidden[k] or (one.around is not None and hidden[one.around])
    return [line for line in page.lines if line.furniture is None or not hidden[line.furniture]]


def between_surge_and_dive(lines: list[Line]) -> list[Line]:
    """The lines from the first to the last window that holds as much text as an
    article does; on a page with little text, a quarter of its fullest window. A
    first-level heading before the surge belongs to the article."""
    if not lines:
        return []
    lengths = np.array([len(line.text) for line in lines])
    sums = np.convolve(lengths, np.ones(WINDOW_LINES, dtype=int))
    full = np.flatnonzero(sums >= min(SURGE_CHARS, sums.max() / 4))
    headings = [k for k in range(full[0] + 1) if lines[k].heading]
    start = headings[-1] if headings else max(full[0] - WINDOW_LINES + 1, 0)
    return lines[start : full[-1] + 1]


def main_text(html: str | None) -> str:
    """The article of a page as one text, its blocks joined by spaces."""
    content = content_lines(read_page(html or ""))
    marked = [line for line in content if line.article]
    found = between_surge_and_dive([line for line in content if line.article or line.plain])
    beside = sum(len(line.text) for line in found if not line.article)
    if marked and beside < max(LONG_CHARS, sum(len(line.text) for line in marked)):
        found = marked
    return " ".join(line.text for line in found)


def extract_main_text(
    pages: DataFrame, key_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html"
) -> DataFrame:
    """Per row of ``pages``: the key columns, ``text`` (the page's main text)
    and ``n_chars``, its length in code points. A page that is NULL or has no
    main text gives an empty text. Other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(len(key_cols))]
            found = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch([*batch.columns[:-1], *found], names=[*key_cols, "text", "n_chars"])

    keys = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in key_cols)
    return pages.select(*key_cols, html_col).mapInArrow(run, f"{keys}, text string, n_chars long")
