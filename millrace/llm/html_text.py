"""Main text of web pages: the contiguous region with the best score.

A page is read as a row of words and tags. Words score positive and tags negative, and one linear scan
finds the region whose sum is largest. What a tag costs is learned from labelled pages: those that mark
their main text with an ``article`` or ``main`` element. Tags that stand around such elements, like the
links and list items of menus, cost many words, tags that stand in them next to nothing. So the scan also
finds the main text of pages that mark nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape
from typing import Iterable, Iterator, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.sampling import hashed_sample
from millrace.session import ship_package
from millrace.sources.tables import read_table

#: Pages among which the labelled ones are used to fit the weights.
FIT_PAGES = 2000
#: Words that a tag costs for each unit of log odds of standing outside the main text.
WORDS_PER_LOG_ODDS = 2.0
LEAST_COST = 0.01
#: Words that a border of marked text costs.
BORDER_COST = 60.0
#: Words that an element outside marked text costs besides, if only part of a name speaks against it.
NAMED_COST = 10.0

MARKED = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that never hold main text, with all that is in them.
LEFT_OUT = set("head nav header footer aside form button select dialog iframe object svg canvas menu".split())
#: Parts of class, id and role names that say the same of any element.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice "
    "popup modal newsletter subscribe sidebar widget nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "header masthead footer comment comments disqus share sharing social related login signup search".split()
)
#: Parts that say nothing of what an element holds, as in ``comment-list``.
NEUTRAL_NAMES = set(
    "area bar block body bottom box button buttons card col column container content desktop fixed form global group "
    "holder icon icons inner item items left link links list main mobile outer page panel primary right row secondary "
    "section site slot sticky text thread top unit wrap wrapper".split()
)
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = {"br", "td", "th", "wbr", "img"}
#: Elements that have no end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Start tags that end an open paragraph.
ENDS_P = BLOCKS | set("header nav footer aside form dialog menu".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title)\b.*?</(?P=raw)\s*>"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Token(NamedTuple):
    """A piece of text (``tag`` is empty), or a tag with its name, ``/`` ahead of it at an element's end.

    ``marked`` ones stand in marked main text. Part of a name speaks against ``doubtful`` ones.
    """

    tag: str
    text: str
    marked: bool = False
    doubtful: bool = False


def doubts(tag: str, attributes: str) -> int:
    """2 if an element is no main text, 1 if a part of its names says so, like ``search-results``, else 0.

    A whole name speaks against an element if all its parts do or are neutral. Headings get their ids from
    their words, so these say nothing.
    """
    if tag in LEFT_OUT:
        return 2
    if tag in MARKED or tag in HEADINGS or tag in ("html", "body") or "=" not in attributes:
        return 0
    found = 0
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        parts = {part for part in re.split(r"[^a-z]+", name) if len(part) > 1}
        if not LEFT_OUT_NAMES.isdisjoint(parts):
            found = max(found, 2 if parts <= LEFT_OUT_NAMES | NEUTRAL_NAMES else 1)
    return found


def element_ends(found: list[re.Match]) -> dict[int, int]:
    """For each start tag's place in ``found``, the first place after its element.

    An element without an end tag ends with its parent, and ``p`` and ``li`` also where HTML implies it.
    Elements that nothing ends are missing.
    """
    ends, open_tags, count = {}, [], Counter()

    def close(tag: str, at: int) -> None:
        while count[tag]:
            name, start = open_tags.pop()
            count[name] -= 1
            ends[start] = at
            if name == tag:
                break

    for i, m in enumerate(found):
        tag = (m["tag"] or "").lower()
        if m["end"]:
            if count[tag]:
                start = next(s for name, s in reversed(open_tags) if name == tag)
                close(tag, i)
                ends[start] = i + 1
        elif tag and tag not in VOID:
            if tag in ENDS_P and open_tags and open_tags[-1][0] == "p":
                close("p", i)
            if tag == "li" and count["li"] and next((name for name, _ in reversed(open_tags) if name in ("li", "ul", "ol", "menu")), "") == "li":
                close("li", i)
            open_tags.append((tag, i))
            count[tag] += 1
    return ends


def tokens(html: str | None, whole: bool = False) -> Iterator[Token]:
    """The page's texts and tags in order, without the elements that are left out.

    If nothing ends such an element, only its start tag is ignored. If ``whole``, they come too, but not as marked.
    """
    found = list(_TOKEN.finditer(html or ""))
    ends, skip_to, marked_to = element_ends(found), 0, 0
    for i, m in enumerate(found):
        tag = (m["tag"] or "").lower()
        doubt = doubts(tag, m["attributes"]) if tag and not m["end"] and i >= skip_to else 0
        if doubt == 2:
            skip_to = ends.get(i, 0)
        if (i < skip_to or doubt == 2) and not whole:
            continue
        if tag in MARKED and not m["end"] and i >= skip_to:
            marked_to = max(marked_to, ends.get(i, len(found)))
        marked = skip_to <= i < marked_to and doubt < 2
        if m["text"] is not None:
            yield Token("", m["text"], marked)
        elif tag:
            yield Token("/" * bool(m["end"]) + tag, "", marked, doubt == 1)


def count_tags(html: str | None) -> Counter:
    """Tags of a labelled page as (tag, inside its main text?), and the page itself as an empty tag; nothing for others."""
    counts = Counter((t.tag, t.marked) for t in tokens(html, whole=True) if t.tag and t.tag.lstrip("/") not in MARKED)
    labelled = any(t.tag in MARKED and t.marked for t in tokens(html))
    return counts + Counter({("", True): 1}) if labelled else Counter()


def fit_tag_costs(pages: DataFrame, fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """What each tag costs in words, from the labelled ones of ``fit_pages`` pages, chosen by a hash of ``html``."""
    ship_package(pages.sparkSession)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = sum((count_tags(html) for html in batch["html"]), Counter())
            yield pd.DataFrame([(*k, n) for k, n in total.items()], columns=["tag", "inside", "n"])

    sample = hashed_sample(pages.select("html"), "html", fit_pages)
    counts = sample.mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n")))
    )
    counts = {tag: (inside, outside) for tag, inside, outside in counts.collect()}
    # As if each page had one more of every tag in its main text and one outside: rare tags say little.
    n_pages, _ = counts.pop("", (0, 0))
    costs = {
        tag: max(LEAST_COST, WORDS_PER_LOG_ODDS * math.log((outside + n_pages) / (inside + n_pages)))
        for tag, (inside, outside) in counts.items()
    }
    return costs | {slash + tag: BORDER_COST for tag in MARKED for slash in ("", "/")}


def score(token: Token, costs: dict[str, float]) -> float:
    """Words of a text, or what a tag costs."""
    if not token.tag:
        return len(token.text.split())
    if token.marked and token.tag.lstrip("/") not in MARKED:
        return -LEAST_COST
    return -costs.get(token.tag, LEAST_COST) - NAMED_COST * token.doubtful


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the largest sum; the first and longest of equals."""
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    return best_range


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The page's main text: blocks in page order, an empty line between them.

    Character references are decoded, and white space in a block becomes one space. NULL, empty pages
    and pages without text give the empty text.
    """
    row = list(tokens(html))
    start, end = best_region(score(token, costs) for token in row)
    pieces = []
    for tag, text, *_ in row[start:end]:
        name = tag.lstrip("/")
        pieces.append("\0" if name in BLOCKS else " " if name in SPACES else text.replace("\0", " "))
    blocks = (" ".join(unescape(block).split()) for block in "".join(pieces).split("\0"))
    return "\n\n".join(block for block in blocks if block)


def extract_text(html: Column, costs: dict[str, float]) -> Column:
    """``main_text`` of each page of a column."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, costs) for page in pages], dtype=object)

    return of(html)


def page_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    pages = read_table(spark, warehouse, "pages")
    costs = fit_tag_costs(pages)
    texts = pages.select("page_id", "url", extract_text(F.col("html"), costs).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
