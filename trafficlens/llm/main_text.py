"""The main text of web pages: the stretch of a page where words outweigh markup.

A page is a sequence of words and tags. Words score positive and tags
negative; words in elements that hold menus, adverts and the like count
against a stretch. One linear scan finds the stretch with the largest sum,
and that stretch, with the rest of the article or division it lies in, is
the main text. The weights come
from labelled pages: those that mark their text with `article` or `main`.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements without readable text.
SILENT = frozenset("head script style noscript template title textarea select button svg iframe object form".split())
#: Names of elements, classes, ids and roles that hold no main text, unless labelled pages show otherwise.
APART = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disclaimer disqus footer header menu modal nav navbar navigation newsletter notice popup promo related search share sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
MARKUP = re.compile(
    # Outside quotes a tag ends before the next "<", so that one without an end isn't searched for to the page's end.
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe|svg)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+|[^<>]*)>|<[!?][^<>]*>""",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass(frozen=True)
class PageWeights:
    """Score of a word and of a tag, and the classes, ids and roles whose words count against a stretch."""

    word: float = 0.8
    tag: float = -2.5
    apart: frozenset[str] = APART


class Element:
    """An element of a page. What its ancestors decide is settled when it opens, so no text has to look for them again."""

    __slots__ = ("tag", "names", "parent", "article", "main", "division", "block", "words")

    def __init__(self, tag: str, names: frozenset[str], parent: Element | None = None):
        self.tag, self.names, self.parent, self.words = tag, names, parent, 0
        #: The outermost article and main element, and the nearest division and block, itself included.
        self.article = parent and parent.article or (self if tag == "article" else None)
        self.main = parent and parent.main or (self if tag == "main" else None)
        self.division = self if tag in ("div", "section", "td") else parent and parent.division
        self.block = self if tag in BLOCKS or not parent else parent.block

    @property
    def marked(self) -> Element | None:
        """The article, or else main element around."""
        return self.article or self.main

    @property
    def home(self) -> Element | None:
        """What holds a text together with its neighbours: the article, or else the nearest division."""
        return self.marked or self.division


@dataclass
class Run:
    """Text between two tags: its element, its block, and how many tags came since the run before."""

    text: str
    element: Element
    block: int
    tags_before: int
    words: int = field(init=False)

    def __post_init__(self):
        self.words = len(self.text.split())


def read_page(html: str | None) -> tuple[list[Run], list[Element]]:
    """All text of a page outside scripts, styles and comments, character references decoded; and its elements, outer ones first."""
    page, runs, at, block, tags = html or "", [], 0, 0, 0
    inside = Element("", frozenset())
    elements, still_open = [inside], Counter()

    def add(text: str) -> None:
        nonlocal tags
        if text:
            runs.append(Run(unescape(text), inside, block, tags))
            tags = 0

    def close(last: Element) -> None:
        nonlocal inside
        while inside is not last.parent:
            still_open[inside.tag] -= 1
            inside = inside.parent

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        tags += 1
        if tag == "br":
            add("\n")
        block += tag in BLOCKS
        if m[2]:
            if still_open[tag]:
                match = inside
                while match.tag != tag:
                    match = match.parent
                close(match)
        elif tag not in VOID:
            if tag in SELF_CLOSING and inside.block.tag == tag:
                close(inside.block)
            names = frozenset(re.split(r"[^a-z0-9]+", " ".join("".join(v) for v in NAMED.findall(m[4])).lower())) - {""}
            inside = Element(tag, names, inside)
            elements.append(inside)
            still_open[tag] += 1
    add(page[at:])
    for run in runs:
        run.element.words += run.words
    for e in reversed(elements[1:]):
        e.parent.words += e.words
    return runs, elements


def _frames(runs: list[Run]) -> set[Element]:
    """The article or main element with the most words, others beside it, and everything around them."""
    articles = {a for r in runs if (a := r.element.marked)}
    if not articles:
        return set()
    # Of equals the one whose text comes first, whatever order the set has.
    largest = max((r.element.marked for r in runs if r.element.marked), key=lambda a: a.words)
    frames, e = {a for a in articles if a.parent is largest.parent}, largest
    while e.parent:
        frames.add(e)
        e = e.parent
    return frames


def _apart(elements: list[Element], names_apart: frozenset[str], frames: set[Element]) -> set[Element]:
    """The elements that belong to a menu, advert or the like; an article's own headers are part of it.

    What frames the main text is judged by its tag alone, and may be a form:
    a layout's class can name the sidebar beside the text.
    """
    apart = set()
    for e in elements[1:]:
        in_article = e.parent.marked is not None
        by_tag = e.tag in APART and not (e.tag == "header" and in_article) or e.tag in SILENT and not (e.tag == "form" and e in frames)
        names = e.names - {"header"} if in_article else e.names
        by_name = names & names_apart and e.tag not in ("body", "html") and e not in frames
        if e.parent in apart or by_tag or by_name:
            apart.add(e)
    return apart


def main_text(html: str | None, weights: PageWeights) -> str:
    """The page's main text: blocks in page order, one per line; empty if the page has none."""
    runs, elements = read_page(html)
    frames = _frames(runs)
    if text := _best_stretch(runs, weights, _apart(elements, weights.apart, frames)):
        return text
    # Without a marked article, what holds most of the page's words may frame its text too.
    most = {e for e in elements[1:] if 2 * e.words > elements[0].words}
    return _best_stretch(runs, weights, _apart(elements, weights.apart, frames | most)) if most - frames else ""


def _best_stretch(runs: list[Run], weights: PageWeights, apart: set[Element]) -> str:
    best = total = 0.0
    start = first = last = 0
    for k, run in enumerate(runs):
        total += weights.tag * run.tags_before
        if total <= 0:
            total, start = 0.0, k
        total += run.words * (-weights.word if run.element in apart else weights.word)
        if total > best:
            best, first, last = total, start, k
    if not best:
        return ""
    # A short heading or last line scores less than its tags; the article or division around tells that it belongs.
    homes = {home for r in runs[first : last + 1] if r.element not in apart and (home := r.element.home)}
    kept = [r for k, r in enumerate(runs) if r.element not in apart and (r.element.home in homes or first <= k <= last)]
    blocks: dict[int, list[str]] = {}
    for run in kept:
        blocks.setdefault(run.block, []).append(run.text)
    return "\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def page_counts(html: str | None) -> Counter:
    """Words and tags in and out of the marked text of one page, and words by element name; empty without a mark."""
    (runs, elements), counts = read_page(html), Counter()
    if not any(r.element.marked for r in runs):
        return counts
    apart = _apart(elements, APART, _frames(runs))
    own: dict[Element, Counter] = {e: Counter() for e in elements}
    for run in runs:
        inside = run.element.marked is not None and run.element not in apart
        counts["words", inside] += run.words
        counts["tags", inside] += run.tags_before
        own[run.element][inside] += run.words
    for e in reversed(elements[1:]):
        own[e.parent].update(own[e])
    # Words within two elements of one name, one inside the other, count once.
    path, open_names = [elements[0]], Counter()
    for e in elements[1:]:
        while path[-1] is not e.parent:
            open_names.subtract(path.pop().names)
        for name in e.names:
            if not open_names[name]:
                for inside, words in own[e].items():
                    counts[name, inside] += words
        open_names.update(e.names)
        path.append(e)
    return counts


def fit_weights(counts: Counter) -> PageWeights:
    """Log-likelihood ratios of words and tags, and element names by where labelled pages have their words."""
    if not counts["words", True]:
        return PageWeights()
    share = {inside: (counts["words", inside] + 10) / (counts["words", inside] + counts["tags", inside] + 20) for inside in (True, False)}
    word, tag = log(share[True] / share[False]), log((1 - share[True]) / (1 - share[False]))
    names = {n for n, _ in counts} - {"words", "tags"}
    learned = {n for n in names if counts[n, False] >= 50 and counts[n, True] < 0.02 * counts[n, False]}
    main = {n for n in APART if counts[n, True] >= 50 and counts[n, False] < 0.02 * counts[n, True]}
    return PageWeights(max(word, 0.1), min(tag, -0.1), (APART | learned) - main)


def _is_marked(html: Column) -> Column:
    """Whether the page has an article or main element outside comments, scripts and the like."""
    mark = F.lit(r"(?i)<(?:article|main)[\s/>]")
    hidden = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\z)"
    return F.rlike(html, mark) & F.rlike(F.regexp_replace(html, hidden, ""), mark)


def train(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html", max_pages: int = 2000) -> PageWeights:
    """Fit on at most `max_pages` pages that mark their text, those with the smallest id hashes."""
    marked = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).where(_is_marked(F.col("html")))
    ids = marked.select("id").where("id IS NOT NULL").distinct().orderBy(F.xxhash64("id"), "id").limit(max_pages)

    @F.arrow_udf("array<struct<name:string,inside:boolean,n:long>>")
    def counted(htmls: pa.Array) -> pa.Array:
        item = pa.struct([("name", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
        return pa.array([[{"name": name, "inside": inside, "n": n} for (name, inside), n in page_counts(h.as_py()).items()] for h in htmls], pa.list_(item))

    sample = marked.join(F.broadcast(ids), "id")
    rows = sample.select(F.explode(counted("html")).alias("c")).groupBy("c.name", "c.inside").agg(F.sum("c.n").alias("n"))
    # Class names are as many as the sampled pages have, at most.
    return fit_weights(Counter({(r["name"], r["inside"]): r["n"] for r in rows.collect()}))


def extract_main_text(html: Column | str, weights: PageWeights) -> Column:
    """Main text of each whole page; null counts as an empty page."""

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), weights) for h in htmls], pa.string())

    return extract(html)
