"""Removing boilerplate lines: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

MAX_RATIO = 0.01
MIN_PAGES = 5
#: Pages count for a line only if their own text is more than this share of their long lines. Menus have none.
OWN_SHARE = 0.2
LONG_LINE_CHARS = 100
#: Lines that begin or end with as many equal characters count as versions of one line.
EDGE_CHARS = 16


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _line_parts(line: Column) -> Column:
    plain = F.btrim(line, F.lit(" \t\r"))
    edges = F.xxhash64(F.substring(plain, 1, EDGE_CHARS)).alias("head"), F.xxhash64(F.substring(plain, -EDGE_CHARS, EDGE_CHARS)).alias("tail")
    return F.struct(F.xxhash64(plain).alias("line"), *edges, F.length(plain).cast("long").alias("chars"))


def boilerplate_lines(pages: DataFrame, *, text_col: str = "text", host_col: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Rows (host, line, pages, host_pages) of lines on more than `max_ratio` of their host's pages.

    `host` and `line` are 64-bit hashes. Copies of one page count as one page,
    so a page copied many times is no boilerplate by itself. Nor is one copied
    with small edits: a page doesn't count for a line if what it has besides
    other pages' lines, and versions of them, is little beside its long lines.
    Short lines don't weigh there, so a page that is a menu and one caption
    counts. Lines on fewer than `min_pages` pages never
    count, whatever the host's size. Pages with no host form one host; null
    texts have no lines; an empty table has no boilerplate. Texts are read
    whole, however long.
    """
    pages = pages.select(F.xxhash64(host_col).alias("host"), F.col(text_col).alias("text"))
    pages = pages.select("host", F.xxhash64("text").alias("page"), F.transform(F.split("text", "\n"), _line_parts).alias("lines"))
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("host_pages"))

    def often(found: DataFrame) -> DataFrame:
        return found.where(F.col("pages") >= min_pages).join(totals, "host").where(F.col("pages") > max_ratio * F.col("host_pages"))

    places = pages.select("host", "page", F.inline("lines")).where(F.col("line") != _line_key(F.lit(""))).select("host", "page", "line", "head", "tail").distinct()
    repeated = often(places.groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages"), F.min("head").alias("head"), F.min("tail").alias("tail")))
    # Stored first: Spark then knows how small these lists are and sends them to the pages, or splits a large host.
    by_host = stored(repeated.groupBy("host").agg(*(F.collect_set(c).alias(f"{c}s_repeated") for c in ("line", "head", "tail"))), "repeated-lines")
    is_own = lambda p: ~(F.array_contains("heads_repeated", p["head"]) | F.array_contains("tails_repeated", p["tail"]))
    chars = lambda parts: F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total + p["chars"])
    long_lines = F.filter("lines", lambda p: p["chars"] >= LONG_LINE_CHARS)
    with_own_text = pages.join(by_host, "host").where(chars(F.filter("lines", is_own)) > OWN_SHARE * chars(long_lines))
    shared = F.filter(F.transform("lines", lambda p: p["line"]), lambda line: F.array_contains("lines_repeated", line))
    return often(with_own_text.select("host", "page", F.explode(shared).alias("line")).distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")))


def drop_boilerplate_lines(pages: DataFrame, *, text_col: str = "text", host_col: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The same rows and columns, with boilerplate lines taken out of the text column.

    Other lines, blank ones included, stay as they are and in order. A text
    made of boilerplate alone becomes empty; null texts stay null.
    """
    cleaned = _with_boilerplate(pages, text_col, host_col, max_ratio, min_pages)
    fields = [F.when(F.col("drop").isNull(), F.col("text")).otherwise(_without("text", "drop")).alias(c) if c == text_col else F.col("page")[c].alias(c) for c in pages.columns]
    return cleaned.select(*fields)


def cleaned_pages(pages: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per page: id, host, the text without boilerplate lines, and how many lines went."""
    kept = F.when(F.col("drop").isNull(), F.col("text")).otherwise(_without("text", "drop"))
    n_lines = lambda text: F.coalesce(F.regexp_count(text, F.lit("\n")), F.lit(0))
    cleaned = _with_boilerplate(pages, text_col, host_col, max_ratio, min_pages).select("page", "text", "drop", kept.alias("kept"))
    gone = F.when(F.col("drop").isNull(), 0).otherwise(F.size(F.filter(F.split("text", "\n"), lambda line: F.array_contains("drop", _line_key(line)))))
    return cleaned.select(F.col("page")[id_col].alias("doc_id"), F.col("page")[host_col].alias("source"), F.col("kept").alias("text"), (n_lines(F.col("text")) + F.when(F.col("text").isNull(), 0).otherwise(1)).cast("long").alias("n_lines"), F.coalesce(gone, F.lit(0)).cast("long").alias("n_dropped"))


def _with_boilerplate(pages: DataFrame, text_col: str, host_col: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Columns page (the whole row), text, and drop: the line hashes to leave out, null if there are none.

    A host has at most (mean lines per page) / max_ratio such lines, so its list is short.
    """
    found = boilerplate_lines(pages, text_col=text_col, host_col=host_col, max_ratio=max_ratio, min_pages=min_pages)
    by_host = stored(found.groupBy("host").agg(F.collect_list("line").alias("drop")), "boilerplate-lines")
    rows = pages.select(F.struct("*").alias("page"), F.col(text_col).alias("text"), F.xxhash64(host_col).alias("host"))
    return rows.join(by_host, "host", "left")


def _without(text: str, drop: str) -> Column:
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(drop, _line_key(line))), "\n")
