"""Quality rules for text, from one table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text; nothing leaves the
JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from have in is it of on or that the this to was with "
    "als auch auf aus das dem den der des die ein eine es ist mit nicht sich sie und von zu "
    "au avec dans de des du elle en est et la le les ne pas par pour que qui sur un une "
    "con del el ella es la las lo los no para por que se su un una y"
)


@dataclass(frozen=True)
class Rule:
    """A text passes when measure / per lies between `least` and `most`; either may be open."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols_per_word", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", least=2),
    Rule("stop_word_share", "n_stop_words", per="n_words", least=0.06),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
)
#: Texts with fewer words, or a larger share of words in repeated three-word windows, fail outright.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute `value` once and hand it to an expression that reads it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more, the first one included."""

    def covered(windows: Column) -> Column:
        numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _once(numbered, lambda s: _once(_positions(s), _covered_words))

    def _positions(s: Column) -> Column:
        beside = lambda k: F.coalesce(F.get(s, k)["h"], F.lit(None))
        twice = F.filter(s, lambda x, k: F.coalesce(beside(k - 1) == x["h"], F.lit(False)) | F.coalesce(beside(k + 1) == x["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def _covered_words(at: Column) -> Column:
        # A window adds three words, less those it shares with the next repeated window.
        added = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(3)), F.lit(3)))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    any_twice = lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))
    return F.when(F.size(words) < 4, 0).otherwise(_once(hashed, any_twice))


def text_measures(text: Column) -> Column:
    """Struct of all measures of a whole text; null counts as empty.

    Words run between ASCII white space. Lines end at line feeds; only lines
    with a word count. Characters are code points.
    """
    blank = F.lit(" \t\n\x0b\f\r")
    stop_words = sorted(set(STOP_WORDS.split()))

    def measured(text: Column, words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))).cast("long").alias("n_stop_words"),
        )

    words = lambda t: F.filter(F.split(t, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = lambda t: F.filter(F.split(t, "\n"), lambda line: F.btrim(line, blank) != "")
    return _once(F.coalesce(text, F.lit("")), lambda t: _once(words(t), lambda w: _once(lines(t), lambda n: measured(t, w, n))))


def passes(measures: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where the measures in the struct column meet every rule; a share of nothing is 0."""

    def meets(rule: Rule) -> Column:
        value = F.col(f"{measures}.{rule.measure}").cast("double")
        if rule.per:
            value = value / F.greatest(F.col(f"{measures}.{rule.per}"), F.lit(1))
        return (F.lit(True) if rule.least is None else value >= rule.least) & (F.lit(True) if rule.most is None else value <= rule.most)

    return reduce(lambda a, b: a & b, map(meets, rules))


def judge_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, min_words: int = MIN_WORDS, max_repeated_share: float = MAX_REPEATED_SHARE) -> DataFrame:
    """One row per document: id, measures, `base_failed` (too short or too repetitive) and `kept`."""
    measured = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.array(text_measures(F.col(text_col)))).alias("m"))
    failed = (F.col("m.n_words") < min_words) | (F.col("m.n_repeat_words") > max_repeated_share * F.col("m.n_words"))
    return measured.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", failed.alias("base_failed"), (~failed & passes("m", rules)).alias("kept"), "m.n_lines", "m.n_stop_words")
