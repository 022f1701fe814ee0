"""Line dedup, quality rules, toxicity, personal data and decontamination, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trafficlens.llm import decontamination, line_dedup, personal_data, quality_rules, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, host string, row string, size long"


def docs(spark, rows):
    """Documents with a few more columns, named as the operators' own."""
    return spark.createDataFrame([(i, t, "en", s, 0, "h", "r", 7) for i, t, s in rows], DOCS)


def words(start, n):
    return " ".join(f"w{k}" for k in range(start, start + n))


def test_boilerplate_lines_go_from_their_own_site_only(spark):
    rows = [(i, f"Share this page \nown line {i}\n\nlast {i}", "a") for i in range(10)] + [(100 + i, f"other {i}", "b") for i in range(9)]
    rows += [(200, "Share this page\nx", "b"), (201, None, "a"), (202, "", "a"), (203, "Share this page", None), (None, "own\n", "b")]
    out = line_dedup.drop_boilerplate_lines(docs(spark, rows), max_ratio=0.5)
    assert out.columns == docs(spark, rows).columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert len(texts) == len(rows)
    assert texts[3] == "own line 3\n\nlast 3" and texts[200] == "Share this page\nx"
    assert texts[201] is None and texts[202] == "" and texts[203] == "Share this page" and texts[None] == "own\n"


def test_copies_of_one_page_are_no_boilerplate(spark):
    rows = [(i, "the same page\nagain", "a") for i in range(50)] + [(100 + i, f"own {i}", "a") for i in range(50)]
    assert line_dedup.boilerplate_lines(docs(spark, rows), max_ratio=0.05).count() == 0


def test_copies_with_one_word_edits_keep_their_text(spark):
    page = [words(100 * k, 12) for k in range(12)]
    rows = [(i, f"Share this page\n{words(5000 + 40 * i, 20)}\n{words(5020 + 40 * i, 20)}", "a") for i in range(200)]
    for i in range(100):  # a third of all rows
        edited = [line.split() for line in page]
        edited[i % 12][i // 12] = f"edit{i}"
        rows.append((1000 + i, "\n".join(["Share this page", *map(" ".join, edited)]), "a"))
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs(spark, rows)).collect()}
    assert out == {i: text.removeprefix("Share this page\n") for i, text, _ in rows}


def test_menus_go_from_pages_that_hold_little_else(spark):
    menu = [f"Menu entry number {k} of our site" for k in range(20)]
    rows = [(i, "\n".join([*menu[:10], f"caption {i}", *menu[10:]]), "a") for i in range(1000)]
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs(spark, rows)).collect()} == {i: f"caption {i}" for i, _, _ in rows}


def test_dropped_lines_equal_a_plain_count(spark):
    rng = random.Random(6)
    shared = [f"shared line {k}" for k in range(12)]
    rows = [(i, "\n".join([f"own {i} {words(30 * i, 25)}", *(line for k, line in enumerate(shared) if rng.random() < 0.01 * k), "", "w " * 20_000 * (i == 5)]), rng.choice(["a", "b", None])) for i in range(400)]
    rows += [(1000 + i, rows[7][1], rows[7][2]) for i in range(50)]
    pages = {(source, text) for _, text, source in rows}
    size = Counter(source for source, _ in pages)
    places = Counter((source, line) for source, text in pages for line in {line.strip() for line in text.split("\n")} if line)
    often = {key for key, n in places.items() if n >= 5 and n > 0.03 * size[key[0]]}
    expected = {i: "\n".join(line for line in text.split("\n") if (source, line.strip()) not in often) for i, text, source in rows}
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs(spark, rows), max_ratio=0.03).collect()} == expected
    assert 3 < len(often) < 34


def test_rare_boilerplate_goes_from_large_and_small_sites(spark):
    def site(start, size, name, planted):
        own = [words(start + 20 * i, 20) for i in range(size)]
        return [(start + i, "\n".join([own[i], *(line for line, n in planted.items() if i < n)]), name) for i in range(size)]

    rows = site(0, 3000, "large", {"All rights reserved.": 60, "Read more": 25}) + site(100_000, 40, "small", {"Printed from our site": 6, "See below": 4})
    out = line_dedup.drop_boilerplate_lines(docs(spark, rows)).collect()
    left = Counter(line for r in out for line in r.text.split("\n") if not line.startswith("w"))
    assert left == {"Read more": 25, "See below": 4} and len(out) == len(rows)


def brute_measures(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    times = Counter(zip(own, own[1:], own[2:]))
    marked = {k + j for k in range(len(own) - 2) for j in range(3) if times[tuple(own[k : k + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked)


def test_quality_measures_equal_a_brute_force_count(spark):
    texts = [None, "", " \n\t ", "a", "a b c", "a b c a b c", "x x x x x", "a b c d a b c e a b", "é ü\x0b#|\x85 z\n\né ü\n \né ü", words(0, 80) + "\n" + words(5, 30), "  a b\r\na"]
    out = quality_rules.judge_quality(docs(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(texts[r.doc_id]), texts[r.doc_id]


def test_quality_rules_keep_prose_and_drop_junk(spark):
    prose = " ".join(f"the word{k} of a place{k} is on" for k in range(20))
    rows = [(1, prose, "a"), (2, prose.replace(" ", "### "), "a"), (3, words(0, 90), "a"), (4, "the end", "a"), (5, "go on and " * 40, "a")]
    out = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge_quality(docs(spark, rows)).collect()}
    assert out == {1: (False, True), 2: (False, False), 3: (False, False), 4: (True, False), 5: (True, False)}


def test_toxicity_learns_word_parts_and_leaves_clean_texts(spark):
    rows = [(i, f"{words(i, 30)} {'you grobulous fool' if i % 4 == 0 else 'have a good day'} {words(i + 50, 20)}", "a") for i in range(400)]
    rows += [(1000, "such grobulously bad people", "a"), (1001, words(3, 5000), "a"), (1002, None, "a"), (1003, "", "a")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5000, 0), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs(spark, rows), labels)
    scored = {r.doc_id: r.s for r in docs(spark, rows).select("doc_id", toxicity.toxicity_score("text", model).alias("s")).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scored[1000] >= 0.5 > scored[1001] and scored[1002] == scored[1003] < 0.5


def test_toxicity_without_labels_is_undecided(spark):
    model = toxicity.train(docs(spark, [(1, "a", "a")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs(spark, [(1, "a", "a")]).select(toxicity.toxicity_score("text", model)).first()[0] == 0.5


# All addresses, cards and numbers below are made up.
PERSONAL = [
    "", "mail a.b@c-d.example.org, or x@y@d.com and a@b.c@d.e", "10.0.0.255 1.2.3.4.5 256.1.1.1 0001.2.3.0004", "+1 (555) 010-9999 9 and + 12",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "é😀 4111111111111111 +49 30 1234567.", "1" * 50_000, "a" * 50_000 + "@", "1.2.3.4@x.y 5",
]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}", "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


@pytest.mark.parametrize("text", PERSONAL)
def test_spans_equal_plain_pattern_matches(text):
    if len(text) > 10_000:  # plain patterns take quadratic time here; the finder must not
        assert personal_data.find_spans(text) == []
        return
    confirm = {"email": lambda s: True, "ip": personal_data.is_ip, "card": personal_data.is_card, "phone": personal_data.is_phone}
    plain = {(kind, *m.span()) for kind, pattern in BASE.items() for m in re.finditer(pattern, text) if confirm[kind](m[0])}
    assert {s[:3] for s in personal_data.find_spans(text) if s[0] in BASE} == plain


def test_checksums_and_context_decide_further_kinds(spark):
    text = "IBAN DE89 3704 0044 0532 0130 00, wrong DE88 3704 0044 0532 0130 00, order 123-45-6789"
    assert [s[0] for s in personal_data.find_spans(text)] == ["iban"]
    assert [s[0] for s in personal_data.find_spans("SSN 123-45-6789")] == ["ssn"]
    rows = docs(spark, [(1, "to a@b.de now", "a"), (2, None, "a")]).select("doc_id", "text", personal_data.personal_data("text").alias("spans"))
    assert {r[0]: r[1] for r in rows.select("doc_id", personal_data.masked("text", "spans")).collect()} == {1: "to <email> now", 2: None}


# Example account numbers from the standard's documentation, not real ones.
@pytest.mark.parametrize("iban", ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES9121000418450200051332", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", ["", ", BIC X", " BIC X", " BANK ABC", " 2024", " DE89 3704 0044 0532 0130 00"])
def test_account_numbers_end_where_their_country_ends_them(iban, after):
    text = f"PO12 NEXT {iban}{after}"
    found = [text[start:end] for kind, start, end, _ in personal_data.find_spans(text) if kind == "iban"]
    assert found == [iban] + [after.strip()] * after.startswith(" DE89")


def test_benchmark_items_are_found_in_long_documents(spark):
    items = spark.createDataFrame([(1, words(0, 30)), (2, "Two words"), (3, None), (4, "?!"), (5, words(500, 12))], "item_id long, text string")
    near = words(0, 30).split()
    near[29] = "other"  # one of 26 shingles differs
    half = " ".join([*words(0, 15).split(), *words(900, 15).split()])
    rows = [(10, f"{words(2000, 30_000)} {words(0, 30).upper()}! {words(40_000, 9)}", "a"), (11, " ".join(near), "a"), (12, half, "a"), (13, "has two\nwords, see", "a"), (14, None, "a"), (15, "", "a"), (None, words(0, 30), "a")]
    found = decontamination.find_contained_items(docs(spark, rows), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10, 1), (11, 1), (13, 2), (None, 1)}
    left = lambda **options: sorted(r.doc_id for r in decontamination.drop_contaminated(docs(spark, rows), items, **options).collect())
    assert left() == [12, 13, 14, 15] and left(min_item_words=1) == [12, 14, 15]
    kept = decontamination.drop_contaminated(docs(spark, rows), items)
    assert kept.columns == docs(spark, rows).columns
    assert decontamination.find_contained_items(docs(spark, rows), items.limit(0)).count() == 0


def test_sketches_never_miss_an_item_at_the_border():
    item = words(0, 104)
    parts, exact = decontamination.sketch_items([(1, item)], 5, 0.8)
    for lead in range(0, 21):  # 80 of 100 shingles stay, wherever the cut falls
        text = " ".join(item.split()[lead : lead + 84])
        assert [k for k, _ in decontamination.search_text(text, parts, exact, 0.8)] == [0]


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, [(1, "a", "a")]).limit(0)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert line_dedup.drop_boilerplate_lines(none).count() == quality_rules.judge_quality(none).count() == 0
    assert none.select(toxicity.toxicity_score("text", toxicity.train(none, labels))).count() == none.select(F.size(personal_data.personal_data("text"))).count() == 0
