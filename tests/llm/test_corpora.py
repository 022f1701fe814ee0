"""Near-duplicates, mixing, token counts, archives and page text, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import time
import zipfile

import pytest
import xxhash

from trafficlens.llm import components, main_text, mixing, simhash, token_counts, web_archives

DOCS = "doc_id long, text string, source string, fp string, start string"


def docs(spark, rows):
    """Documents with a few more columns, named as the operators' own."""
    return spark.createDataFrame([(*r, "f", "s") for r in rows], DOCS)


def brute_fingerprint(text):
    own = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "ÄB c", "a b c", "a b c d e\x85f g a b c", "x " * 5000])
def test_fingerprints_equal_a_bitwise_count(text):
    assert simhash.text_fingerprint(text) == brute_fingerprint(text)


@pytest.mark.parametrize("crowded", [256, 4])
def test_close_pairs_equal_all_comparisons(spark, crowded):
    rng = random.Random(7)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for s in seeds for _ in range(25)} | {0, 7, (1 << 64) - 1}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), crowded=crowded)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_components_join_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    out = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)} | {300: 300, 301: 300}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(3000))
    rows = [(5, long, "a"), (3, long.upper(), "a"), (9, long + " end", "b"), (4, "all of its own words", "a"), (7, None, "a"), (6, "", "a"), (4, "all of its own words", "a"), (None, "no id but words here", None)]
    groups = simhash.near_duplicates(docs(spark, rows))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups.collect()) == [(0, 0), (3, 3), (4, 4), (4, 4), (5, 3), (6, 6), (7, 6), (9, 3)]
    kept = simhash.keep_one_of_each_group(docs(spark, rows))
    assert sorted((r.doc_id or 0, r.source or "") for r in kept.collect()) == [(0, ""), (3, "a"), (4, "a"), (6, "a")]
    assert kept.columns == docs(spark, rows).columns
    assert simhash.keep_one_of_each_group(docs(spark, rows).limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rows = [(k, "w " * (k % 50), "a") for k in range(300)] + [(1000 + k, "w " * 9, "b") for k in range(20)] + [(2000, "v " * 20_000, "c"), (2001, None, "c"), (2002, "x y", None), (2002, "x y", None)]
    out = mixing.mix_sources(docs(spark, rows))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, mixing.mix_sources(docs(spark, rows[::-1])).collect()), key=str)
    got = out.collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    sizes = {"a": 7350, "b": 180, "c": 20_000, None: 4}
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size} and abs(sum(r.taken for r in own) - own[0].target) <= max(1, size / 256)
    targets = {r.source: r.target for r in got}
    # b and the null source stop at three times their size; a (weight 1) and c (weight 3) share the rest.
    assert targets["b"] == 540 and targets[None] == 12 and abs(targets["c"] - 3 * targets["a"]) < 1e-6 and abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    assert mixing.mix_sources(docs(spark, rows).limit(0)).count() == 0


def test_schedule_holds_the_same_words_and_stays_even(spark):
    rows = [(k, "w " * 40, "ab"[k % 2]) for k in range(200)]
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(docs(spark, rows)).collect()}
    runs = mixing.mixing_schedule(docs(spark, rows)).orderBy("position").collect()
    scheduled = dict.fromkeys(taken, 0)
    for r in runs:
        scheduled[r.doc_id] += r.words
    assert scheduled == taken
    first = runs[: len(runs) // 4]
    assert abs(sum(r.words for r in first if r.source == "a") / sum(r.words for r in first) - 1 / 3) < 0.05


def test_token_counts_equal_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = "".join(chr(c) for c in [*range(1, 700), 0x85, 0xA0, 0x1680, 0x2028, 0x3000, 0xFEFF, 0x1F600, 0x0E33, 0x4E2D])
    texts = [None, "", " ", "it's  we'll\n\n x", "<|endoftext|>a<|endoftext|> b", odd, " ".join(odd), "word " * 3000, "Überraschung 12345 !!!"]
    rows = [(k, t, "a") for k, t in enumerate(texts)] + [(3, texts[3], "a"), (None, "x y", "a")]
    library = Tokenizer.from_file(file)
    want = sorted((i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    for frequent in (400_000, 3):
        assert sorted((r[0] or -1, r[1], r[2]) for r in token_counts.count_tokens(docs(spark, rows), file, max_frequent=frequent).collect()) == want
    assert token_counts.count_tokens(docs(spark, rows).limit(0), file).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    big = "<p>é</p>" * 400
    pages = [(1, "http://a/1", big), (2, "http://a/ü x\n", big), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", big), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = web_archives.write_packages(table, f"file://{scratch_dir}/archives").collect()
    packages = spark.createDataFrame(written, "path string, records long")
    got = {r.page_id: r for r in web_archives.read_packages(spark, packages).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == big and page_id != 2
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert web_archives.read_packages(spark, packages.limit(0)).count() == 0


def test_zip_directory_with_wide_fields_comment_and_foreign_members():
    record = web_archives.make_record(5, "u", b"hello", hashlib.sha1(b"hello").hexdigest(), None, "2026-03-02T10:00:00Z")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a.txt", "x" * 100, zipfile.ZIP_DEFLATED)
        with package.open("archive/other.warc.gz", "w", force_zip64=True) as member:
            member.write(gzip.compress(record) * 2)
        package.writestr("plain.warc", record)
        package.comment = b"made for a test"
    found = list(web_archives.record_ranges(out, len(out.getvalue())))
    blocks = [block for place in found for _, block in web_archives.read_records(out, *place)]
    assert len(blocks) == 3 and all(b.endswith(b"\r\n\r\nhello") for b in blocks)


def foreign_record(kind, number, block, **fields):
    """A record as other software writes it; all of it is made up."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{number:032x}>", "WARC-Date": "2026-03-02T10:00:00Z", **{k.replace("_", "-"): v for k, v in fields.items()}, "Content-Length": len(block)}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_packages_of_other_software_are_read_whole(spark, scratch_dir, monkeypatch):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    records = [foreign_record("warcinfo", 0, b"software: x\r\n", Content_Type="application/warc-fields")]
    records += [foreign_record("response", k, http + b"page %d " % k * 50, Content_Type="application/http; msgtype=response") for k in range(1, 40)]
    records += [foreign_record("revisit", 99, http, Content_Type="application/http; msgtype=response", WARC_Payload_Digest="md5:x")]
    packed = [gzip.compress(r) for r in records]
    starts = [sum(map(len, packed[:k])) for k in range(len(packed))]
    # The index leaves every third record out.
    lines = [f'org,x)/{k} 2026 {{"url": "http://x.org/{k}", "filename": "data.warc.gz", "offset": "{at}", "length": "9"}}' for k, at in enumerate(starts) if k % 3]
    with zipfile.ZipFile(f"{scratch_dir}/indexed.wacz", "w") as package:
        package.writestr("archive/data.warc.gz", b"".join(packed))
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()), zipfile.ZIP_DEFLATED)
    with zipfile.ZipFile(f"{scratch_dir}/compressed.zip", "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a/plain.warc", b"".join(records))
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 500)
    with open(f"{scratch_dir}/indexed.wacz", "rb") as file:
        assert len(list(web_archives.record_ranges(file, os.path.getsize(file.name)))) > 3
    for name in ("indexed.wacz", "compressed.zip"):
        got = web_archives.read_packages(spark, spark.createDataFrame([(f"file://{scratch_dir}/{name}",)], "path string")).collect()
        assert sorted(r.record_id for r in got) == sorted(f"<urn:uuid:{k:032x}>" for k in [*range(40), 99])
        payloads = {r.record_id: r.payload for r in got if r.record_type == "response"}
        assert payloads == {f"<urn:uuid:{k:032x}>": b"".join([b"page %d " % k * 50]) for k in range(1, 40)}
        assert [(r.payload, r.payload_digest, r.page_id) for r in got if r.record_type == "revisit"] == [(None, None, None)]


def test_archives_of_no_pages(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.write_packages(none, f"file://{scratch_dir}/archives").count() == 0


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class=home><header><a href=/>Site name</a></header>
<div id="menu"><ul><li><a>One</a><li><a>Two</a></ul></div>{open}<h1>Title</h1><p>A first paragraph &amp; its <b>many</b>  words,
with a line break.<div class="ad-box">Buy now and save a lot</div><p>The second paragraph has as many words as the first.<p>End.{close}
<div class="comments"><p>A reader wrote these words, and quite a lot of them too.</div><footer>All rights reserved</footer></body></html>"""


@pytest.mark.parametrize("marks", [("<article>", "</article>"), ("<div>", "</div>")])
def test_main_text_leaves_everything_else_out(marks):
    text = main_text.main_text(PAGE.format(open=marks[0], close=marks[1]), main_text.PageWeights())
    assert text == "Title\nA first paragraph & its many words, with a line break.\nThe second paragraph has as many words as the first.\nEnd."


@pytest.mark.parametrize("frame", ['<div class="layout has-sidebar">{}</div>', "<form id=page>{}</form>", '<div id="search-notice"><div class=social>{}</div></div>'])
@pytest.mark.parametrize("marks", [('<article class="post tag-search">', "</article>"), ("<main role=main id=social>", "</main>"), ("<div>", "</div>")])
def test_names_around_the_main_text_do_not_hide_it(frame, marks):
    text = "The text of this page has enough words to stand out from what lies beside it. " * 3
    page = f"{marks[0]}<h1>Title</h1><p>{text}</p><div class=comments>A reader wrote this.</div>{marks[1]}<div class=sidebar>Some other words of no use here</div>"
    assert main_text.main_text(f"<body>{frame.format(page)}</body>", main_text.PageWeights()) == f"Title\n{text.strip()}"


def test_headers_inside_the_article_stay():
    body = "Enough words for a paragraph of the article itself. " * 3
    page = f'<body><div class=header>Site</div><article><header class="entry-header"><h1>Title</h1></header><h2 class="section-header">Part</h2><p>{body}</p></article></body>'
    assert main_text.main_text(page, main_text.PageWeights()) == f"Title\nPart\n{body.strip()}"


@pytest.mark.parametrize("part", ["<div>word ", "<span>x", "text <a ", 'x <a "b ', "<div id=a>w</span>", "<script ", "<!x ", "<p>a<li>b"])
def test_long_broken_pages_take_time_in_proportion(part):
    def seconds(size):
        page, begin = part * (size // len(part)), time.process_time()
        main_text.main_text(page, main_text.PageWeights())
        main_text.page_counts(page + "<main>")
        return time.process_time() - begin

    assert seconds(1_000_000) < 30 * max(seconds(100_000), 0.05)


def test_weights_find_the_few_marked_pages(spark):
    html = "<body><div class=xq>" + "<a>link</a> " * 60 + "</div>{}<p>" + "word " * 300 + "</p></body>"
    rows = [(k, html.format("<!-- <article> --><script>'<main>'</script>")) for k in range(200)] + [(1000 + k, html.format("<ARTICLE\nid=a>")) for k in range(3)]
    assert "xq" in main_text.train(spark.createDataFrame(rows, "page_id long, html string"), max_pages=2).apart


def test_weights_drop_names_that_lie_around_marked_text():
    page = "<body><div class=notice><article><p>" + "word " * 300 + "</p><div class=comments>" + "reader " * 60 + "</div></article></div><div class=menu>a b c</div></body>"
    counts = main_text.page_counts(page.replace("<div class=comments>" + "reader " * 60 + "</div>", ""))
    assert main_text.APART - main_text.fit_weights(counts).apart == {"notice"}
    assert "comments" in main_text.fit_weights(main_text.page_counts(page)).apart


def test_weights_come_from_marked_pages(spark):
    html = "<body><div class=xq>" + "<a>link</a> " * 60 + "</div><article><p>" + "word " * 300 + "</p></article></body>"
    pages = spark.createDataFrame([(k, html) for k in range(5)] + [(9, None), (None, "x")], "page_id long, html string")
    weights = main_text.train(pages)
    assert "xq" in weights.apart and weights.word > 0 > weights.tag
    texts = [r[0] for r in pages.select(main_text.extract_main_text("html", weights)).collect()]
    assert texts == [("word " * 300).strip()] * 5 + ["", "x"]
    assert main_text.train(pages.limit(0)) == main_text.PageWeights()
