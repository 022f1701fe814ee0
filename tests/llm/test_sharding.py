"""Shards: equal counts, gapless slots, the ring's rule, and few moves when a shard is added."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

from trafficlens.llm.sharding import assign_shards

DOCS = "doc_id long, text string, arc long, shard int, rank long"


def docs(spark, rows):
    """Documents with a few more columns, named as the operator's own."""
    return spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], DOCS)


def test_every_row_has_one_place(spark):
    rows = [(i, f"text {i}" * (i % 40)) for i in range(1500)] + [(None, f"no id {i}") for i in range(700)]
    rows += [(7, "the same row")] * 900 + [(5000, None), (5001, ""), (5002, "ż" * 300_000)]
    out = assign_shards(docs(spark, rows)).collect()
    expected = Counter((i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == expected
    counts = Counter(r.shard for r in out)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))


def test_few_rows_and_none(spark):
    assert assign_shards(docs(spark, [])).count() == 0
    out = assign_shards(docs(spark, [(1, "a"), (2, "b"), (3, "a")])).collect()
    assert len({r.shard for r in out}) == 3 and {r.slot for r in out} == {0}


def test_rows_mostly_stay_when_a_shard_is_added(spark):
    table = docs(spark, [(i, str(i)) for i in range(20_000)]).cache()
    before, again, after = ({r.doc_id: r.shard for r in assign_shards(t, n).collect()} for t, n in ((table, 8), (table.repartition(5), 8), (table, 9)))
    assert before == again
    # A ninth has to move; counting ids off by a plain remainder would move eight ninths.
    assert sum(before[i] != after[i] for i in before) / len(before) < 0.35
