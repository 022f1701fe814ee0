"""Conversation repair and the prefix trie against brute force, on short chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.conversation_repair import TailGraph, find_faults, plan_repairs, repair
from trafficlens.llm.digests import joined_sha256
from trafficlens.llm.prefix_trie import prefix_trie
from trafficlens.llm.tree_contraction import subtree_totals

# A few more columns, named as the operators' own.
TURNS = "conv_id long, turn long, role string, text string, place long, audit string, key string, depth int"


def turns(spark, rows):
    return spark.createDataFrame([(*r, 7, "own", "own", 3) for r in rows], TURNS)


def every_way(symbols):
    """(cost, edits) of the best repair, by looking at all edit sequences in order of cost and letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        ways = [(5, "I", at, r) for r in "ua"]
        if at < len(symbols):
            symbol = symbols[at]
            ways.append((2, "D", at + 1, ""))
            if symbol != "x":
                extra = 5 if symbol.isupper() else 0
                ways += [(extra, "K", at + 1, symbol.lower()), *((extra + 1, "R", at + 1, r) for r in "ua")]
        for more, edit, then, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, then, roles + role))


def test_least_edits_equal_those_of_a_full_search():
    cases = ["".join(c) for n in range(4) for c in product("suaoSUAOx", repeat=n)]
    rng = random.Random(5)
    cases += ["".join(rng.choices("suaoUAx", k=rng.randint(4, 8))) for _ in range(150)]
    graph = TailGraph()
    for symbols in sorted(cases, key=lambda c: c[::-1]):
        assert graph.best_edits(symbols) == every_way(symbols), symbols


def made_up_turns():
    rng = random.Random(11)
    texts = ["Hello.", "How are you?", "Cut off", " \t", "", "Fine! ", "Bye.\n", None]
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows += [(conv, rng.choice([turn, turn, turn, None]), role, rng.choice(texts))] * rng.choice([1, 1, 1, 2])
    return rows


def test_faults_and_repairs_of_odd_conversations(spark):
    rows = made_up_turns()
    df = turns(spark, rows)
    plans = plan_repairs(find_faults(df))
    repaired = repair(df, plans)
    after = {}
    for r in repaired.collect():
        after.setdefault(r.conv_id, []).append(r)
    found = {r.conv_id: r for r in plans.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, plan in found.items():
        own = [r for r in rows if r[0] == conv]
        numbers = [r[1] for r in own if r[1] is not None]
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert plan.blank == sum(not (r[3] or "").strip() for r in own)
        distinct = {(r[2] or "", r[3]) for r in own if (r[3] or "").strip()}
        assert plan.duplicate == len(own) - plan.blank - len(distinct)
        assert plan.truncated == sum(t.strip()[-1] not in ".!?" for _, t in distinct)
        assert (plan.cost, plan.audit) == every_way(plan.symbols)
        kept = sorted(after.get(conv, []), key=lambda r: r.place)
        assert [r.place for r in kept] == list(range(len(kept))) and len(kept) == sum(e != "D" for e in plan.audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in kept))
        assert sum(r.text == "" for r in kept) == plan.audit.count("I")


def test_long_conversation_keeps_its_order(spark):
    rows = [(1, k, ["user", "assistant"][k % 2], f"turn {k}." + "x" * 50 + "!") for k in range(3500)]
    df = turns(spark, rows)
    plans = plan_repairs(find_faults(df))
    plan = plans.collect()[0]
    assert (plan.cost, plan.audit, plan.illegal) == (0, "K" * 3500, 0)
    digest = joined_sha256(repair(df, plans).select(F.col("conv_id").alias("key"), "text"), "\n").collect()
    assert [tuple(r) for r in digest] == [(1, hashlib.sha256("\n".join(r[3] for r in rows).encode()).hexdigest())]


def test_no_conversations(spark):
    none = turns(spark, [])
    plans = plan_repairs(find_faults(none))
    assert plans.count() == 0 and repair(none, plans).count() == 0 and prefix_trie(none).count() == 0


def brute_trie(conversations):
    """Trie rows by plain dictionaries, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    smallest = lambda seq: min((c for c in members[seq] if c is not None), default=None)
    rows = []
    for seq, own in members.items():
        below = [s for s in members if s[: len(seq)] == seq]
        leaves = [s for s in below if not any(len(t) == len(s) + 1 and t[:-1] == s for t in members)]
        saved = sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)
        ends = ",".join(str(c) for c in sorted((c for c in own if len(conversations[c]) == len(seq)), key=lambda c: -1 if c is None else c))
        children = sum(len(s) == len(seq) + 1 for s in below)
        rows.append((smallest(seq), len(seq), smallest(seq[:-1]) if seq else None, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    said = {c: [(rng.choice(["user", ""]), rng.choice(["a", "bc", ""])) for _ in range(rng.randint(0, 6))] for c in range(80)}
    said |= {100 + k: [("user", "spine")] * k for k in range(1, 25)}  # each conversation begins the next
    said |= {200 + k: [("user", "spine")] * k + [("user", f"leaves at {k}")] * 3 for k in range(1, 20)}
    rows = [(c, None if k == 0 else k, r or None, t or None) for c, own in said.items() for k, (r, t) in enumerate(own)]
    listed = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = prefix_trie(turns(spark, rows), listed).collect()
    assert sorted(map(tuple, got), key=repr) == brute_trie(said)


def test_subtree_totals_of_random_trees(spark):
    rng = random.Random(3)
    parent = {n: None if n % 50 == 0 else n - 1 if rng.random() < 0.7 else rng.randrange(n // 50 * 50, n) for n in range(400)}
    expected = {n: [0, 0] for n in parent}
    for n in parent:
        up = n
        while up is not None:
            expected[up][0] += n
            expected[up][1] += 1
            up = parent[up]
    tree = spark.createDataFrame([(n, p, n, 1) for n, p in parent.items()], "node long, parent long, weight long, size long")
    assert {r.node: [r.weight, r.size] for r in subtree_totals(tree, ["weight", "size"]).collect()} == expected
