"""Repairing conversations whose turns were lost, repeated, cut or given the wrong role.

Each turn becomes one symbol: its role's initial and its fault. The cheapest
edits for a conversation depend on its symbols alone, and those ahead of a
turn on the turns after it alone. So the sequences of all conversations are
put into one word graph that shares their tails: a node stands for one tail,
and holds for each state of the role grammar the cost still to come and the
first edit on the best way there. Conversations that end alike are worked out
once, and texts are read only to apply the edits.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = [".", "!", "?"]
#: Symbols joined in one step; a conversation may have any number of such blocks.
BLOCK_TURNS = 1000

# Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or changed turn takes in each state.
GIVEN_ROLE = ("user", "user", "assistant", "user")
GONE = "x"  # a blank or repeated turn, which has to go


class Node(NamedTuple):
    """One tail of turns: for each grammar state the cost to come, less the node's base, and the first edit."""

    costs: tuple[float, ...]
    edits: tuple[str, ...]


def _with_inserts(options: list[tuple[float, str]]) -> Node:
    for _ in AFTER:  # more inserts than states in a row never pay
        options = [min(own, (INSERT + options[AFTER[s][GIVEN_ROLE[s][0]]][0], "I")) for s, own in enumerate(options)]
    return Node(tuple(cost for cost, _ in options), tuple(edit for _, edit in options))


END = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


@cache
def _node(symbol: str, ahead: tuple[float, ...]) -> tuple[float, Node]:
    """The node for a turn before a tail with the given costs, and what to add to its costs.

    From one state two edits of a kind never lead to different states, so
    between equal costs the smaller letter decides alone.
    """
    options = []
    for state, steps in enumerate(AFTER):
        ways = [(DELETE + ahead[state], "D")]
        if symbol != GONE:
            extra = KEEP_TRUNCATED if symbol.isupper() else 0
            ways.append((extra + REROLE + ahead[steps[GIVEN_ROLE[state][0]]], "R"))
            if symbol.lower() in steps:
                ways.append((extra + ahead[steps[symbol.lower()]], "K"))
        options.append(min(ways))
    node = _with_inserts(options)
    base = min(node.costs)
    return base, Node(tuple(c - base for c in node.costs), node.edits)


class TailGraph:
    """The word graph, for sequences that come sorted from their last symbol to their first.

    Of the nodes only those of the current sequence are kept: a tail that the
    next sequence lacks doesn't come again.
    """

    def __init__(self) -> None:
        self.tail, self.nodes, self.bases = "", [END], [0.0]

    def best_edits(self, symbols: str) -> tuple[int, str]:
        """The least cost of repairing the turns, and the edits' initials in order, the least by code among equals."""
        tail = symbols[::-1]
        shared = next((k for k, (a, b) in enumerate(zip(tail, self.tail)) if a != b), min(len(tail), len(self.tail)))
        del self.nodes[shared + 1 :], self.bases[shared + 1 :]
        for symbol in tail[shared:]:
            base, node = _node(symbol, self.nodes[-1].costs)
            self.nodes.append(node)
            self.bases.append(self.bases[-1] + base)
        self.tail = tail
        return int(self.bases[-1] + self.nodes[-1].costs[0]), "".join(self._edits())

    def _edits(self) -> Iterator[str]:
        at, state = len(self.tail), 0
        while edit := self.nodes[at].edits[state]:
            yield edit
            if edit == "K":
                state = AFTER[state][self.tail[at - 1].lower()]
            elif edit != "D":
                state = AFTER[state][GIVEN_ROLE[state][0]]
            at -= edit != "I"


def find_faults(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, symbols (one for each turn), gaps, blank, duplicate, truncated, illegal.

    Turns go by number, nulls first; of equal numbers, by role and a hash of
    the text. A turn is blank if it has no character but white space, else
    duplicate if an earlier one has its role and text, else truncated if it
    doesn't end a sentence. gaps: missing turn numbers; illegal: neighbours
    other than system-user, user-assistant and assistant-user. Null roles and
    texts count as empty. An empty table gives no rows.
    """
    rows = _placed(turns, conv_col, turn_col, role_col, text_col)
    initial = F.substring("role", 1, 1)
    trimmed = F.btrim(F.col("text"), F.lit(WHITE_SPACE))
    small = rows.select("conv_id", "turn", "role", "key", initial.alias("initial"), (trimmed == "").alias("is_blank"), F.right(trimmed, F.lit(1)).isin(SENTENCE_ENDS).alias("ends"))
    small = small.repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(*_order())
    same = Window.partitionBy("conv_id", "role", "key").orderBy(F.col("turn").asc_nulls_first())
    seen = small.withColumn("seen", F.row_number().over(same) > 1)
    pair = F.concat(F.lag("initial").over(in_order), "initial")
    marked = seen.select(
        "conv_id", "turn", "initial", "is_blank", (~F.col("is_blank") & F.col("seen")).alias("is_copy"), (~F.col("is_blank") & ~F.col("seen") & ~F.col("ends")).alias("is_cut"),
        F.row_number().over(in_order).alias("place"), (~pair.isin("su", "ua", "au")).alias("is_illegal"), F.lag("turn").over(in_order).alias("turn_before"),
    )
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(F.lit("o"))
    symbol = F.when(F.col("is_blank") | F.col("is_copy"), GONE).when(F.col("is_cut"), F.upper(role)).otherwise(role)
    new_number = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    in_places = lambda found: F.array_join(F.transform(F.array_sort(F.collect_list(found)), lambda part: part["symbols"]), "")
    blocks = marked.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        in_places(F.struct("place", symbol.alias("symbols"))).alias("symbols"),
        F.max("turn").alias("last"), F.min("turn").alias("first"), F.count_if(new_number).alias("numbers"),
        F.count_if("is_blank").alias("blank"), F.count_if("is_copy").alias("duplicate"), F.count_if("is_cut").alias("truncated"), F.count_if("is_illegal").alias("illegal"),
    )
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).cast("long")
    return blocks.groupBy("conv_id").agg(in_places(F.struct("block", "symbols")).alias("symbols"), gaps.alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])


def plan_repairs(faults: DataFrame) -> DataFrame:
    """The rows of `find_faults` with `cost` and `audit`, the cheapest edits' initials: Keep, Rerole, Delete, Insert.

    Conversations are sorted by their symbols from the end, so those that share
    a tail come one after the other; a very common sequence spreads over tasks.
    """
    tail = F.reverse("symbols")
    in_order = faults.repartitionByRange(tail, "conv_id").sortWithinPartitions(tail)
    at = faults.columns.index("symbols")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = TailGraph()
        for batch in batches:
            found = [graph.best_edits(symbols) for symbols in batch.column(at).to_pylist()]
            new = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "cost", "audit"])

    return in_order.mapInArrow(plan, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in faults.schema) + ", cost long, audit string")


def repair(turns: DataFrame, plans: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns (conv_id, place, role, text), place counting from 0.

    `plans` comes from `plan_repairs` over the same turns. The rows of a
    conversation lie together in one partition, in order. They stream by, so
    a conversation may be longer than memory.
    """
    conv_type = turns.schema[conv_col].dataType.simpleString()
    rows = _placed(turns, conv_col, turn_col, role_col, text_col).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "key", "text")
    both = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_apply_edits, f"conv_id {conv_type}, place long, role string, text string")


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, state, place = None, "", 0, 0, 0
    for batch in batches:
        out: list[tuple] = []

        def give(role: str, text: str) -> None:
            nonlocal state, place
            out.append((conv, place, role, text))
            state, place = AFTER[state][role[0]], place + 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                give(GIVEN_ROLE[state], "")
                at += 1

        for conv_id, new_audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if new_audit is not None:
                conv, audit, at, state, place = conv_id, new_audit, 0, 0, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    give(GIVEN_ROLE[state] if edit == "R" else role, text)
            insert()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()])], ["conv_id", "place", "role", "text"])


def _placed(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    return turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("key"))


def _order() -> list:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("key")]
