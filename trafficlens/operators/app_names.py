"""Naming the app behind sessions that the firewall left unnamed, from sessions like them.

Where a session went says most about its app: first address, port, protocol and
service together, then the address alone, then the rest, then all sessions. The
app most often seen there gives its name. Some sessions with a known app are
held back from learning, so that their names show how far to trust the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = ("dstip", "dstport", "proto", "service")
#: What a name is judged by, closest first.
LEVELS = (PLACE, ("dstip",), ("dstport", "proto", "service"), ())
#: The closest level counts only where it has seen this many sessions; with fewer, the address alone is surer.
MIN_SESSIONS = 20


def split_logs(logs: DataFrame, held_out_of: int = 10) -> tuple[DataFrame, DataFrame]:
    """(sessions to learn from, sessions to name): those without an app and, as a test, one in `held_out_of` with one.

    The latter carry `held_back`, true for the test. A hash of the whole row
    decides, so equal rows stay together and reruns agree.
    """
    held = F.col("app").isNotNull() & (F.pmod(F.xxhash64(*logs.columns), F.lit(held_out_of)) == 0)
    # Taken from a list of one, the mark is a column of its own to the filters. Otherwise Spark restates a filter on
    # the whole row for every mix of its columns with what they were made from, which fills the driver's memory.
    marked = logs.select("*", F.explode(F.array(held)).alias("held_back"))
    return marked.where("app IS NOT NULL AND NOT held_back").drop("held_back"), marked.where("app IS NULL OR held_back")


def _levels() -> Column:
    """The row's place at each level, as structs; addresses that are missing tell nothing."""
    part = lambda c, level: (F.col(c) if c in level else F.lit(None).cast("bigint" if c in ("dstport", "proto") else "string")).alias(c)
    places = [F.struct(F.lit(k).alias("level"), *[part(c, level) for c in PLACE]) for k, level in enumerate(LEVELS)]
    return F.array_compact(F.array(*[F.when(F.col("dstip").isNotNull(), p) if "dstip" in level else p for p, level in zip(places, LEVELS)]))


def guess_apps(known: DataFrame, unnamed: DataFrame) -> DataFrame:
    """The likely app (`named_app`) of each distinct place that `unnamed` sessions went to, learned from `known` ones.

    Spellings that differ in case or outer spaces are one app, named as most
    sessions there spell it. Sessions are counted by place first, so an
    address with very many of them is a few rows afterwards.
    """
    folded = F.lower(F.trim("app")).alias("folded")
    counted = known.groupBy(*PLACE, folded, "app").agg(F.count(F.lit(1)).alias("n"))
    spelled = counted.select(F.explode(_levels()).alias("at"), "folded", "app", "n").groupBy("at", "folded", "app").agg(F.sum("n").alias("n"))
    apps = spelled.groupBy("at", "folded").agg(F.sum("n").alias("n"), F.max_by("app", F.struct("n", "app")).alias("app"))
    best = apps.groupBy("at").agg(F.sum("n").alias("seen"), F.max_by("app", F.struct("n", "folded")).alias("app"))
    best = best.where((F.col("at.level") > 0) | (F.col("seen") >= MIN_SESSIONS))
    asked = unnamed.select(*PLACE).distinct().select(F.struct(*PLACE).alias("place"), F.explode(_levels()).alias("at"))
    return asked.join(best, "at").groupBy("place").agg(F.min_by("app", "at.level").alias("named_app"))


def name_sessions(unnamed: DataFrame, guesses: DataFrame) -> DataFrame:
    """The sessions with the app guessed for their place; NULL only if there was nothing to learn from."""
    placed = unnamed.withColumn("place", F.struct(*PLACE)).join(guesses, "place", "left")
    return placed.select("ts", "srcname", "srcip", "dstip", "dstport", "proto", "duration_ms", "app", "held_back", "named_app")
