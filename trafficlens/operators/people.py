"""Who used what, and for how long: active time, users of unnamed sessions, devices behind addresses.

Sessions are joined to names and devices through small tables of distinct keys.
A key with very many rows, such as a gateway's, is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.timestamps import EPOCH, micros_since_epoch
from trafficlens.operators.filters import is_non_business

DAY = 86_400_000_000  # microseconds


def active_time_by_user(logs: DataFrame) -> DataFrame:
    """Per user and day, the seconds covered by at least one non-business session.

    Sessions are cut at midnight. Those of a user that begin at the same moment
    first become the longest of them, each task on its own, so that a user with
    very many sessions has one row per moment at most when they are put in order.
    """
    begin, length = micros_since_epoch(F.col("ts")), F.col("duration_ms") * 1000
    own = logs.where(is_non_business() & F.col("srcname").isNotNull() & F.col("ts").isNotNull() & (F.col("duration_ms") > 0))
    spans = own.select(F.col("srcname").alias("user"), begin.alias("begin"), (begin + length).alias("end"))
    day_of = lambda at: F.floor(at / F.lit(DAY))
    days = spans.select("user", "begin", "end", F.explode(F.sequence(day_of(F.col("begin")), day_of(F.col("end") - 1))).alias("day"))
    midnight = F.col("day") * DAY
    cut = days.select("user", "day", F.greatest("begin", midnight).alias("begin"), F.least("end", midnight + DAY).alias("end"))
    moments = cut.groupBy("user", "day", "begin").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("user", "day").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    fresh = moments.withColumn("from", F.greatest("begin", F.max("end").over(earlier)))
    active = F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))) / F.lit(1e6)
    return fresh.groupBy("user", "day").agg(active.alias("active_seconds")).select("user", F.date_add(F.lit(EPOCH).cast("date"), F.col("day").cast("int")).alias("log_date"), "active_seconds")


def device_owners(counts: DataFrame) -> DataFrame:
    """(_device, _owner): the name on most rows of each device, from row counts `n` by _device and _name; ties go to the first name."""
    return counts.groupBy("_device").agg(F.min_by("_name", F.struct(-F.col("n"), F.col("_name"))).alias("_owner"))


def resolve_users(logs: DataFrame, spread: int = 32) -> DataFrame:
    """Every row with `user` and `user_from`: the name in upper case, or the most frequent one of the row's device.

    Only rows without a name are joined to the table of devices, which stands
    `spread` times so that a device with very many such rows is shared out.
    """
    device = F.upper("mastersrcmac")
    named = logs.where("srcname IS NOT NULL")
    counts = named.where("mastersrcmac IS NOT NULL").groupBy(device.alias("_device"), F.upper("srcname").alias("_name")).agg(F.count(F.lit(1)).alias("n"))
    owners = device_owners(counts)
    owners = owners.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    part = F.pmod(F.xxhash64("ts", "srcip", "dstip", "srcport", "bytes_received"), F.lit(spread)).cast("int")
    unnamed = logs.where("srcname IS NULL").withColumns({"_device": device, "_part": part}).join(owners, ["_device", "_part"], "left")
    source = lambda user, text: F.when(user.isNotNull(), F.lit(text))
    by_device = unnamed.select(*logs.columns, F.col("_owner").alias("user"), source(F.col("_owner"), "device").alias("user_from"))
    return named.select("*", F.upper("srcname").alias("user"), F.lit("name").alias("user_from")).unionByName(by_device)


def device_at_address(logs: DataFrame) -> DataFrame:
    """For each row without a device, the one last seen at its source address until then, and when.

    Sightings of one address and moment are one. An address is put in order day
    by day; the last sighting of each day is carried on to the days after it,
    so an address with very many rows is split over the days.
    """
    day = F.to_date("ts").alias("day")
    sightings = logs.where("ts IS NOT NULL AND srcip IS NOT NULL AND mastersrcmac IS NOT NULL")
    sightings = sightings.groupBy("srcip", "ts").agg(F.min(F.lower("mastersrcmac")).alias("device")).select("srcip", day, "ts", F.struct(F.col("ts").alias("seen_at"), "device").alias("seen"))
    rows = logs.where("mastersrcmac IS NULL").select("source", "ts", "srcip", "srcname")
    placed = rows.where("ts IS NOT NULL AND srcip IS NOT NULL").select("srcip", day, "ts", F.struct("source", "srcname").alias("asked"))
    days = sightings.groupBy("srcip", "day").agg(F.max("seen").alias("seen")).unionByName(placed.select("srcip", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("srcip", "day").agg(F.max("seen").alias("seen"))
    before = Window.partitionBy("srcip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("srcip", "day", F.lit(None).cast("timestamp_ntz").alias("ts"), F.last("seen", ignorenulls=True).over(before).alias("seen"))
    events = sightings.union(carried).unionByName(placed, allowMissingColumns=True)
    until = Window.partitionBy("srcip", "day").orderBy(F.col("ts").asc_nulls_first(), F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = events.withColumn("last", F.last("seen", ignorenulls=True).over(until)).where("asked IS NOT NULL")
    found = answered.select("asked.source", "ts", "srcip", "asked.srcname", F.col("last.device").alias("device"), F.col("last.seen_at").alias("seen_at"))
    nowhere = rows.where("ts IS NULL OR srcip IS NULL").select("*", F.lit(None).cast("string").alias("device"), F.lit(None).cast("timestamp_ntz").alias("seen_at"))
    return found.union(nowhere)


def bypassed_blocks(logs: DataFrame, minutes: int = 60, gateway_prefix: str = "GW-") -> DataFrame:
    """Per policy and app, how many denied sessions were followed by one of the same user and app that got through.

    It must begin later, at most `minutes` after. Gateways are left out, as
    someone else may have got through there. Equal sessions are counted
    together first, and time is cut into spans of that length: a denied session
    looks into its own span and the next, so a very busy user is split over them.
    """
    span = minutes * 60_000_000
    known = logs.where("srcname IS NOT NULL AND app IS NOT NULL AND ts IS NOT NULL").where(~F.upper("srcname").startswith(gateway_prefix.upper()))
    denied = F.coalesce(F.col("action") == "deny", F.lit(False)).alias("denied")
    moments = known.select(F.upper("srcname").alias("user"), "app", micros_since_epoch(F.col("ts")).alias("at"), "policyname", denied)
    moments = moments.groupBy("user", "app", "at", "policyname", "denied").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / F.lit(span))
    placed = moments.withColumn("span", F.explode(F.when(F.col("denied"), F.array(own)).otherwise(F.array(own, own - 1))))
    after = Window.partitionBy("user", "app", "span").orderBy("at").rangeBetween(1, span)
    # A policy's name, with '' for none, so that none compares as a name of its own.
    policy = F.coalesce(F.concat(F.lit("="), "policyname"), F.lit(""))
    through = F.when(~F.col("denied"), policy)
    looked = placed.withColumns({"least": F.min(through).over(after), "most": F.max(through).over(after)}).where("denied")
    bypassed = F.col("least").isNotNull()
    elsewhere = bypassed & ((F.col("least") != policy) | (F.col("most") != policy))
    total = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0))
    counts = looked.groupBy("policyname", "app").agg(F.sum("n").alias("denied_sessions"), total(bypassed).alias("bypassed_sessions"), total(elsewhere).alias("other_policy_sessions"))
    return counts.withColumn("bypassed_share", F.col("bypassed_sessions") / F.col("denied_sessions"))
