"""Usage patterns: users with similar habits, apps used on the same days, users over any period."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.timestamps import EPOCH

#: Base-2 logarithm of a sketch's buckets: at most 16 KB, with a standard error of 0.8%.
SKETCH_SIZE = 14


def category_shares(logs: DataFrame) -> DataFrame:
    """Rows (user, shares): how each user's session time divides over the categories, in a common order.

    The list of categories, a few dozen names, passes through the driver.
    """
    timed = logs.where("srcname IS NOT NULL AND duration_ms > 0")
    times = timed.groupBy(F.col("srcname").alias("user"), "category").agg(F.sum("duration_ms").alias("ms"))
    categories = [r.category for r in times.select("category").distinct().orderBy("category").collect()]
    own = [F.coalesce(F.sum(F.when(F.col("category").eqNullSafe(F.lit(c)), F.col("ms"))), F.lit(0)) for c in categories]
    return times.groupBy("user").agg(F.array(*[ms / F.sum("ms") for ms in own]).alias("shares"))


def segment_users(logs: DataFrame, k: int = 5, starts: int = 6, seed: int = 17) -> DataFrame:
    """Each user's segment, from 0 to k - 1, and the distance from their profile to the segment's mean.

    A profile is the share of a user's time in each category. k-means runs from
    several fixed starts over the distinct profiles, weighted by their users,
    and the closest grouping counts. With k profiles or fewer, each is a segment.
    """
    users = category_shares(logs).withColumn("features", array_to_vector("shares")).cache()
    profiles = users.groupBy("shares").agg(F.count(F.lit(1)).cast("double").alias("weight"), F.first("features").alias("features")).cache()
    few = profiles.select("shares").limit(k + 1).collect()
    if len(few) <= k:
        own = F.array_position(F.array(*[F.array(*map(F.lit, r.shares)) for r in few]), F.col("shares")) - 1 if few else F.lit(0)
        placed = users.withColumn("segment", own)
    else:
        models = [KMeans(k=k, seed=seed + n, maxIter=40, tol=1e-6, weightCol="weight").fit(profiles) for n in range(starts)]
        full = [m for m in models if len(m.summary.clusterSizes) == k and min(m.summary.clusterSizes) > 0]
        best = min(full or models, key=lambda m: m.summary.trainingCost)
        placed = best.transform(users).withColumnRenamed("prediction", "segment")
    width = len(few[0].shares) if few else 0
    means = placed.groupBy("segment").agg(F.array(*[F.avg(F.col("shares")[i]) for i in range(width)]).alias("mean"))
    squares = F.aggregate(F.zip_with("shares", "mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    return placed.join(means, "segment").select("user", F.col("segment").cast("int").alias("segment"), F.sqrt(squares).alias("distance"))


def apps_used_together(logs: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Sets of two or more apps that at least `min_share` of all user-days contain, with share and lift.

    Lift compares the share with what independent use of the apps would give.
    """
    used = logs.where("srcname IS NOT NULL AND app IS NOT NULL AND ts IS NOT NULL")
    days = used.groupBy(F.upper("srcname").alias("user"), "log_date").agg(F.collect_set("app").alias("items")).cache()
    total = days.count()
    if not total:
        return days.select(F.col("items").alias("apps"), F.lit(0).cast("long").alias("user_days"), F.lit(0.0).alias("share"), F.lit(0.0).alias("lift"))
    # Slightly below the asked share, so that rounding loses no set; the exact test follows.
    found = FPGrowth(minSupport=min_share * (1 - 1e-9), itemsCol="items").fit(days).freqItemsets.where(F.col("freq") >= F.lit(min_share) * total - 1e-6).cache()
    single = found.where("size(items) = 1").select(F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], F.col("freq") / total))).alias("of_app"))
    # One row: the apps that alone reach the share.
    shares = single.first().of_app
    expected = F.aggregate("items", F.lit(1.0), lambda product, app: product * F.element_at(_literal_map(shares), app)) if shares else F.lit(1.0)
    share = F.col("freq") / F.lit(total)
    return found.where("size(items) > 1").select(F.array_sort("items").alias("apps"), F.col("freq").alias("user_days"), share.alias("share"), (share / expected).alias("lift"))


def _literal_map(values: dict[str, float]):
    return F.create_map(*[F.lit(x) for item in values.items() for x in item])


def daily_user_sketches(logs: DataFrame) -> DataFrame:
    """One summary per app and day: its rows and a sketch of its users, bounded in size whatever their number."""
    return logs.where("ts IS NOT NULL").groupBy("app", "log_date").agg(F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("srcname", F.lit(SKETCH_SIZE)).alias("users"))


def users_in_periods(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Sessions and approximate users of each app in the periods that end on its days, from the daily summaries alone."""
    numbered = summaries.withColumn("_day", F.date_diff("log_date", F.lit(EPOCH).cast("date")))
    parts = []
    for days in lengths:
        period = Window.partitionBy("app").orderBy("_day").rangeBetween(1 - days, 0)
        users = F.hll_sketch_estimate(F.hll_union_agg("users").over(period))
        parts.append(numbered.select("app", "log_date", F.lit(days).alias("days"), F.sum("sessions").over(period).alias("sessions"), users.alias("approx_users")))
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    return together
