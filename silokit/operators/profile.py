"""Profiles of a readings table per channel: time coverage, sensor statistics, missing values, faults.

Most are aggregations keyed by channel (and sensor); Spark aggregates partially on the map side,
so a busy channel costs no more than a quiet one in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silokit import config as C
from silokit.operators import series


def time_coverage(df: DataFrame, key: str = C.KEY) -> DataFrame:
    """First and last reading time and number of readings per channel."""
    return df.groupBy(key).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                               F.count(F.lit(1)).alias("readings"))


def sensor_values(df: DataFrame, sensors: Sequence[str] = C.PROFILE_SENSORS,
                  key: str = C.KEY) -> DataFrame:
    """Long form ``(channel, sensor, value)`` of the non-null sensor values."""
    wide = df.select(key, *[F.col(s).cast("double").alias(s) for s in sensors])
    return (wide.unpivot([key], list(sensors), "sensor", "value")
            .where(F.col("value").isNotNull()))


def describe_sensors(df: DataFrame, sensors: Sequence[str] = C.PROFILE_SENSORS,
                     key: str = C.KEY, digits: int = 2) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per channel and sensor, rounded half to
    even. The quartiles are exact (linear between order statistics); the exact percentile keeps a
    map of distinct values per group, which sensor readings with one decimal keep small."""
    long = sensor_values(df, sensors, key)
    v = F.col("value")
    quart = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = long.groupBy(key, "sensor").agg(
        F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), quart.alias("q"), F.max(v).alias("max"))

    def r(c):
        return F.bround(c, digits)
    return stats.select(key, "sensor", "count", r(F.col("mean")).alias("mean"),
                        r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
                        r(F.col("q")[0]).alias("p25"), r(F.col("q")[1]).alias("p50"),
                        r(F.col("q")[2]).alias("p75"), r(F.col("max")).alias("max"))


def approx_quantiles(df: DataFrame, sensors: Sequence[str] = C.SENSORS, key: str = C.KEY,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per channel and sensor in one pass with mergeable sketches; the rank
    error is at most ``count / accuracy``."""
    long = sensor_values(df, sensors, key)
    q = F.percentile_approx("value", list(probabilities), accuracy)
    stats = long.groupBy(key, "sensor").agg(F.count(F.lit(1)).alias("count"), q.alias("q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return stats.select(key, "sensor", "count", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def missing_report(df: DataFrame, sensors: Sequence[str] = C.PROFILE_SENSORS,
                   key: str = C.KEY) -> DataFrame:
    """Missing count and share per channel and sensor; only pairs with something missing."""
    def missing(s):
        c = F.col(s)
        gone = c.isNull() | F.isnan(c) if dict(df.dtypes)[s] in ("double", "float") else c.isNull()
        return F.sum(gone.cast("long")).alias(s)
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *[missing(s) for s in sensors])
    long = per.unpivot([key, "rows"], list(sensors), "sensor", "missing")
    return (long.where(F.col("missing") >= 1)
            .select(key, "sensor", "missing", "rows",
                    (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("pct")))


def missing_runs(entries: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of entry numbers missing between a channel's known ones (``channel_id``, ``entry_id``,
    ``ts``; one row per number), with the times of the known entries around them.

    Neighbours are found within blocks of numbers, and between blocks from one row per block, so
    that no task holds a whole channel.
    """
    known = entries.where("entry_id is not null").select(
        "channel_id", F.floor(F.col("entry_id") / block).alias("block"), F.struct("entry_id", "ts").alias("here"))
    inside = Window.partitionBy("channel_id", "block").orderBy("here.entry_id")
    ends = known.groupBy("channel_id", "block").agg(F.min_by("here", "here.entry_id").alias("here"),
                                                    F.max_by("here", "here.entry_id").alias("last"))
    between = Window.partitionBy("channel_id").orderBy("block")
    pairs = (known.select("channel_id", "here", F.lag("here").over(inside).alias("before"))
             .union(ends.select("channel_id", "here", F.lag("last").over(between).alias("before"))))
    first, last = F.col("before.entry_id") + 1, F.col("here.entry_id") - 1
    return pairs.where(first <= last).select(
        "channel_id", first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        F.col("before.ts").alias("from_ts"), F.col("here.ts").alias("to_ts"))


def sensor_faults(df: DataFrame, ranges: Mapping[str, tuple[float, float]] = C.RANGES,
                  repairable: int = C.INTERPOLATE_LIMIT) -> DataFrame:
    """Runs of more than ``repairable`` readings in which a sensor gave no value or an impossible one.

    One row per channel, sensor and run; ``end_ts`` is the time of the next good reading, null while
    the fault lasts, and ``missing`` counts the readings without a value.
    """
    good = {s: F.coalesce(F.col(s).between(*ranges[s]), F.lit(False)) for s in C.SENSORS}
    runs = series.scan(df, following={f"_end_{s}": F.when(g, F.col("ts")) for s, g in good.items()},
                       totals={f"_run_{s}": F.when(g, 1) for s, g in good.items()})
    bad = [F.when(~g, F.struct(F.lit(s).alias("sensor"), F.col(f"_run_{s}").alias("run"), F.col(f"_end_{s}").alias("end_ts"),
                               F.col(s).isNull().alias("missing"))) for s, g in good.items()]
    return (runs.select("channel_id", "entry_id", "ts", F.explode(F.array_compact(F.array(*bad))).alias("f"))
            .groupBy("channel_id", "f.sensor", "f.run").agg(
                F.min_by("entry_id", F.struct("ts", "entry_id")).alias("first_entry_id"), F.min("ts").alias("start_ts"),
                F.min("f.end_ts").alias("end_ts"), F.count("*").alias("readings"), F.count_if("f.missing").alias("missing"))
            .where(F.col("readings") > repairable).drop("run"))
