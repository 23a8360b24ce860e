"""Filters, ordering and gap filling of readings.

All functions take and return DataFrames keyed by ``channel_id`` and ordered by
``(ts, entry_id)``; ordered work goes through ``silokit.operators.series`` so that a long
channel is split over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silokit import config as C
from silokit.operators import series


def _instant(as_of: str | dt.datetime):
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def last_days(df: DataFrame, days: float, as_of: str | dt.datetime) -> DataFrame:
    """Readings with ``ts >= as_of - days``; ``as_of`` is not an upper bound.

    A plain filter on the scan column, which Spark pushes down to the Parquet reader.
    """
    start = F.timestamp_micros(F.unix_micros(_instant(as_of)) - F.lit(int(round(days * 86400e6))))
    return df.where(F.col("ts") >= start)


def time_window(df: DataFrame, days: float, as_of: str | dt.datetime) -> DataFrame:
    """Readings with ``as_of - days <= ts < as_of``."""
    return last_days(df, days, as_of).where(F.col("ts") < _instant(as_of))


def order_readings(df: DataFrame, key: str = C.KEY, order: Sequence[str] = C.ORDER) -> DataFrame:
    """Number each channel's readings 0, 1, ... in ``(ts, entry_id)`` order as ``position``."""
    return (series.with_position(df, key, order, pos="position")
            .drop(series.SEG, "n"))


def last_n(df: DataFrame, n: int = 8000, key: str = C.KEY,
           order: Sequence[str] = C.ORDER) -> DataFrame:
    """The ``n`` last readings of every channel, with their ``position`` among the kept rows.

    Counts per time slice show which of the newest slices hold them; only these are put in order.
    """
    sliced = series.segment(df, order[0])
    later = Window.partitionBy(key).orderBy(F.desc(series.SEG)).rowsBetween(Window.unboundedPreceding, -1)
    newest = (sliced.groupBy(key, series.SEG).agg(F.count("*").alias("rows"))
              .withColumn("later", F.coalesce(F.sum("rows").over(later), F.lit(0))).where(F.col("later") < n))
    ranked = series.with_position(sliced.join(newest.select(key, series.SEG), [key, series.SEG], "left_semi"), key, order, pos="_pos", count="_n")
    first_kept = F.greatest(F.col("_n") - n, F.lit(0))
    return (ranked.where(F.col("_pos") >= first_kept)
            .withColumn("position", F.col("_pos") - first_kept)
            .drop("_pos", "_n", series.SEG))


def recent_fetch(df: DataFrame, as_of: str | dt.datetime, days: float = 7, n: int = 8000,
                 key: str = C.KEY, order: Sequence[str] = C.ORDER) -> DataFrame:
    """Emulate the feed service's fetch: the ``n`` latest readings of each channel with
    ``as_of - days <= ts < as_of``, numbered from 0 in time order."""
    return last_n(time_window(df, days, as_of), n, key, order)


def drop_incomplete(df: DataFrame, cols: Sequence[str] = C.SENSORS) -> DataFrame:
    """Keep readings where every column of ``cols`` is non-null."""
    return df.dropna(subset=list(cols))


def clip_ranges(df: DataFrame, bounds: Mapping[str, tuple[float, float]] = C.RANGES) -> DataFrame:
    """Clamp each column to its range; NULL stays NULL."""
    out = df
    for name, (lo, hi) in bounds.items():
        if name in df.columns:
            c = F.col(name)
            out = out.withColumn(name, F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi))))
    return out


def hold_last_valid(df: DataFrame, cols: Mapping[str, str] | None = None, initial: float = 0.0,
                    key: str = C.KEY, order: Sequence[str] = C.ORDER) -> DataFrame:
    """Add ``held_<col>``: the latest non-null value at or before the reading, ``initial`` before
    any, as the device keeps its last good read when a sensor read fails."""
    cols = cols or {"held_temperature": "temperature", "held_humidity": "humidity"}
    held = series.last_valid(df, dict(cols), key, order)
    for name in cols:
        held = held.withColumn(name, F.coalesce(F.col(name), F.lit(float(initial))))
    return held


def interpolate_gaps(df: DataFrame, cols: Sequence[str] = ("temperature", "humidity"),
                     limit: int = C.INTERPOLATE_LIMIT, key: str = C.KEY,
                     order: Sequence[str] = C.ORDER) -> DataFrame:
    """Linear interpolation by row position, filling at most ``limit`` nulls after each value.

    A null run between values ``a`` at position ``p`` and ``b`` at ``q`` gets
    ``a + (b - a)(i - p)/(q - p)`` on its first ``limit`` places; leading nulls stay; up to
    ``limit`` trailing nulls take the last value.
    """
    both = series.scan(df, latest={f"_prev_{c}": c for c in cols}, following={f"_next_{c}": c for c in cols},
                       pos="_pos", at="_at", key=key, order=order)
    filled = {}
    for c in cols:
        before, after = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        gap, width = F.col("_pos") - F.col(f"_prev_{c}_at"), F.col(f"_next_{c}_at") - F.col(f"_prev_{c}_at")
        rise = F.coalesce((after - before) * gap / width, F.lit(0.0))  # no next value: the last one stays
        filled[c] = F.coalesce(c, F.when(gap <= limit, before + rise))
    return both.select(*[filled[c].alias(c) if c in filled else c for c in df.columns if c != series.SEG])


def model_rows(df: DataFrame, key: str = C.KEY, order: Sequence[str] = C.ORDER) -> DataFrame:
    """Rows the forecasting models read: temperature and humidity gap-filled, rows still missing
    either dropped."""
    return drop_incomplete(interpolate_gaps(df, key=key, order=order), ("temperature", "humidity"))
