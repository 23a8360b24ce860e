"""Features of complete readings for anomaly detection, and look-back examples for sequence models.

Rolling statistics use a per-channel window of ``max(3, min(30, n // 4))`` rows for a channel
with ``n`` complete readings. Window frames must have constant bounds, so channels of 120 rows or
more (window 30) use a 30-row frame directly; shorter channels take the last ``window`` values of
a 30-row frame. All frames run inside position blocks with a halo (``series.with_blocks``), so a
long channel is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silokit import config as C
from silokit.operators import clean, series
from silokit.sources.snapshot import stored_by

FEATURES = [
    "temperature", "humidity", "gas_value",
    "temperature_rolling_mean", "temperature_rolling_std", "temperature_rate",
    "humidity_rolling_mean", "humidity_rolling_std", "humidity_rate",
    "gas_value_rolling_mean", "gas_value_rolling_std", "gas_value_rate",
    "gas_temp_ratio", "temp_hum_diff",
]


def adaptive_window(n: str | Column = "n", cap: int = C.WINDOW_CAP, floor: int = C.WINDOW_FLOOR) -> Column:
    """``max(floor, min(cap, n // 4))``."""
    n = F.col(n) if isinstance(n, str) else n
    return F.greatest(F.lit(floor), F.least(F.lit(cap), F.floor(n / 4))).cast("int")


def window_lengths(df: DataFrame, sensors: Sequence[str] = C.SENSORS, key: str = C.KEY) -> DataFrame:
    """Per channel: number of complete readings and the rolling window length they give."""
    complete = clean.drop_incomplete(df, sensors)
    return complete.groupBy(key).agg(F.count(F.lit(1)).alias("n")).withColumn("window", adaptive_window("n"))


def complete_readings(df: DataFrame, sensors: Sequence[str] = C.SENSORS) -> DataFrame:
    """Readings with every sensor present, with the features that need no other reading."""
    return _with_own_features(clean.drop_incomplete(df, sensors))


def _with_own_features(complete: DataFrame) -> DataFrame:
    return complete.withColumns({
        "gas_temp_ratio": F.coalesce(F.try_divide(F.col("gas_value"), F.col("temperature") + F.lit(1e-6)), F.lit(0.0)),
        "temp_hum_diff": F.col("temperature") - F.col("humidity")})


def _short_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.size(values)


def _short_std(values: Column, mean: Column) -> Column:
    squares = F.aggregate(values, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(F.size(values) > 1, F.sqrt(squares / (F.size(values) - 1))).otherwise(F.lit(0.0))


def _rolling(blocks: DataFrame, sensors: Sequence[str], cap: int) -> DataFrame:
    """Rolling mean and std, and the change since the previous reading, in one window pass."""
    before = series.block_window()
    frame = before.rowsBetween(-(cap - 1), 0)
    short = F.col("n") < 4 * cap
    out = blocks.select(
        "*", *[F.avg(s).over(frame).alias(f"{s}_rolling_mean") for s in sensors],
        *[F.coalesce(F.stddev_samp(s).over(frame), F.lit(0.0)).alias(f"{s}_rolling_std") for s in sensors],
        *[F.coalesce(F.col(s) - F.lag(s).over(before), F.lit(0.0)).alias(f"{s}_rate") for s in sensors],
        *[F.collect_list(F.when(short, F.col(s))).over(frame).alias(f"_last_{s}") for s in sensors])
    window = F.col("window")
    for s in sensors:
        last, mean, std = F.col(f"_last_{s}"), f"{s}_rolling_mean", f"{s}_rolling_std"
        values = F.slice(last, F.greatest(F.size(last) - window + 1, F.lit(1)), window)
        out = out.withColumn(f"_last_{s}", values)
        out = out.withColumn(mean, F.when(short, _short_mean(last)).otherwise(F.col(mean)))
        out = out.withColumn(std, F.when(short, _short_std(last, F.col(mean))).otherwise(F.col(std)))
    return out.drop(*[f"_last_{s}" for s in sensors])


def anomaly_features(df: DataFrame, sensors: Sequence[str] = C.SENSORS, key: str = C.KEY,
                     order: Sequence[str] = C.ORDER, cap: int = C.WINDOW_CAP,
                     floor: int = C.WINDOW_FLOOR, keep_block: bool = False) -> DataFrame:
    """The fourteen anomaly features of every complete reading (plus ``n`` and ``window``).

    With ``keep_block`` the result keeps ``_blk`` for ``series.join_per_key``.
    """
    ranked = series.with_position(clean.drop_incomplete(df, sensors), key, order).drop(series.SEG)
    return ranked_features(ranked, sensors, cap, floor, keep_block)


def ranked_features(ranked: DataFrame, sensors: Sequence[str] = C.SENSORS, cap: int = C.WINDOW_CAP,
                    floor: int = C.WINDOW_FLOOR, keep_block: bool = False) -> DataFrame:
    """``anomaly_features`` of complete readings that have their place ``pos``, and the channel's length ``n``.

    Features that need no other reading are worked out last, so that they need not move to their block."""
    ranked = ranked.withColumn("window", adaptive_window("n", cap, floor))
    rolled = _rolling(series.with_blocks(ranked, halo=cap - 1), sensors, cap)
    return _with_own_features(series.drop_halo(rolled, keep_block=keep_block))


def scaler_stats(features: DataFrame, cols: Sequence[str] = FEATURES, key: str = C.KEY) -> DataFrame:
    """Per channel: row count ``_n``, mean ``_mu_<c>`` and population std ``_sd_<c>`` of each column."""
    return features.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_mu_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols])


def apply_scaler(features: DataFrame, stats: DataFrame, sizes: DataFrame, cols: Sequence[str] = FEATURES,
                 key: str = C.KEY, suffix: str = "_z") -> DataFrame:
    """``(f - mean) / std`` per channel with saved statistics, 0 where the std is 0.

    ``features`` carry ``_blk``; ``sizes`` gives each channel's row count ``n`` in ``features``
    so that the statistics are joined block by block. Channels without statistics drop out."""
    per_key = stats.drop("_n").join(sizes.select(key, F.col("n").alias("_cnt")), key)
    joined = series.join_per_key(features, per_key, key, count="_cnt")
    zs = [F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}"))
          .otherwise(F.lit(0.0)).alias(f"{c}{suffix}") for c in cols]
    drop = {"_cnt", *[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols]}
    return joined.select(*[c for c in joined.columns if c not in drop], *zs)


def complete_sizes(df: DataFrame, sensors: Sequence[str] = C.SENSORS, key: str = C.KEY) -> DataFrame:
    """Number of complete readings ``n`` per channel."""
    return clean.drop_incomplete(df, sensors).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def standard_scale(features: DataFrame, cols: Sequence[str] = FEATURES, key: str = C.KEY,
                   suffix: str = "_z", stats: DataFrame | None = None) -> DataFrame:
    """Z-score each column within its channel with the population std; 0 where the std is 0.

    ``features`` must carry ``_blk`` (``anomaly_features(keep_block=True)``) so that the
    per-channel statistics are joined block by block. ``stats`` may hold their stored ``scaler_stats``.
    """
    stats = scaler_stats(features, cols, key) if stats is None else stats
    joined = series.join_per_key(features, stats, key, count="_n")
    zs = [F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}"))
          .otherwise(F.lit(0.0)).alias(f"{c}{suffix}") for c in cols]
    drop = ["_n", *[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols]]
    return joined.select(*[c for c in joined.columns if c not in drop], *zs)


def zscore_flag(features: DataFrame, sensors: Sequence[str] = C.SENSORS, key: str = C.KEY,
                k: float = 3.0) -> DataFrame:
    """Stand-in anomaly flag: any raw sensor more than ``k`` population stds from its channel
    mean (a sensor with std 0 never flags). The statistics are joined block by block where rows carry
    ``_blk``, else by time slice."""
    stats = features.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(s).alias(f"_mu_{s}") for s in sensors], *[F.stddev_pop(s).alias(f"_sd_{s}") for s in sensors])
    if series.BLK in features.columns:
        joined = series.join_per_key(features, stats, key, count="_n")
    else:
        joined = series.join_per_slice(series.segment(features), stats, key).drop(series.SEG)
    flag = F.lit(False)
    for s in sensors:
        flag = flag | F.coalesce((F.col(f"_sd_{s}") > 0) & (F.abs(F.col(s) - F.col(f"_mu_{s}")) > k * F.col(f"_sd_{s}")),
                                 F.lit(False))
    drop = ["_n", *[f"_mu_{s}" for s in sensors], *[f"_sd_{s}" for s in sensors]]
    return joined.withColumn("anomaly", flag.cast("int")).drop(*drop)


def minmax_scale(df: DataFrame, cols: Sequence[str] = ("temperature", "humidity"), key: str = C.KEY,
                 suffix: str = "_scaled") -> DataFrame:
    """Scale each column to 0..1 within its channel (0 where max = min) and keep ``_min_<c>``,
    ``_max_<c>`` for the inverse. Needs ``_blk``."""
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                *[F.min(c).alias(f"_min_{c}") for c in cols],
                                *[F.max(c).alias(f"_max_{c}") for c in cols])
    joined = series.join_per_key(df, stats, key, count="_n").drop("_n")
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        joined = joined.withColumn(f"{c}{suffix}", F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    return joined


def minmax_restore(scaled: Column, lo: Column, hi: Column) -> Column:
    """Inverse of ``minmax_scale``: ``scaled * (max - min) + min``."""
    return scaled * (hi - lo) + lo


def model_rows_ranked(df: DataFrame, key: str = C.KEY, order: Sequence[str] = C.ORDER,
                      cols: Sequence[str] = ("temperature", "humidity")) -> DataFrame:
    """Model rows (gap-filled, complete temperature and humidity) with ``pos`` and ``n``.

    They are stored by time slice, as they are read several times and filling gaps takes most of the work."""
    rows = series.segment(clean.model_rows(df, key, order), order[0]).select(key, *order, *cols, series.SEG)
    rows = stored_by(rows, series.partitions(rows), key, series.SEG)
    return series.with_position(rows, key, order).drop(series.SEG)


def lookback_examples(ranked: DataFrame, cols: Sequence[str] = ("temperature", "humidity"),
                      lookback: int = C.LOOKBACK, train_share: float = C.TRAIN_SHARE) -> DataFrame:
    """Sliding examples over ranked model rows: ``x`` the previous ``lookback`` rows' values
    (oldest first), ``y`` the row's own values, ``split`` the chronological train/test label.
    ``cols`` may name scaled columns."""
    blocks = series.with_blocks(ranked, halo=lookback)
    frame = series.block_window().rowsBetween(-lookback, -1)
    pair = F.array(*[F.col(c) for c in cols])
    out = (blocks.withColumn("x", F.collect_list(pair).over(frame))
           .withColumn("y", pair))
    out = series.drop_halo(out, keep_block=True).where(F.col("pos") >= lookback)
    m = F.col("n") - lookback
    return out.withColumn("split", F.when(F.col("pos") - lookback < F.floor(m * train_share), "train")
                          .otherwise("test"))


def split_labels(ranked: DataFrame, lookback: int = C.LOOKBACK, train_share: float = C.TRAIN_SHARE) -> DataFrame:
    """Train/test label of every example without building the look-back arrays."""
    m = F.col("n") - lookback
    return (ranked.where(F.col("pos") >= lookback)
            .withColumn("split", F.when(F.col("pos") - lookback < F.floor(m * train_share), "train")
                        .otherwise("test")))
