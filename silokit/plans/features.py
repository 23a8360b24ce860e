"""Feature reports: anomaly features, their scaling, the z-score stand-in flag and its
explanations, and the look-back examples of the sequence models.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect); tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit import config as C
from silokit.operators import anomaly, clean, features, forecast, series
from silokit.plans.telemetry import INTERPOLATED_SQL, READINGS_SQL
from silokit.sources import snapshot
from silokit.sources.readings import read_readings, read_sensors

KEYS = ["channel_id", "entry_id", "ts"]


def adaptive_window_length(spark: SparkSession, base: str) -> DataFrame:
    """Rolling window length of each channel's anomaly features."""
    return features.window_lengths(read_readings(spark, base))


COMPLETE_SQL = f"""
SELECT * FROM ({READINGS_SQL}) r
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND gas_value IS NOT NULL
"""

ADAPTIVE_WINDOW_LENGTH_SQL = f"""
SELECT channel_id, count(*) AS n, CAST(greatest(3, least(30, floor(count(*) / 4))) AS INTEGER) AS window
FROM ({COMPLETE_SQL}) c GROUP BY channel_id
"""


def _features(spark, base, keep_block=False):
    return features.anomaly_features(read_sensors(spark, base), keep_block=keep_block)


def rolling_means(spark: SparkSession, base: str) -> DataFrame:
    """Trailing rolling mean of each sensor with the channel's adaptive window."""
    return _features(spark, base).select(*KEYS, *[f"{s}_rolling_mean" for s in C.SENSORS])


def rolling_stds(spark: SparkSession, base: str) -> DataFrame:
    """Trailing rolling sample std of each sensor with the channel's adaptive window."""
    return _features(spark, base).select(*KEYS, *[f"{s}_rolling_std" for s in C.SENSORS])


def rates_of_change(spark: SparkSession, base: str) -> DataFrame:
    """Change of each sensor since the channel's previous complete reading."""
    return _features(spark, base).select(*KEYS, *[f"{s}_rate" for s in C.SENSORS])


def cross_sensor_features(spark: SparkSession, base: str) -> DataFrame:
    """Gas-to-temperature ratio and temperature-humidity difference."""
    return features.complete_readings(read_readings(spark, base)).select(*KEYS, "gas_temp_ratio", "temp_hum_diff")


def anomaly_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The fourteen anomaly features per complete reading."""
    return _features(spark, base).select(*KEYS, *features.FEATURES)


def _feature_sql() -> str:
    cols = []
    for s in C.SENSORS:
        cols.append(f"avg({s}) OVER w AS {s}_rolling_mean")
        cols.append(f"coalesce(stddev_samp({s}) OVER w, 0.0) AS {s}_rolling_std")
        cols.append(f"coalesce({s} - lag({s}) OVER p, 0.0) AS {s}_rate")
    return f"""
SELECT channel_id, entry_id, ts, temperature, humidity, gas_value, {', '.join(cols)},
  gas_value / (temperature + 0.000001) AS gas_temp_ratio, temperature - humidity AS temp_hum_diff
FROM (SELECT *, CAST(greatest(3, least(30, floor(count(*) OVER (PARTITION BY channel_id) / 4))) AS INTEGER) AS win
      FROM ({COMPLETE_SQL}) c0) c
WINDOW w AS (PARTITION BY channel_id ORDER BY ts, entry_id ROWS BETWEEN win - 1 PRECEDING AND CURRENT ROW),
       p AS (PARTITION BY channel_id ORDER BY ts, entry_id)
"""


FEATURES_SQL = _feature_sql()
ANOMALY_FEATURE_TABLE_SQL = FEATURES_SQL
ROLLING_MEANS_SQL = f"SELECT channel_id, entry_id, ts, temperature_rolling_mean, humidity_rolling_mean, gas_value_rolling_mean FROM ({FEATURES_SQL}) f"
ROLLING_STDS_SQL = f"SELECT channel_id, entry_id, ts, temperature_rolling_std, humidity_rolling_std, gas_value_rolling_std FROM ({FEATURES_SQL}) f"
RATES_OF_CHANGE_SQL = f"SELECT channel_id, entry_id, ts, temperature_rate, humidity_rate, gas_value_rate FROM ({FEATURES_SQL}) f"
CROSS_SENSOR_FEATURES_SQL = f"SELECT channel_id, entry_id, ts, gas_temp_ratio, temp_hum_diff FROM ({FEATURES_SQL}) f"


def standard_scaled_features(spark: SparkSession, base: str) -> DataFrame:
    """The fourteen features z-scored within each channel (population std)."""
    feats = _features(spark, base, keep_block=True).select("channel_id", "entry_id", series.BLK, *features.FEATURES)
    # stored, as the statistics and the scaling both read them and rolling windows take most of the work
    scaled = features.standard_scale(snapshot.stored_by(feats, series.partitions(feats), "channel_id", series.BLK))
    return scaled.select("channel_id", "entry_id", *[f"{c}_z" for c in features.FEATURES])


def _z(c: str) -> str:
    return (f"CASE WHEN stddev_pop({c}) OVER k > 0 THEN ({c} - avg({c}) OVER k) / stddev_pop({c}) OVER k "
            f"ELSE 0.0 END AS {c}_z")


STANDARD_SCALED_FEATURES_SQL = f"""
SELECT channel_id, entry_id, {', '.join(_z(c) for c in features.FEATURES)}
FROM ({FEATURES_SQL}) f WINDOW k AS (PARTITION BY channel_id)
"""


def _flagged(spark, base):
    return features.zscore_flag(_features(spark, base, keep_block=True)).drop(series.BLK)


def anomaly_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of flagged readings per channel, with the z-score flag."""
    return anomaly.anomaly_rate(features.zscore_flag(features.complete_readings(read_readings(spark, base))))


def _flag_sql(s: str) -> str:
    return (f"coalesce(stddev_pop({s}) OVER k > 0 AND abs({s} - avg({s}) OVER k) > 3 * stddev_pop({s}) OVER k, false)")


FLAGGED_SQL = f"""
SELECT *, CASE WHEN {' OR '.join(_flag_sql(s) for s in C.SENSORS)} THEN 1 ELSE 0 END AS anomaly
FROM ({FEATURES_SQL}) f WINDOW k AS (PARTITION BY channel_id)
"""

ANOMALY_RATE_SQL = f"""
SELECT channel_id, CAST(sum(anomaly) AS BIGINT) AS anomalies, count(*) AS total,
  100.0 * sum(anomaly) / count(*) AS pct FROM ({FLAGGED_SQL}) g GROUP BY channel_id
"""


def classify_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Flagged readings with their reason codes."""
    return anomaly.classify(_flagged(spark, base)).select(*KEYS, "category")


def _category_sql() -> str:
    parts = [f"CASE WHEN {c} > {t} THEN '{code}' END" for code, c, t in anomaly.REASONS]
    joined = f"concat_ws(' + ', {', '.join(parts)})"
    return f"CASE WHEN {joined} = '' THEN 'MULTI_SENSOR_PATTERN' ELSE {joined} END"


CATEGORY_SQL_EXPR = _category_sql()

CLASSIFY_ANOMALIES_SQL = f"""
SELECT channel_id, entry_id, ts, {CATEGORY_SQL_EXPR} AS category FROM ({FLAGGED_SQL}) g WHERE anomaly = 1
"""


def anomaly_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Flagged readings per reason-code combination across the fleet."""
    return anomaly.category_counts(anomaly.classify(_flagged(spark, base)))


ANOMALY_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS anomalies FROM ({CLASSIFY_ANOMALIES_SQL}) c GROUP BY category
"""


def fermentation_watch(spark: SparkSession, base: str) -> DataFrame:
    """Early spoilage warnings: gas creeps up while temperature rises and humidity falls."""
    return anomaly.fermentation_stretches(clean.drop_incomplete(read_readings(spark, base)))


FERMENTATION_WATCH_SQL = f"""
WITH b AS (
  SELECT channel_id, time_bucket(INTERVAL 20 MINUTE, CAST(ts AS TIMESTAMP)) AS bin, avg(gas_value) AS g,
    avg(temperature) AS t, avg(humidity) AS h, max(gas_value) AS peak
  FROM ({COMPLETE_SQL}) c GROUP BY ALL),
w AS (
  SELECT n.*, p.g AS g0, n.bin - INTERVAL 20 MINUTE * row_number() OVER (PARTITION BY n.channel_id ORDER BY n.bin) AS s
  FROM b n JOIN b p ON p.channel_id = n.channel_id AND p.bin = n.bin - INTERVAL 2 HOUR
  WHERE n.g - p.g > 1e-9 AND n.t - p.t > 1e-9 AND p.h - n.h > 1e-9 AND n.g > 54 AND n.peak <= 90)
SELECT channel_id, min(bin) AS start_ts, max(bin) AS end_ts, count(*) AS bins, arg_min(g0, bin) AS gas_before,
  arg_max(g, bin) AS gas_last
FROM w GROUP BY channel_id, s
"""


def spoilage_warning_check(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What the early spoilage warnings were worth: alarms announced or missed, and warnings that came to nothing.

    Writes the verdicts (``verdicts``) and the fleet's count of each outcome (``outcomes``) under ``out``.
    """
    out = out or f"{snapshot.shared_dir(spark)}/spoilage_check_{snapshot.run_stamp()}"
    anomaly.judged_warnings(read_readings(spark, base)).write.parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    verdicts.groupBy("outcome").agg(F.count("*").alias("events")).write.parquet(f"{out}/outcomes")
    return verdicts


SPOILAGE_WARNING_CHECK_SQL = f"""
WITH hot AS (SELECT DISTINCT channel_id, CAST(ts AS TIMESTAMP) AS ts FROM ({READINGS_SQL}) r WHERE gas_value > 90),
alarm AS (
  SELECT * FROM hot h WHERE NOT EXISTS (
    SELECT 1 FROM hot p WHERE p.channel_id = h.channel_id AND p.ts < h.ts AND p.ts >= h.ts - INTERVAL 2 HOUR)),
warning AS (
  SELECT w.channel_id, w.start_ts, w.start_ts + INTERVAL 20 MINUTE AS given, min(a.ts) AS alarm
  FROM ({FERMENTATION_WATCH_SQL}) w LEFT JOIN alarm a ON a.channel_id = w.channel_id
    AND a.ts BETWEEN w.start_ts + INTERVAL 20 MINUTE AND w.start_ts + INTERVAL 20 MINUTE + INTERVAL 48 HOUR
  GROUP BY ALL)
SELECT a.channel_id, a.ts, CASE WHEN min(w.given) IS NULL THEN 'missed' ELSE 'warned' END AS outcome,
  (epoch_us(a.ts) - epoch_us(min(w.given))) / 3.6e9 AS lead_hours
FROM alarm a LEFT JOIN warning w ON w.channel_id = a.channel_id AND w.alarm = a.ts GROUP BY a.channel_id, a.ts
UNION ALL
SELECT w.channel_id, w.start_ts, CASE WHEN e.last < w.given + INTERVAL 48 HOUR THEN 'open' ELSE 'false_alarm' END, NULL
FROM warning w JOIN (SELECT channel_id, max(CAST(ts AS TIMESTAMP)) AS last FROM silo_readings GROUP BY ALL) e
  ON e.channel_id = w.channel_id WHERE w.alarm IS NULL
"""


# Sequence-model inputs -------------------------------------------------------------------------

def _model_rows(spark, base):
    return features.model_rows_ranked(read_sensors(spark, base, ("temperature", "humidity")))


def minmax_scaled(spark: SparkSession, base: str) -> DataFrame:
    """Temperature and humidity scaled to 0..1 per channel, with the restored values."""
    ranked = series.with_blocks(_model_rows(spark, base), halo=0)
    scaled = features.minmax_scale(ranked)
    return scaled.select(
        "channel_id", "entry_id", "temperature_scaled", "humidity_scaled",
        features.minmax_restore(F.col("temperature_scaled"), F.col("_min_temperature"), F.col("_max_temperature"))
        .alias("temperature_restored"),
        features.minmax_restore(F.col("humidity_scaled"), F.col("_min_humidity"), F.col("_max_humidity"))
        .alias("humidity_restored"))


MODEL_ROWS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts, entry_id) - 1 AS pos,
  count(*) OVER (PARTITION BY channel_id) AS n
FROM ({INTERPOLATED_SQL}) i WHERE temperature IS NOT NULL AND humidity IS NOT NULL
"""


def _scaled_sql(c: str) -> str:
    lo, hi = f"min({c}) OVER k", f"max({c}) OVER k"
    return f"CASE WHEN {hi} > {lo} THEN ({c} - {lo}) / ({hi} - {lo}) ELSE 0.0 END"


SCALED_ROWS_SQL = f"""
SELECT *, {_scaled_sql('temperature')} AS temperature_scaled, {_scaled_sql('humidity')} AS humidity_scaled
FROM ({MODEL_ROWS_SQL}) m WINDOW k AS (PARTITION BY channel_id)
"""

MINMAX_SCALED_SQL = f"""
SELECT channel_id, entry_id, temperature_scaled, humidity_scaled, temperature AS temperature_restored,
  humidity AS humidity_restored FROM ({SCALED_ROWS_SQL}) s
"""


def lookback_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Examples: the previous 72 model rows' [temperature, humidity] and the row's own pair."""
    ex = features.lookback_examples(_model_rows(spark, base))
    return ex.select("channel_id", "entry_id", "ts", "x", "y")


def _examples_sql(t: str, h: str, source: str) -> str:
    return f"""
SELECT channel_id, entry_id, ts,
  list([{t}, {h}]) OVER (PARTITION BY channel_id ORDER BY pos ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) AS x,
  [{t}, {h}] AS y, pos, n,
  CASE WHEN pos - 72 < floor((n - 72) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM ({source}) m QUALIFY pos >= 72
"""


LOOKBACK_SEQUENCES_SQL = f"SELECT channel_id, entry_id, ts, x, y FROM ({_examples_sql('temperature', 'humidity', MODEL_ROWS_SQL)}) e"


def chronological_split(spark: SparkSession, base: str) -> DataFrame:
    """Train/test label of each look-back example, in time order per channel."""
    return features.split_labels(_model_rows(spark, base)).select("channel_id", "entry_id", "ts", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT channel_id, entry_id, ts, CASE WHEN pos - 72 < floor((n - 72) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM ({MODEL_ROWS_SQL}) m WHERE pos >= 72
"""


def lstm_training_examples(spark: SparkSession, base: str) -> DataFrame:
    """Scaled look-back examples with their train/test labels."""
    ranked = series.with_blocks(_model_rows(spark, base), halo=0).drop(series.HALO)
    scaled = features.minmax_scale(ranked).drop(series.BLK)
    ex = features.lookback_examples(scaled, ("temperature_scaled", "humidity_scaled"))
    return ex.select("channel_id", "entry_id", "ts", "x", "y", "split")


LSTM_TRAINING_EXAMPLES_SQL = f"SELECT channel_id, entry_id, ts, x, y, split FROM ({_examples_sql('temperature_scaled', 'humidity_scaled', SCALED_ROWS_SQL)}) e"


def forecast_errors(spark: SparkSession, base: str) -> DataFrame:
    """MAE and RMSE of a previous-value predictor on each channel's test examples."""
    ranked = _model_rows(spark, base)
    blocks = series.with_blocks(ranked, halo=1)
    prev = series.block_window()
    cols = ("temperature", "humidity")
    with_prev = blocks
    for c in cols:
        with_prev = with_prev.withColumn(f"_prev_{c}", F.lag(c).over(prev))
    tests = features.split_labels(series.drop_halo(with_prev)).where(F.col("split") == "test")
    long = tests.select("channel_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).alias("actual"), F.col(f"_prev_{c}").alias("predicted"))
        for c in cols])).alias("e")).select("channel_id", "e.*")
    return errors(long)


def errors(pred: DataFrame) -> DataFrame:
    """``n_test``, MAE and RMSE per channel and metric of ``predicted`` against ``actual``."""
    err = F.col("predicted") - F.col("actual")
    return (pred.groupBy("channel_id", "metric")
            .agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


FORECAST_ERRORS_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
p AS (SELECT *, lag(temperature) OVER w AS pt, lag(humidity) OVER w AS ph FROM m
      WINDOW w AS (PARTITION BY channel_id ORDER BY pos)),
t AS (SELECT * FROM p WHERE pos >= 72 AND NOT (pos - 72 < floor((n - 72) * 0.8)))
SELECT channel_id, 'temperature' AS metric, count(*) AS n_test, avg(abs(pt - temperature)) AS mae,
  sqrt(avg((pt - temperature) * (pt - temperature))) AS rmse FROM t GROUP BY channel_id
UNION ALL
SELECT channel_id, 'humidity', count(*), avg(abs(ph - humidity)), sqrt(avg((ph - humidity) * (ph - humidity)))
FROM t GROUP BY channel_id
"""


def mold_risk(spark: SparkSession, base: str) -> DataFrame:
    """Share of each channel's model rows in the mold growth zone."""
    return forecast.mold_risk(clean.model_rows(read_readings(spark, base)))


MOLD_RISK_SQL = f"""
SELECT channel_id, count(*) AS rows,
  CAST(sum(CASE WHEN temperature BETWEEN 20 AND 40 AND humidity >= 65 THEN 1 ELSE 0 END) AS BIGINT) AS zone_rows,
  100.0 * sum(CASE WHEN temperature BETWEEN 20 AND 40 AND humidity >= 65 THEN 1 ELSE 0 END) / count(*) AS pct
FROM ({MODEL_ROWS_SQL}) m GROUP BY channel_id
"""
