"""The firmware's rules applied to recorded readings: fan, alarm status, notification routing,
dashboard state and per-channel status counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silokit import config as C
from silokit.functions import columns as X
from silokit.operators import clean, series, throttle


def with_device_state(df: DataFrame, key: str = C.KEY, order: Sequence[str] = C.ORDER) -> DataFrame:
    """Held temperature and humidity, fan, status and notice of every reading."""
    held = clean.hold_last_valid(df, key=key, order=order)
    status = X.alert_status("held_humidity", "gas_value", "motion")
    return (held.withColumn("fan_on", X.fan_on("held_humidity", "gas_value"))
            .withColumn("status", status)
            .withColumn("notice", X.notice("status"))
            .drop(series.SEG))


def fan_rule(df: DataFrame) -> DataFrame:
    """Whether the fan runs at each reading: held humidity above 50 or gas above 90."""
    held = clean.hold_last_valid(df, {"held_humidity": "humidity"})
    return held.select("channel_id", "entry_id", "ts", "held_humidity",
                       X.fan_on("held_humidity", "gas_value").alias("fan_on"))


def alert_status(df: DataFrame) -> DataFrame:
    """Alarm status of each reading by the firmware's priority rules."""
    held = clean.hold_last_valid(df, {"held_humidity": "humidity"})
    return held.select("channel_id", "entry_id", "ts",
                       X.alert_status("held_humidity", "gas_value", "motion").alias("status"))


def alert_routing(df: DataFrame) -> DataFrame:
    """Status with its notification class and buzzer pattern."""
    st = alert_status(df)
    return st.select("channel_id", "entry_id", "ts", "status",
                     X.notice("status").alias("notice"), X.alarm("status").alias("alarm"))


def fleet_status_counts(df: DataFrame) -> DataFrame:
    """Per channel and status: number of readings and how many of them had the fan on."""
    held = clean.hold_last_valid(df, {"held_humidity": "humidity"})
    tagged = held.select("channel_id",
                         X.alert_status("held_humidity", "gas_value", "motion").alias("status"),
                         X.fan_on("held_humidity", "gas_value").alias("fan_on"))
    return (tagged.groupBy("channel_id", "status")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("fan_on").cast("long")).alias("fan_on")))


def latest_status(df: DataFrame) -> DataFrame:
    """Dashboard state of every channel from its last reading.

    The held values at the last reading are the channel's last non-null values, so this is a
    plain aggregate (partial aggregation map-side) with no window and no hot task.
    """
    order_key = F.struct("ts", "entry_id")
    last = (df.groupBy("channel_id").agg(
        F.max_by(F.struct("ts", "gas_value", "motion"), order_key).alias("r"),
        F.max_by("temperature", F.when(F.col("temperature").isNotNull(), order_key)).alias("t"),
        F.max_by("humidity", F.when(F.col("humidity").isNotNull(), order_key)).alias("h")))
    state = last.select("channel_id", F.col("r.ts").alias("ts"),
                        F.coalesce("t", F.lit(0.0)).alias("held_temperature"),
                        F.coalesce("h", F.lit(0.0)).alias("held_humidity"),
                        F.col("r.gas_value").alias("gas_value"), F.col("r.motion").alias("motion"))
    return dashboard(state)


def dashboard(state: DataFrame) -> DataFrame:
    """Labels of the dashboard from a channel's held values, gas and motion."""
    status = X.alert_status("held_humidity", "gas_value", "motion")
    return state.select(
        "channel_id", "ts", status.alias("status"),
        F.when(status == C.SAFE, "safe").otherwise("danger").alias("level"),
        X.round_half_up("held_temperature", 1).alias("temperature"),
        X.round_half_up("held_humidity", 1).alias("humidity"),
        "gas_value",
        F.when(X.fan_on("held_humidity", "gas_value"), "PURGING AIR").otherwise("OFF").alias("fan"),
        F.when(F.col("motion") == 1, "MOVEMENT DETECTED!").otherwise("No Motion").alias("motion"))


def alert_cooldown(df: DataFrame, seconds: float = C.ALERT_COOLDOWN_S) -> DataFrame:
    """Alerts actually sent: non-SAFE readings, at most one per channel per ``seconds``, all
    alert kinds sharing one clock."""
    state = with_device_state(df)
    sent = throttle.rate_limit(state, F.col("status") != C.SAFE, seconds)
    return sent.where("sent").drop("sent")


def throttle_uploads(df: DataFrame, seconds: float = C.UPLOAD_INTERVAL_S) -> DataFrame:
    """Readings a device uploads when it sends at most once per ``seconds``; the others are lost."""
    held = clean.hold_last_valid(df)
    return throttle.rate_limit(held, None, seconds).where("sent").drop("sent")


def incidents(df: DataFrame, seconds: float = C.ALERT_COOLDOWN_S) -> DataFrame:
    """One row per unbroken run of a channel's alert readings: when it began and ended, its worst
    status and peaks, and how many notifications the shared cooldown let through."""
    safe = F.col("status") == C.SAFE
    runs = series.scan(with_device_state(df), following={"end_ts": F.when(safe, F.col("ts"))},
                       totals={"run": F.when(safe, 1)})
    flagged = throttle.rate_limit(runs.drop(series.SEG), F.col("status") != C.SAFE, seconds)
    by_priority = F.array_position(F.array(*[F.lit(s) for s in C.NOTICE]), F.col("status"))
    return (flagged.groupBy("channel_id", "run").agg(
        F.min_by("entry_id", F.struct("ts", "entry_id")).alias("first_entry_id"), F.min("ts").alias("start_ts"),
        F.min("end_ts").alias("end_ts"), F.count("*").alias("readings"), F.min_by("status", by_priority).alias("worst"),
        F.max("gas_value").alias("peak_gas"), F.max("held_humidity").alias("peak_humidity"),
        F.count_if("sent").alias("notifications")).drop("run"))
