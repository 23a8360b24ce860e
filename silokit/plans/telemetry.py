"""Reports over the readings archive: ordering, windows, cleaning, profiles and firmware rules.

Each function takes the Spark session and the folder holding the tables and returns the report
as a DataFrame. The ``*_SQL`` constants state the same result in plain SQL over the raw tables
(DuckDB dialect); the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit.functions import columns as X
from silokit.operators import alerts, clean, profile
from silokit.sources.readings import READING_COLUMNS, read_readings, read_table

AS_OF = "2026-03-01T00:00:00Z"

# Distinct readings of the archive with NaN read as NULL.
READINGS_SQL = """
SELECT DISTINCT channel_id, entry_id, ts,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(gas_value) THEN NULL ELSE gas_value END AS gas_value,
       motion, received_at
FROM silo_readings
"""

HELD_SQL = f"""
SELECT *,
  coalesce(last_value(temperature IGNORE NULLS) OVER w, 0.0) AS held_temperature,
  coalesce(last_value(humidity IGNORE NULLS) OVER w, 0.0) AS held_humidity
FROM ({READINGS_SQL}) r
WINDOW w AS (PARTITION BY channel_id ORDER BY ts, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STATUS_SQL_EXPR = """CASE WHEN gas_value > 90 THEN 'SPOILAGE ALERT!'
  WHEN held_humidity > 60 THEN 'HIGH HUMIDITY ALERT!'
  WHEN motion = 1 THEN 'INTRUDER DETECTED!' ELSE 'SAFE' END"""

FAN_SQL_EXPR = "(coalesce(held_humidity > 50, false) OR coalesce(gas_value > 90, false))"


def order_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's readings numbered 0, 1, ... in (ts, entry_id) order."""
    return clean.order_readings(read_readings(spark, base)).select(
        "channel_id", "position", "entry_id", "ts")


ORDER_READINGS_SQL = f"""
SELECT channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY ts, entry_id) - 1 AS position,
       entry_id, ts
FROM ({READINGS_SQL}) r
"""


def last_days_window(spark: SparkSession, base: str, days: float = 3, as_of: str = AS_OF) -> DataFrame:
    """Readings from the last ``days`` days before ``as_of`` (no upper bound)."""
    return clean.last_days(read_readings(spark, base), days, as_of)


LAST_DAYS_WINDOW_SQL = f"""
SELECT * FROM ({READINGS_SQL}) r WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 3 DAY
"""


def latest_n_readings(spark: SparkSession, base: str, n: int = 8000) -> DataFrame:
    """The ``n`` most recent readings of every channel."""
    return clean.last_n(read_readings(spark, base), n).select(*READING_COLUMNS)


LATEST_N_READINGS_SQL = f"""
SELECT channel_id, entry_id, ts, temperature, humidity, gas_value, motion FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts DESC, entry_id DESC) AS rn
  FROM ({READINGS_SQL}) r) WHERE rn <= 8000
"""


def recent_readings_fetch(spark: SparkSession, base: str, as_of: str = AS_OF, days: float = 7,
                          n: int = 8000) -> DataFrame:
    """The feed service's answer: latest ``n`` readings per channel within ``days`` before ``as_of``."""
    out = clean.recent_fetch(read_readings(spark, base), as_of, days, n)
    return out.select("channel_id", "position", "entry_id", "ts", "temperature", "humidity",
                      "gas_value", "motion")


RECENT_READINGS_FETCH_SQL = f"""
SELECT channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY ts, entry_id) - 1 AS position,
       entry_id, ts, temperature, humidity, gas_value, motion FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts DESC, entry_id DESC) AS rn
  FROM ({READINGS_SQL}) r
  WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 7 DAY AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
) WHERE rn <= 8000
"""


def complete_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings with temperature, humidity and gas all present."""
    return clean.drop_incomplete(read_readings(spark, base)).select(*READING_COLUMNS)


COMPLETE_READINGS_SQL = f"""
SELECT channel_id, entry_id, ts, temperature, humidity, gas_value, motion FROM ({READINGS_SQL}) r
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND gas_value IS NOT NULL
"""


def clip_sensor_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Sensor values clamped to their physical ranges."""
    return clean.clip_ranges(read_readings(spark, base)).select(
        "channel_id", "entry_id", "ts", "temperature", "humidity", "gas_value")


CLIP_SENSOR_RANGES_SQL = f"""
SELECT channel_id, entry_id, ts,
  CASE WHEN temperature IS NULL THEN NULL ELSE least(greatest(temperature, 0.0), 60.0) END AS temperature,
  CASE WHEN humidity IS NULL THEN NULL ELSE least(greatest(humidity, 0.0), 100.0) END AS humidity,
  CASE WHEN gas_value IS NULL THEN NULL ELSE least(greatest(gas_value, 0.0), 1023.0) END AS gas_value
FROM ({READINGS_SQL}) r
"""


def hold_last_valid(spark: SparkSession, base: str) -> DataFrame:
    """Failed temperature and humidity reads replaced by the last good value (0.0 before any)."""
    return clean.hold_last_valid(read_readings(spark, base)).select(
        "channel_id", "entry_id", "ts", "held_temperature", "held_humidity")


HOLD_LAST_VALID_SQL = f"SELECT channel_id, entry_id, ts, held_temperature, held_humidity FROM ({HELD_SQL}) h"


def interpolate_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Short gaps of temperature and humidity filled linearly by row position (limit 5)."""
    return clean.interpolate_gaps(read_readings(spark, base)).select(
        "channel_id", "entry_id", "ts", "temperature", "humidity")


def _interpolate_sql_expr(c: str) -> str:
    return f"""CASE WHEN {c} IS NOT NULL THEN {c}
      WHEN p_{c} IS NULL OR pos - p_{c} > 5 THEN NULL
      WHEN q_{c} IS NULL THEN a_{c}
      ELSE a_{c} + (b_{c} - a_{c}) * (pos - p_{c}) / (q_{c} - p_{c}) END"""


INTERPOLATED_SQL = f"""
SELECT channel_id, entry_id, ts, received_at, gas_value, motion,
  {_interpolate_sql_expr('temperature')} AS temperature,
  {_interpolate_sql_expr('humidity')} AS humidity
FROM (
  SELECT *,
    last_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS p_temperature,
    last_value(temperature IGNORE NULLS) OVER wb AS a_temperature,
    first_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS q_temperature,
    first_value(temperature IGNORE NULLS) OVER wf AS b_temperature,
    last_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS p_humidity,
    last_value(humidity IGNORE NULLS) OVER wb AS a_humidity,
    first_value(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS q_humidity,
    first_value(humidity IGNORE NULLS) OVER wf AS b_humidity
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts, entry_id) - 1 AS pos
        FROM ({READINGS_SQL}) r0) r
  WINDOW wb AS (PARTITION BY channel_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY channel_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
) x
"""

INTERPOLATE_GAPS_SQL = f"SELECT channel_id, entry_id, ts, temperature, humidity FROM ({INTERPOLATED_SQL}) i"


def time_coverage(spark: SparkSession, base: str) -> DataFrame:
    """First and last reading time and reading count per channel."""
    return profile.time_coverage(read_readings(spark, base))


TIME_COVERAGE_SQL = f"""
SELECT channel_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
FROM ({READINGS_SQL}) r GROUP BY channel_id
"""


def describe_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the four sensors per channel, as the ingest profile prints them."""
    return profile.describe_sensors(read_readings(spark, base))


def _long_sensors_sql(sensors) -> str:
    parts = [f"SELECT channel_id, '{s}' AS sensor, CAST({s} AS DOUBLE) AS value FROM ({READINGS_SQL}) r "
             f"WHERE {s} IS NOT NULL" for s in sensors]
    return " UNION ALL ".join(parts)


DESCRIBE_SENSORS_SQL = f"""
SELECT channel_id, sensor, count(*) AS count, round_even(avg(value), 2) AS mean,
  round_even(stddev_samp(value), 2) AS std, round_even(min(value), 2) AS min,
  round_even(quantile_cont(value, 0.25), 2) AS p25, round_even(quantile_cont(value, 0.5), 2) AS p50,
  round_even(quantile_cont(value, 0.75), 2) AS p75, round_even(max(value), 2) AS max
FROM ({_long_sensors_sql(['temperature', 'humidity', 'gas_value', 'motion'])}) l
GROUP BY channel_id, sensor
"""


def approx_sensor_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 95th percentile per channel and sensor in one pass."""
    return profile.approx_quantiles(read_readings(spark, base))


def missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and share per channel and sensor, where some are missing."""
    return profile.missing_report(read_readings(spark, base))


MISSING_REPORT_SQL = f"""
SELECT * FROM (
  SELECT channel_id, sensor, missing, rows, 100.0 * missing / rows AS pct FROM (
    SELECT channel_id, count(*) AS rows,
      count(*) FILTER (WHERE temperature IS NULL) AS temperature,
      count(*) FILTER (WHERE humidity IS NULL) AS humidity,
      count(*) FILTER (WHERE gas_value IS NULL) AS gas_value,
      count(*) FILTER (WHERE motion IS NULL) AS motion
    FROM ({READINGS_SQL}) r GROUP BY channel_id
  ) UNPIVOT (missing FOR sensor IN (temperature, humidity, gas_value, motion))
) WHERE missing >= 1
"""


def fan_rule(spark: SparkSession, base: str) -> DataFrame:
    """Whether the fan runs at each reading."""
    return alerts.fan_rule(read_readings(spark, base))


FAN_RULE_SQL = f"SELECT channel_id, entry_id, ts, held_humidity, {FAN_SQL_EXPR} AS fan_on FROM ({HELD_SQL}) h"


def alert_status(spark: SparkSession, base: str) -> DataFrame:
    """Alarm status of each reading."""
    return alerts.alert_status(read_readings(spark, base))


ALERT_STATUS_SQL = f"SELECT channel_id, entry_id, ts, {STATUS_SQL_EXPR} AS status FROM ({HELD_SQL}) h"


def alert_routing(spark: SparkSession, base: str) -> DataFrame:
    """Status, notification class and alarm pattern of each reading."""
    return alerts.alert_routing(read_readings(spark, base))


ALERT_ROUTING_SQL = f"""
SELECT channel_id, entry_id, ts, status,
  CASE status WHEN 'SPOILAGE ALERT!' THEN 'CRITICAL' WHEN 'HIGH HUMIDITY ALERT!' THEN 'CLIMATE'
    WHEN 'INTRUDER DETECTED!' THEN 'SECURITY' END AS notice,
  CASE status WHEN 'SPOILAGE ALERT!' THEN 'solid' WHEN 'HIGH HUMIDITY ALERT!' THEN 'pulse_300ms'
    WHEN 'INTRUDER DETECTED!' THEN 'pulse_150ms' ELSE 'off' END AS alarm
FROM ({ALERT_STATUS_SQL}) s
"""


def fleet_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per channel and alert status, and how many had the fan on."""
    return alerts.fleet_status_counts(read_readings(spark, base))


FLEET_STATUS_COUNTS_SQL = f"""
SELECT channel_id, {STATUS_SQL_EXPR} AS status, count(*) AS readings,
  CAST(sum(CASE WHEN {FAN_SQL_EXPR} THEN 1 ELSE 0 END) AS BIGINT) AS fan_on
FROM ({HELD_SQL}) h GROUP BY 1, 2
"""


def latest_status(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard state of every channel from its latest reading."""
    return alerts.latest_status(read_readings(spark, base))


LATEST_STATUS_SQL = f"""
SELECT channel_id, ts, {STATUS_SQL_EXPR} AS status,
  CASE WHEN {STATUS_SQL_EXPR} = 'SAFE' THEN 'safe' ELSE 'danger' END AS level,
  round(held_temperature, 1) AS temperature, round(held_humidity, 1) AS humidity, gas_value,
  CASE WHEN {FAN_SQL_EXPR} THEN 'PURGING AIR' ELSE 'OFF' END AS fan,
  CASE WHEN motion = 1 THEN 'MOVEMENT DETECTED!' ELSE 'No Motion' END AS motion
FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts DESC, entry_id DESC) AS rn
      FROM ({HELD_SQL}) h0) h
WHERE rn = 1
"""


def encode_upload(spark: SparkSession, base: str) -> DataFrame:
    """Each reading as the device's outbound update record."""
    r = read_readings(spark, base)
    return r.select("channel_id", "entry_id", "ts",
                    X.upload_payload("temperature", "humidity", "gas_value", "motion").alias("payload"))


def payload_sql(t: str, h: str, g: str, m: str) -> str:
    def two(c):
        return f"CASE WHEN {c} IS NULL THEN '' ELSE printf('%.2f', round({c}, 2)) END"

    def whole(c):
        return f"coalesce(CAST(CAST(round({c}) AS BIGINT) AS VARCHAR), '')"
    return (f"'&field1=' || {two(t)} || '&field2=' || {two(h)} || '&field3=' || {whole(g)} "
            f"|| '&field4=' || {whole(m)}")


ENCODE_UPLOAD_SQL = f"""
SELECT channel_id, entry_id, ts, {payload_sql('temperature', 'humidity', 'gas_value', 'motion')} AS payload
FROM ({READINGS_SQL}) r
"""


def alert_cooldown(spark: SparkSession, base: str) -> DataFrame:
    """Alerts sent under the shared 60-second cooldown."""
    return alerts.alert_cooldown(read_readings(spark, base)).select("channel_id", "entry_id", "ts", "status")


def _cooldown_sql(source: str, seconds: int, columns: str) -> str:
    return f"""
WITH RECURSIVE a AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts, entry_id) AS rn FROM ({source}) s),
walk(channel_id, rn, last_sent, sent) AS (
  SELECT channel_id, rn, ts, true FROM a WHERE rn = 1
  UNION ALL
  SELECT a.channel_id, a.rn,
    CASE WHEN a.ts > w.last_sent + INTERVAL {seconds} SECOND THEN a.ts ELSE w.last_sent END,
    a.ts > w.last_sent + INTERVAL {seconds} SECOND
  FROM walk w JOIN a ON a.channel_id = w.channel_id AND a.rn = w.rn + 1)
SELECT {columns} FROM walk JOIN a USING (channel_id, rn) WHERE sent
"""


STATUS_SQL = f"SELECT *, {STATUS_SQL_EXPR} AS status FROM ({HELD_SQL}) h"

ALERT_COOLDOWN_SQL = _cooldown_sql(f"SELECT * FROM ({STATUS_SQL}) x WHERE status <> 'SAFE'", 60,
                                   "channel_id, entry_id, ts, status")


def alert_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Outbox of sent alerts with their notification class."""
    sent = alerts.alert_cooldown(read_readings(spark, base))
    return sent.select("channel_id", "entry_id", "ts", "status", "notice")


ALERT_NOTIFICATIONS_SQL = _cooldown_sql(
    f"SELECT * FROM ({STATUS_SQL}) x WHERE status <> 'SAFE'", 60,
    "channel_id, entry_id, ts, status, CASE status WHEN 'SPOILAGE ALERT!' THEN 'CRITICAL' "
    "WHEN 'HIGH HUMIDITY ALERT!' THEN 'CLIMATE' ELSE 'SECURITY' END AS notice")


def incident_log(spark: SparkSession, base: str) -> DataFrame:
    """The fleet's incidents: unbroken runs of alert readings, with their peaks and notifications."""
    return alerts.incidents(read_readings(spark, base))


INCIDENT_LOG_SQL = f"""
WITH r AS (
  SELECT *, count(*) FILTER (WHERE status = 'SAFE') OVER (PARTITION BY channel_id ORDER BY ts, entry_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
    first_value(CASE WHEN status = 'SAFE' THEN ts END IGNORE NULLS) OVER (PARTITION BY channel_id ORDER BY ts, entry_id
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_ts
  FROM ({STATUS_SQL}) s)
SELECT r.channel_id, first(r.entry_id ORDER BY r.ts, r.entry_id) AS first_entry_id, min(r.ts) AS start_ts,
  min(r.end_ts) AS end_ts, count(*) AS readings,
  CASE WHEN bool_or(r.status = 'SPOILAGE ALERT!') THEN 'SPOILAGE ALERT!'
    WHEN bool_or(r.status = 'HIGH HUMIDITY ALERT!') THEN 'HIGH HUMIDITY ALERT!' ELSE 'INTRUDER DETECTED!' END AS worst,
  max(r.gas_value) AS peak_gas, max(r.held_humidity) AS peak_humidity, count(a.entry_id) AS notifications
FROM r LEFT JOIN ({ALERT_COOLDOWN_SQL}) a ON a.channel_id = r.channel_id AND a.entry_id = r.entry_id
WHERE r.status <> 'SAFE' GROUP BY r.channel_id, r.run
"""


def sensor_fault_log(spark: SparkSession, base: str) -> DataFrame:
    """Failing sensors for maintenance: stretches of bad values too long for gap filling to repair."""
    return profile.sensor_faults(read_readings(spark, base))


def _faults_sql(sensor: str, low: float, high: float) -> str:
    return f"""
SELECT channel_id, '{sensor}' AS sensor, first(entry_id ORDER BY ts, entry_id) AS first_entry_id, min(ts) AS start_ts,
  max(next_ts) FILTER (WHERE next_good) AS end_ts, count(*) AS readings, count(*) - count({sensor}) AS missing
FROM (
  SELECT *, lead(ts) OVER w AS next_ts, lead(good) OVER w AS next_good, count(*) FILTER (WHERE good) OVER w AS run
  FROM (SELECT *, coalesce({sensor} BETWEEN {low} AND {high}, false) AS good FROM ({READINGS_SQL}) r) g
  WINDOW w AS (PARTITION BY channel_id ORDER BY ts, entry_id))
WHERE NOT good GROUP BY channel_id, run HAVING count(*) > 5
"""


SENSOR_FAULT_LOG_SQL = " UNION ALL ".join([
    _faults_sql("temperature", 0, 60), _faults_sql("humidity", 0, 100), _faults_sql("gas_value", 0, 1023)])


def throttle_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Readings uploaded under the 20-second upload throttle."""
    return alerts.throttle_uploads(read_readings(spark, base)).select(
        "channel_id", "entry_id", "ts", "held_temperature", "held_humidity", "gas_value", "motion")


THROTTLE_UPLOADS_SQL = _cooldown_sql(
    HELD_SQL, 20, "channel_id, entry_id, ts, held_temperature, held_humidity, gas_value, motion")


def throttled_upload_records(spark: SparkSession, base: str) -> DataFrame:
    """Outbound update records the devices send under the upload throttle."""
    up = alerts.throttle_uploads(read_readings(spark, base))
    return up.select("channel_id", "entry_id", "ts",
                     X.upload_payload("held_temperature", "held_humidity", "gas_value", "motion")
                     .alias("payload"))


THROTTLED_UPLOAD_RECORDS_SQL = _cooldown_sql(
    HELD_SQL, 20,
    f"channel_id, entry_id, ts, {payload_sql('held_temperature', 'held_humidity', 'gas_value', 'motion')} AS payload")


def channel_directory(spark: SparkSession, base: str) -> DataFrame:
    """The channel registry with tidy names, and how far each channel's readings reach.

    Channels without readings are listed too, with none.
    """
    present = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    coverage = (read_readings(spark, base).groupBy("channel_id")
                .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("readings")))
    named = read_table(spark, base, "channels").select(
        "channel_id", F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", "")).alias("name"),
        (present("latitude") & present("longitude")).alias("has_location"), "created_at")
    return named.join(coverage, "channel_id", "left").fillna(0, ["readings"])


CHANNEL_DIRECTORY_SQL = f"""
SELECT c.channel_id, lower(regexp_replace(c.name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS name,
  coalesce(NOT isnan(c.latitude) AND NOT isnan(c.longitude), false) AS has_location, c.created_at,
  r.first_ts, r.last_ts, coalesce(r.readings, 0) AS readings
FROM channels c LEFT JOIN (SELECT channel_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
  FROM ({READINGS_SQL}) x GROUP BY channel_id) r USING (channel_id)
"""
