"""Regular-grid reports for forecasting: bin means, the filled grid, breach warnings and chart data.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect); tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silokit import config as C
from silokit.operators import forecast
from silokit.plans.telemetry import READINGS_SQL
from silokit.sources.readings import read_sensors


def resample_bins(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature and humidity per channel and 20-minute bin."""
    return forecast.resample_mean(read_sensors(spark, base, ("temperature", "humidity"))).select(
        "channel_id", "metric", "bin_start", "value", "n")


def _bins_sql(source: str) -> str:
    parts = [f"""SELECT channel_id, '{m}' AS metric, to_timestamp(floor(epoch(ts) / 1200) * 1200) AS bin_start,
        avg({m}) AS value, count(*) AS n FROM ({source}) r WHERE {m} IS NOT NULL GROUP BY 1, 2, 3"""
             for m in ("temperature", "humidity")]
    return " UNION ALL ".join(parts)


RESAMPLE_BINS_SQL = _bins_sql(READINGS_SQL)


def _grid(spark, base):
    return forecast.fill_grid(forecast.resample_mean(read_sensors(spark, base, ("temperature", "humidity"))))


def fill_bin_grid(spark: SparkSession, base: str) -> DataFrame:
    """Regular 20-minute grid per channel and metric with empty bins interpolated."""
    return _grid(spark, base)


def _grid_sql(bins: str) -> str:
    return f"""
SELECT channel_id, metric, bin_start + i * INTERVAL 20 MINUTE AS bin_start,
  CASE WHEN i = 0 THEN value ELSE value + (nv - value) * i / k END AS value, i > 0 AS filled
FROM (
  SELECT *, unnest(range(0, k)) AS i FROM (
    SELECT *, coalesce(CAST(round(epoch(nb - bin_start) / 1200) AS BIGINT), 1) AS k FROM (
      SELECT *, lead(bin_start) OVER w AS nb, lead(value) OVER w AS nv FROM ({bins}) b
      WINDOW w AS (PARTITION BY channel_id, metric ORDER BY bin_start)) x) y) z
"""


FILL_BIN_GRID_SQL = _grid_sql(RESAMPLE_BINS_SQL)


def humidity_breach_warning(spark: SparkSession, base: str, threshold: float = C.MOLD_HUMIDITY) -> DataFrame:
    """Breach warning per channel where the last 48 h of the observed humidity grid stand in for
    the forecast."""
    grid = _grid(spark, base).where(F.col("metric") == "humidity")
    tail = forecast.last_bins(grid, C.HORIZON_STEPS)
    return forecast.breach_warning(tail, threshold, ts="bin_start", value="value")


def _breach_sql(source: str, ts: str, value: str) -> str:
    return f"""
SELECT channel_id, count(*) FILTER (WHERE {value} >= 65) > 0 AS at_risk,
  min({ts}) FILTER (WHERE {value} >= 65) AS first_breach_ts,
  epoch(min({ts}) FILTER (WHERE {value} >= 65) - min({ts})) / 3600.0 AS hours_until,
  count(*) FILTER (WHERE {value} >= 65) * 20 / 60.0 AS hours_in_zone
FROM ({source}) s GROUP BY channel_id
"""


HUMIDITY_BREACH_WARNING_SQL = _breach_sql(f"""
SELECT * FROM ({FILL_BIN_GRID_SQL}) g WHERE metric = 'humidity'
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY bin_start DESC) <= 144""", "bin_start", "value")


def history_with_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Last three days of each grid followed by a flat last-value forecast of 48 hours."""
    grid = _grid(spark, base)
    return forecast.history_with_forecast(grid, forecast.flat_forecast(grid))


HISTORY_WITH_FORECAST_SQL = f"""
WITH g AS ({FILL_BIN_GRID_SQL})
SELECT channel_id, metric, 'history' AS kind, bin_start AS ts, value FROM g
QUALIFY row_number() OVER (PARTITION BY channel_id, metric ORDER BY bin_start DESC) <= 216
UNION ALL
SELECT channel_id, metric, 'forecast', bin_start + s * INTERVAL 20 MINUTE, value FROM (
  SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY channel_id, metric ORDER BY bin_start DESC) = 1) l,
  range(1, 145) t(s)
"""
