"""Reports over the archive compared with their plain-SQL statements on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from silokit.plans import telemetry as T
from tests.oracle import compare

CASES = [
    (T.order_readings, T.ORDER_READINGS_SQL, ["channel_id", "position"]),
    (T.last_days_window, T.LAST_DAYS_WINDOW_SQL, ["channel_id", "entry_id"]),
    (T.latest_n_readings, T.LATEST_N_READINGS_SQL, ["channel_id", "entry_id"]),
    (T.recent_readings_fetch, T.RECENT_READINGS_FETCH_SQL, ["channel_id", "position"]),
    (T.complete_readings, T.COMPLETE_READINGS_SQL, ["channel_id", "entry_id"]),
    (T.clip_sensor_ranges, T.CLIP_SENSOR_RANGES_SQL, ["channel_id", "entry_id"]),
    (T.hold_last_valid, T.HOLD_LAST_VALID_SQL, ["channel_id", "entry_id"]),
    (T.interpolate_gaps, T.INTERPOLATE_GAPS_SQL, ["channel_id", "entry_id"]),
    (T.channel_directory, T.CHANNEL_DIRECTORY_SQL, ["channel_id"]),
    (T.time_coverage, T.TIME_COVERAGE_SQL, ["channel_id"]),
    (T.describe_sensors, T.DESCRIBE_SENSORS_SQL, ["channel_id", "sensor"]),
    (T.missing_report, T.MISSING_REPORT_SQL, ["channel_id", "sensor"]),
    (T.fan_rule, T.FAN_RULE_SQL, ["channel_id", "entry_id"]),
    (T.alert_status, T.ALERT_STATUS_SQL, ["channel_id", "entry_id"]),
    (T.alert_routing, T.ALERT_ROUTING_SQL, ["channel_id", "entry_id"]),
    (T.fleet_status_counts, T.FLEET_STATUS_COUNTS_SQL, ["channel_id", "status"]),
    (T.latest_status, T.LATEST_STATUS_SQL, ["channel_id"]),
    (T.incident_log, T.INCIDENT_LOG_SQL, ["channel_id", "first_entry_id"]),
    (T.sensor_fault_log, T.SENSOR_FAULT_LOG_SQL, ["channel_id", "sensor", "first_entry_id"]),
    (T.encode_upload, T.ENCODE_UPLOAD_SQL, ["channel_id", "entry_id"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, dataset, fn, sql, key):
    base = os.path.join(data_root, dataset)
    tol = 0.0101 if fn is T.describe_sensors else 1e-9
    assert compare(fn(spark, base), base, sql, key, abs_=tol) > 0


def test_sliced_layout_gives_the_same_rows(spark, data_root, small_slices):
    base = os.path.join(data_root, "sf0.001")
    for fn, sql, key in [*CASES[:8], CASES[-2]]:
        compare(fn(spark, base), base, sql, key)


def test_approx_quantiles_rank_bounds(spark, data_root):
    import duckdb
    base = os.path.join(data_root, "sf0.01")
    got = T.approx_sensor_quantiles(spark, base).toPandas()
    con = duckdb.connect()
    path = os.path.join(base, "silo_readings.parquet")
    for rec in got.itertuples():
        vals = sorted(v for (v,) in con.execute(
            f"SELECT DISTINCT ON (entry_id) {rec.sensor} FROM read_parquet('{path}') "
            f"WHERE channel_id = {rec.channel_id} AND {rec.sensor} IS NOT NULL AND NOT isnan({rec.sensor})").fetchall())
        assert rec.count == len(vals)
        slack = max(1, 0.01 * rec.count)
        for q, v in ((0.25, rec.p25), (0.5, rec.p50), (0.75, rec.p75), (0.95, rec.p95)):
            import math
            exact = math.ceil(q * rec.count)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack
        assert rec.p25 <= rec.p50 <= rec.p75 <= rec.p95
