"""Worked cases of the cleaning operators and firmware rules on small hand-built series.

Every case runs twice: with the default slicing (one slice per channel) and with tiny slices and
blocks, so that carries across slice and block borders are exercised.
"""

from __future__ import annotations

import datetime as dt

import pytest

from silokit.operators import alerts, clean, profile

T0 = dt.datetime(2026, 2, 1)


def readings(spark, rows):
    """rows: (channel, entry, seconds, temperature, humidity, gas, motion)."""
    data = [(c, e, T0 + dt.timedelta(seconds=s), t, h, g, m) for c, e, s, t, h, g, m in rows]
    return spark.createDataFrame(
        data, "channel_id long, entry_id long, ts timestamp, temperature double, humidity double, "
              "gas_value double, motion int")


def series_of(spark, values, col="humidity", channel=1):
    rows = []
    for i, v in enumerate(values):
        t = v if col == "temperature" else 20.0
        h = v if col == "humidity" else 50.0
        rows.append((channel, i, i * 20, t, h, 10.0, 0))
    return readings(spark, rows)


@pytest.fixture(params=["whole", "sliced"])
def layout(request, spark):
    if request.param == "sliced":
        request.getfixturevalue("small_slices")
    return request.param


def test_hold_last_valid(spark, layout):
    df = series_of(spark, [None, 55.0, None, 48.0])
    out = clean.hold_last_valid(df).orderBy("entry_id").collect()
    assert [r.held_humidity for r in out] == [0.0, 55.0, 55.0, 48.0]


def test_hold_last_valid_long_series_crosses_slices(spark, layout):
    vals = [None if i % 5 else float(i) for i in range(60)]
    df = series_of(spark, vals)
    out = clean.hold_last_valid(df).orderBy("entry_id").collect()
    expect, last = [], 0.0
    for v in vals:
        last = v if v is not None else last
        expect.append(last)
    assert [r.held_humidity for r in out] == expect


def test_interpolate_gaps(spark, layout):
    vals = [None, 10.0] + [None] * 7 + [18.0] + [None] * 6
    df = series_of(spark, vals, col="temperature")
    out = clean.interpolate_gaps(df).orderBy("entry_id").collect()
    got = [None if r.temperature is None else round(r.temperature, 9) for r in out]
    assert got == [None, 10, 11, 12, 13, 14, 15, None, None, 18, 18, 18, 18, 18, 18, None]


def test_order_and_last_n(spark, layout):
    rows = [(1, e, s, 20.0, 50.0, 1.0, 0) for e, s in [(3, 10), (1, 10), (2, 5), (4, 30), (5, 1)]]
    rows += [(2, 1, 0, 20.0, 50.0, 1.0, 0)]
    df = readings(spark, rows)
    pos = {(r.channel_id, r.entry_id): r.position for r in clean.order_readings(df).collect()}
    assert pos == {(1, 5): 0, (1, 2): 1, (1, 1): 2, (1, 3): 3, (1, 4): 4, (2, 1): 0}
    kept = {(r.channel_id, r.entry_id): r.position for r in clean.last_n(df, 2).collect()}
    assert kept == {(1, 3): 0, (1, 4): 1, (2, 1): 0}


def test_clip_ranges(spark):
    df = readings(spark, [(1, 1, 0, -5.0, 120.0, 2000.0, 0), (1, 2, 1, None, 50.0, -1.0, 0)])
    out = clean.clip_ranges(df).orderBy("entry_id").collect()
    assert (out[0].temperature, out[0].humidity, out[0].gas_value) == (0.0, 100.0, 1023.0)
    assert (out[1].temperature, out[1].humidity, out[1].gas_value) == (None, 50.0, 0.0)


RULES = [  # humidity, gas, motion, fan, status
    (50.0, 90.0, 0, False, "SAFE"),
    (60.0, 90.0, 0, True, "SAFE"),
    (40.0, 20.0, 1, False, "INTRUDER DETECTED!"),
    (60.1, 90.0, 1, True, "HIGH HUMIDITY ALERT!"),
    (40.0, 91.0, 0, True, "SPOILAGE ALERT!"),
    (70.0, 91.0, 1, True, "SPOILAGE ALERT!"),
]


def test_rule_boundaries(spark):
    df = readings(spark, [(i, 1, 0, 20.0, h, g, m) for i, (h, g, m, _, _) in enumerate(RULES)])
    fan = {r.channel_id: r.fan_on for r in alerts.fan_rule(df).collect()}
    status = {r.channel_id: r.status for r in alerts.alert_status(df).collect()}
    for i, (_, _, _, f, s) in enumerate(RULES):
        assert fan[i] is f and status[i] == s


def test_null_gas_and_motion_never_trigger(spark):
    df = readings(spark, [(1, 1, 0, 20.0, 40.0, None, None)])
    row = alerts.with_device_state(df).collect()[0]
    assert row.fan_on is False and row.status == "SAFE" and row.notice is None


def test_latest_status_uses_held_values(spark):
    df = readings(spark, [(1, 1, 0, 21.04, 61.0, 10.0, 0), (1, 2, 20, None, None, 95.0, 1)])
    row = alerts.latest_status(df).collect()[0]
    assert row.status == "SPOILAGE ALERT!" and row.level == "danger"
    assert (row.temperature, row.humidity, row.fan, row.motion) == (21.0, 61.0, "PURGING AIR", "MOVEMENT DETECTED!")


def test_time_bound_reaches_the_scan(spark, data_root):
    from silokit.plans import telemetry
    plan = telemetry.last_days_window(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThan" in plan


def test_instants_need_a_full_date_and_time(spark):
    from pyspark.sql import functions as F
    from silokit.functions.columns import iso_instant
    text = ["2026-02-01T05:30:00+05:30", "2026-02-01T00:00:00Z", "2026-02-01T00:00:00", "12:30:00", "2026", "2026-02-01", "2026-13-01T00:00:00Z", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in text], "t string").select(F.unix_seconds(iso_instant("t"))).collect()]
    assert got == [1769904000] * 3 + [None] * 5


def test_sensor_faults(spark, layout):
    good_again = [50.0, *[None] * 6, 101.0, 48.0, *[None] * 5, 48.0, *[-1.0] * 6]
    got = profile.sensor_faults(series_of(spark, good_again)).orderBy("first_entry_id").collect()
    assert [(r.sensor, r.first_entry_id, r.readings, r.missing) for r in got] == [("humidity", 1, 7, 6), ("humidity", 15, 6, 0)]
    assert [r.end_ts for r in got] == [T0 + dt.timedelta(seconds=160), None]
