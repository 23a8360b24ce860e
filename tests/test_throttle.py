"""The shared-clock rate limit against a plain sequential loop, on hand-built and random series."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from silokit.operators import throttle
from silokit.plans import telemetry as T
from tests.oracle import compare

T0 = dt.datetime(2026, 2, 1)


def brute(times, gap):
    sent, last = [], None
    for t in times:
        ok = last is None or t > last + gap
        sent.append(ok)
        if ok:
            last = t
    return sent


def frame(spark, rows):
    return spark.createDataFrame(
        [(c, e, T0 + dt.timedelta(seconds=s)) for c, e, s in rows],
        "channel_id long, entry_id long, ts timestamp")


def sent_set(df):
    return {(r.channel_id, r.entry_id) for r in df.where("sent").collect()}


def test_worked_cases(spark):
    alerts_ = frame(spark, [(1, i, s) for i, s in enumerate([0, 30, 60, 61, 100, 122])])
    assert sent_set(throttle.rate_limit(alerts_, None, 60)) == {(1, 0), (1, 3), (1, 5)}
    uploads = frame(spark, [(1, i, s) for i, s in enumerate([0, 10, 20, 21, 41, 42])])
    assert sent_set(throttle.rate_limit(uploads, None, 20)) == {(1, 0), (1, 3), (1, 5)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_series_across_slices(spark, small_slices, seed):
    spark.conf.set("silokit.series.sliceSeconds", "400")
    rnd = random.Random(seed)
    rows, expect = [], set()
    for ch in range(4):
        t, times = 0, []
        for e in range(rnd.randint(1, 120)):
            t += rnd.choice([0, 5, 20, 21, 40, 59, 60, 61, 300])
            times.append((t, e))
        for (t_, e), ok in zip(times, brute([x for x, _ in times], 60)):
            if ok:
                expect.add((ch, e))
        rows += [(ch, e, t_) for t_, e in times]
    rnd.shuffle(rows)
    assert sent_set(throttle.rate_limit(frame(spark, rows), None, 60)) == expect


def test_crowded_slices_are_cut_for_pandas(spark, monkeypatch):
    monkeypatch.setattr(throttle, "SLICE_ROWS", 100)
    times = [7 * e for e in range(3000)]
    rows = frame(spark, [(1, e, s) for e, s in enumerate(times)])
    per_slice = throttle._short_slices(rows, "channel_id", "ts", 100).groupBy("_begin").count()
    assert max(r["count"] for r in per_slice.collect()) <= 3000 * 2880 // 21000 + 1
    assert sent_set(throttle.rate_limit(rows, None, 60)) == {(1, e) for e, ok in enumerate(brute(times, 60)) if ok}


CASES = [
    (T.alert_cooldown, T.ALERT_COOLDOWN_SQL),
    (T.alert_notifications, T.ALERT_NOTIFICATIONS_SQL),
    (T.throttle_uploads, T.THROTTLE_UPLOADS_SQL),
    (T.throttled_upload_records, T.THROTTLED_UPLOAD_RECORDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, data_root, fn, sql):
    base = os.path.join(data_root, "sf0.01")
    assert compare(fn(spark, base), base, sql, ["channel_id", "entry_id"]) > 0


def test_sliced_cooldown_matches_sql(spark, data_root, small_slices):
    base = os.path.join(data_root, "sf0.001")
    compare(T.alert_cooldown(spark, base), base, T.ALERT_COOLDOWN_SQL, ["channel_id", "entry_id"])
