"""Jobs on a small made-up archive: what they write can be read, gone on with and checked."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from silokit.sources import snapshot
from silokit.sources.readings import READINGS_SCHEMA

T0 = dt.datetime(2026, 2, 14)


def _archive(spark, folder, last_days=lambda channel, humidity: humidity):
    """Four channels over ten days: constant, damp towards the end, noisy, and without temperature."""
    rng, rows = random.Random(6), []
    for channel in range(4):
        for i in range(720):
            ts = T0 + dt.timedelta(minutes=20 * i + channel)
            humidity = [65.0, 50.0 + (20 if i > 600 else 0), 55 + 8 * math.sin(i / 20) + rng.random(), 40.0][channel]
            if i >= 720 - 144:
                humidity = last_days(channel, humidity)
            gas = 900.0 if i % 90 == 50 else 20.0 + rng.random()
            rows.append((channel, i, ts, None if channel == 3 else 20 + math.sin(i / 11) + rng.random(), humidity, gas, 0, ts))
    spark.createDataFrame(rows + rows[:9], READINGS_SCHEMA).write.parquet(f"{folder}/silo_readings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return _archive(spark, tmp_path_factory.mktemp("archive"))


def test_latest_snapshot_is_always_whole(spark, tmp_path):
    folder = str(tmp_path)
    table = lambda n: spark.createDataFrame([(n, 1, T0, 1.5, None, 2.0, 0)], snapshot.SNAPSHOT_SCHEMA)
    snapshot.write_snapshot(table(1), folder)
    first = snapshot.read_latest(spark, folder)
    (tmp_path / "readings_9999").mkdir()  # a snapshot whose writing has not finished
    assert [r.channel_id for r in snapshot.read_latest(spark, folder).collect()] == [1]
    snapshot.write_snapshot(table(2), folder)
    assert [r.channel_id for r in snapshot.read_latest(spark, folder).collect()] == [2]
    assert [tuple(r) for r in first.collect()] == [tuple(table(1).first())]
