"""Feed ingestion compared with plain-SQL statements, and worked cases of decoding."""

from __future__ import annotations

import os

import pytest

from silokit.operators import profile


def test_missing_runs_across_blocks(spark):
    numbers = [1, 2, 5, 6, 9, 5000, None]
    known = spark.createDataFrame([(7, n, None) for n in numbers], "channel_id long, entry_id long, ts timestamp")
    for block in (2, 4, 1 << 20):
        got = sorted((r.first_missing, r.last_missing, r.missing) for r in profile.missing_runs(known, block).collect())
        assert got == [(3, 4, 2), (7, 8, 2), (10, 4999, 4990)]
