"""Grid reports compared with their plain-SQL statements, and worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from silokit.plans import forecasting as P
from tests.oracle import compare

CASES = [
    (P.resample_bins, P.RESAMPLE_BINS_SQL, ["channel_id", "metric", "bin_start"]),
    (P.fill_bin_grid, P.FILL_BIN_GRID_SQL, ["channel_id", "metric", "bin_start"]),
    (P.humidity_breach_warning, P.HUMIDITY_BREACH_WARNING_SQL, ["channel_id"]),
    (P.history_with_forecast, P.HISTORY_WITH_FORECAST_SQL, ["channel_id", "metric", "ts"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, dataset, fn, sql, key):
    base = os.path.join(data_root, dataset)
    assert compare(fn(spark, base), base, sql, key, rel=1e-9, abs_=1e-9) > 0
