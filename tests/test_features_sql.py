"""Feature reports compared with their plain-SQL statements, and worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from silokit.operators import features
from silokit.plans import features as P
from tests.oracle import compare

K = ["channel_id", "entry_id"]
CASES = [
    (P.adaptive_window_length, P.ADAPTIVE_WINDOW_LENGTH_SQL, ["channel_id"]),
    (P.rolling_means, P.ROLLING_MEANS_SQL, K),
    (P.rolling_stds, P.ROLLING_STDS_SQL, K),
    (P.rates_of_change, P.RATES_OF_CHANGE_SQL, K),
    (P.cross_sensor_features, P.CROSS_SENSOR_FEATURES_SQL, K),
    (P.anomaly_feature_table, P.ANOMALY_FEATURE_TABLE_SQL, K),
    (P.standard_scaled_features, P.STANDARD_SCALED_FEATURES_SQL, K),
    (P.anomaly_rate, P.ANOMALY_RATE_SQL, ["channel_id"]),
    (P.classify_anomalies, P.CLASSIFY_ANOMALIES_SQL, K),
    (P.anomaly_category_counts, P.ANOMALY_CATEGORY_COUNTS_SQL, ["category"]),
    (P.minmax_scaled, P.MINMAX_SCALED_SQL, K),
    (P.lookback_sequences, P.LOOKBACK_SEQUENCES_SQL, K),
    (P.chronological_split, P.CHRONOLOGICAL_SPLIT_SQL, K),
    (P.lstm_training_examples, P.LSTM_TRAINING_EXAMPLES_SQL, K),
    (P.forecast_errors, P.FORECAST_ERRORS_SQL, ["channel_id", "metric"]),
    (P.mold_risk, P.MOLD_RISK_SQL, ["channel_id"]),
    (P.fermentation_watch, P.FERMENTATION_WATCH_SQL, ["channel_id", "start_ts"]),
    (P.spoilage_warning_check, P.SPOILAGE_WARNING_CHECK_SQL, ["channel_id", "ts", "outcome"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, dataset, fn, sql, key):
    base = os.path.join(data_root, dataset)
    assert compare(fn(spark, base), base, sql, key, rel=1e-9, abs_=1e-9) > 0


def test_sliced_features_match_sql(spark, data_root, small_slices):
    base = os.path.join(data_root, "sf0.001")
    for fn, sql, key in (CASES[5], CASES[6], CASES[11], CASES[14]):
        compare(fn(spark, base), base, sql, key, rel=1e-9, abs_=1e-9)


def test_rolling_worked_case(spark):
    t0 = dt.datetime(2026, 2, 1)
    vals = [30.0, 32.0, 40.0, 70.0, 70.0]
    rows = [(1, i, t0 + dt.timedelta(minutes=i), v, v, v, 0) for i, v in enumerate(vals)]
    rows += [(1, 100 + i, t0 + dt.timedelta(days=1, minutes=i), 1.0, 1.0, 1.0, 0) for i in range(7)]
    df = spark.createDataFrame(rows, "channel_id long, entry_id long, ts timestamp, temperature double, "
                                     "humidity double, gas_value double, motion int")
    out = features.anomaly_features(df).orderBy("ts").collect()[:5]
    assert [round(r.gas_value_rolling_mean, 6) for r in out] == [30, 31, 34, 47.333333, 60]
    assert [round(r.gas_value_rolling_std, 6) for r in out] == [0, 1.414214, 5.291503, 20.033306, 17.320508]
    assert [r.gas_value_rate for r in out] == [0, 2, 8, 30, 0]
