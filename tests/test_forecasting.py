"""Feature table, splits and baseline forecasts against reference SQL and hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from wattline.operators.evaluation import forecast_errors
from wattline.operators.features import (add_calendar, add_lags_and_rolling, assign_splits,
                                         sequence_samples)
from wattline.plans import forecasting, forecasting_sql

LINK = ["src_node", "dst_node"]


def test_split_sizes_and_eligibility_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(forecasting.split_sizes(spark, sf001).toPandas(),
                     con.sql(forecasting_sql.SPLIT_SIZES_SQL).df(), LINK)
    assert_same_rows(forecasting.eligible_series(spark, sf001).toPandas(),
                     con.sql(forecasting_sql.ELIGIBLE_SERIES_SQL).df(), LINK)


def test_baselines_and_champion_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(forecasting.baseline_error_summary(spark, sf001).toPandas(),
                     con.sql(forecasting_sql.BASELINE_ERROR_SUMMARY_SQL).df(),
                     ["family", "target", *LINK])
    assert_same_rows(forecasting.persistence_forecast_errors(spark, sf001).toPandas(),
                     con.sql(forecasting_sql.PERSISTENCE_FORECAST_ERRORS_SQL).df(), [*LINK, "target"])
    assert_same_rows(forecasting.champion_selection(spark, sf001).toPandas(),
                     con.sql(forecasting_sql.CHAMPION_SELECTION_SQL).df(), ["target"])


def test_kpi_join_and_latest_windows_match_sql(spark, sf001):
    con = duck(sf001)
    keys = [*LINK, "date", "window_start_ts", "n_events_kpi", "temperature_c", "pue"]
    assert_same_rows(forecasting.site_kpi_join(spark, sf001).toPandas(),
                     con.sql(forecasting_sql.SITE_KPI_JOIN_SQL).df(), keys)
    assert_same_rows(forecasting.latest_windows(spark, sf001).toPandas(),
                     con.sql(forecasting_sql.LATEST_WINDOWS_SQL).df(), LINK)


def test_feature_table_shape(spark, small):
    ft = forecasting.feature_table(spark, small)
    assert len(ft.columns) == 57 and ft.columns[-1] == "split"
    assert ft.columns[:3] == ["src_node", "dst_node", "date"]
    no_kpi = forecasting.feature_table_no_kpis(spark, small)
    assert len(no_kpi.columns) == 54
    causal = forecasting.feature_table_causal(spark, small)
    assert "sum_tx_Wh" not in causal.columns and "pue" in causal.columns


def _series(spark, values):
    base = dt.datetime(2024, 1, 1)
    rows = [("a", "b", base + dt.timedelta(minutes=5 * i), (base + dt.timedelta(minutes=5 * i)).date(),
             v, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "src_node string, dst_node string, window_start_ts timestamp, "
                                       "date date, sum_energy_Wh double, sum_duration_s double")


def test_rolling_statistics_hand_worked(spark):
    out = add_lags_and_rolling(_series(spark, [1.0, 2.0, 4.0, 8.0]), max_lag=1, rolling=3)
    rows = out.orderBy("window_start_ts").collect()
    assert [r.sum_energy_Wh_roll_mean for r in rows] == [1.0, 1.5, 7 / 3, 14 / 3]
    stds = [r.sum_energy_Wh_roll_std for r in rows]
    assert stds[0] is None and abs(stds[1] - 0.707107) < 1e-6 and abs(stds[3] - 3.055050) < 1e-6
    assert [r.sum_energy_Wh_lag_1 for r in rows] == [None, 1.0, 2.0, 4.0]
    causal = add_lags_and_rolling(_series(spark, [1.0, 2.0, 4.0]), max_lag=1, rolling=3, causal=True)
    assert [r.sum_energy_Wh_roll_mean for r in causal.orderBy("window_start_ts").collect()] == [None, 1.0, 1.5]


def test_split_arithmetic_hand_worked(spark):
    expected = {1: (1, 0, 0), 2: (1, 0, 1), 3: (2, 0, 1), 4: (2, 1, 1), 5: (3, 0, 2),
                10: (7, 0, 3), 20: (14, 1, 5), 90: (62, 10, 18), 100: (70, 10, 20)}
    for n, want in expected.items():
        labels = [r.split for r in assign_splits(_series(spark, [1.0] * n)).collect()]
        assert (labels.count("train"), labels.count("val"), labels.count("test")) == want


def test_calendar_monday_is_zero(spark):
    cal = add_calendar(_series(spark, [1.0])).first()
    assert (cal.hour, cal.dow, cal.month) == (0, 0, 1)


def test_sequence_windows_hand_worked(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0]).withColumn("split", F.lit("train"))
    got = sequence_samples(df, ["sum_energy_Wh"], seq_len=2).orderBy("window_start_ts").collect()
    assert [(r.history, r.label) for r in got] == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]


def test_error_metrics_hand_worked(spark):
    df = spark.createDataFrame([("x", 0.0, 0.0), ("x", 2.0, 1.0), ("x", 4.0, 8.0), ("x", None, 1.0)],
                               "k string, actual double, prediction double")
    r = forecast_errors(df, ["k"]).first()
    assert r.n_test == 3 and abs(r.mae - 5 / 3) < 1e-12
    assert abs(r.rmse - (17 / 3) ** 0.5) < 1e-12 and abs(r.smape - 4 / 9) < 1e-12
