"""Feature-table and baseline-forecast jobs over the gold windows of the link-event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.evaluation import (baseline_predictions, eligible_series as eligibility,
                                           forecast_errors, select_champion, split_counts)
from wattline.operators.features import (SERIES_ORDER, add_calendar, add_lags_and_rolling,
                                         assign_splits, join_kpis, latest_window, sequence_samples as samples)
from wattline.plans.links import gold_frame, read_back
from wattline.schemas import LINK_KEYS, TARGETS
from wattline.session import work_dir
from wattline.sources.tables import load

MAX_LAG = 12
ROLLING = 12
SEQ_LEN = 24
TRAIN_FRAC = 0.7
VAL_FRAC = 0.1
KPI_COLUMNS = ["n_events_kpi", "temperature_c", "pue"]


def load_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly site-KPI table."""
    return load(spark, base_dir, "site_kpis")


def build_features(gold: DataFrame, kpis: DataFrame | None = None, causal: bool = False,
                   max_lag: int = MAX_LAG, rolling: int = ROLLING, train: float = TRAIN_FRAC,
                   val: float = VAL_FRAC) -> DataFrame:
    """Gold windows to the forecasting feature table.

    In order: lags, rolling mean and deviation, calendar parts, the KPI join, then the
    chronological split, ordered by time and then the KPI columns so rows that the join
    repeated are split deterministically.  The default rolling frames include the
    current row, so same-window measures leak the target into tree features; with
    ``causal`` the frames end at the previous row and the other same-window measures
    are dropped.
    """
    feats = add_lags_and_rolling(gold, max_lag=max_lag, rolling=rolling, causal=causal)
    feats = add_calendar(feats)
    joined = join_kpis(feats, kpis)
    kpi_cols = [c for c in joined.columns if c not in feats.columns]
    split = assign_splits(joined, train=train, val=val, order=[*SERIES_ORDER, *kpi_cols])
    if causal:
        derived = [c for c in split.columns if c.startswith(tuple(f"{t}_" for t in TARGETS))]
        keep = [*LINK_KEYS, "date", "window_start_ts", *TARGETS, *derived, "hour", "dow", "month",
                *kpi_cols, "split"]
        return split.select(*keep)
    return split


def split_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute gold windows with the chronological split and no KPI table."""
    return assign_splits(gold_frame(spark, base_dir), train=TRAIN_FRAC, val=VAL_FRAC)


def write_feature_table(spark: SparkSession, features: DataFrame, name: str) -> DataFrame:
    """Persist the feature table as one Parquet data set and return it as read back."""
    out = work_dir(spark, name)
    features.write.mode("overwrite").parquet(out)
    return read_back(spark, out, features)


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold windows with lags, rolling statistics, calendar parts, site KPIs and splits."""
    feats = build_features(gold_frame(spark, base_dir), load_kpis(spark, base_dir))
    return write_feature_table(spark, feats, "feature_table")


def feature_table_causal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak-free feature table: frames end before the current row, same-window measures dropped."""
    feats = build_features(gold_frame(spark, base_dir), load_kpis(spark, base_dir), causal=True)
    return write_feature_table(spark, feats, "feature_table_causal")


def feature_table_no_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table built without a KPI table: one row per gold row."""
    feats = build_features(gold_frame(spark, base_dir), None)
    return write_feature_table(spark, feats, "feature_table_no_kpis")


def site_kpi_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold windows with the site KPIs of the source node at the exact window start."""
    joined = join_kpis(gold_frame(spark, base_dir), load_kpis(spark, base_dir))
    return joined.select(*LINK_KEYS, "date", "window_start_ts", "n_events", *KPI_COLUMNS)


def split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training, validation and test window counts per link."""
    return split_counts(split_series(spark, base_dir))


def sequence_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """24-value histories with the next value as label, per link, target and split."""
    return samples(split_series(spark, base_dir), TARGETS, SEQ_LEN)


def latest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each link's most recent 24 timesteps of both targets, oldest first."""
    return latest_window(gold_frame(spark, base_dir), TARGETS, SEQ_LEN)


def eligible_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-link split counts and which model families may train on each link."""
    counts = split_counts(split_series(spark, base_dir)).drop("n_rows")
    return eligibility(counts, SEQ_LEN)


def persistence_forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test errors of forecasting each window by the previous one, per link and target."""
    preds = baseline_predictions(split_series(spark, base_dir), TARGETS, ROLLING)
    preds = preds.filter(F.col("family") == "persistence")
    return forecast_errors(preds, [*LINK_KEYS, "target"])


def baseline_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long error report of the persistence and rolling-mean baselines per link and target."""
    preds = baseline_predictions(split_series(spark, base_dir), TARGETS, ROLLING)
    report = forecast_errors(preds, ["family", "target", *LINK_KEYS])
    return report.select("family", "target", *LINK_KEYS, "n_test", "mae", "rmse", "smape")


def champion_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest pooled test RMSE family per target, written as the champion record."""
    champion = select_champion(baseline_error_summary(spark, base_dir))
    out = work_dir(spark, "champion")
    champion.write.mode("overwrite").json(out)
    return spark.read.schema(champion.schema).json(out)

