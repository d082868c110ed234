"""Forecast error metrics, training eligibility, baseline forecasters and model choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.features import SERIES_ORDER, series_window
from wattline.schemas import LINK_KEYS, TARGETS

ERROR_COLUMNS = ("n_test", "mae", "rmse", "smape")


def error_aggregates(actual: str = "actual", predicted: str = "prediction") -> list[Column]:
    """MAE, RMSE and sMAPE over pairs with both values, with the pair count ``n_test``.

    sMAPE is the mean of ``|y - p| / d`` with ``d = (|y| + |p|) / 2``, or 1 when ``d``
    is 0, so it lies in [0, 2].  Errors are NULL when there is no pair.
    """
    y, p = F.col(actual), F.col(predicted)
    both = y.isNotNull() & p.isNotNull()
    e = F.when(both, y - p)
    d = (F.abs(y) + F.abs(p)) / 2
    d = F.when(d == 0, F.lit(1.0)).otherwise(d)
    return [
        F.count(e).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e) / d).alias("smape"),
    ]


def forecast_errors(df: DataFrame, by: Sequence[str], actual: str = "actual",
                    predicted: str = "prediction") -> DataFrame:
    """One row per ``by`` group with ``n_test``, ``mae``, ``rmse`` and ``smape``."""
    return df.groupBy(*by).agg(*error_aggregates(actual, predicted))


def split_counts(df: DataFrame, keys: Sequence[str] = LINK_KEYS, split: str = "split") -> DataFrame:
    """Rows per split for each series."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(split) == "train").alias("n_train"),
        F.count_if(F.col(split) == "val").alias("n_val"),
        F.count_if(F.col(split) == "test").alias("n_test"))


def eligible_series(counts: DataFrame, seq_len: int = 24, min_train_trees: int = 10) -> DataFrame:
    """Which families may train on each series.

    ARIMA needs three train+val rows, the sequence model more than ``seq_len`` train
    rows, both at least one test row; trees are pooled, so their flag is the same on
    every row: ``min_train_trees`` train rows and one test row over all series.  The
    pooled totals are one global aggregate of two numbers.
    """
    totals = counts.agg(F.coalesce(F.sum("n_train"), F.lit(0)).alias("t"),
                        F.coalesce(F.sum("n_test"), F.lit(0)).alias("s")).first()
    trees_ok = bool(totals["t"] >= min_train_trees and totals["s"] >= 1)
    return counts.select(
        *[c for c in counts.columns if c != "n_rows"],
        ((F.col("n_train") + F.col("n_val") >= 3) & (F.col("n_test") >= 1)).alias("arima_ok"),
        ((F.col("n_train") > seq_len) & (F.col("n_test") >= 1)).alias("lstm_ok"),
        F.lit(trees_ok).alias("trees_ok"))


def baseline_predictions(df: DataFrame, targets: Sequence[str] = TARGETS, window: int = 12,
                         keys: Sequence[str] = LINK_KEYS, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Test rows with a persistence and a rolling-mean forecast for every target, long format.

    Persistence predicts the previous row's value (train or val rows included); the
    rolling mean averages the non-NULL values of the ``window`` rows before.
    """
    w = series_window(keys, order)
    frame = w.rowsBetween(-window, -1)
    preds = {}
    for i, t in enumerate(targets):
        preds[f"_p_{i}"] = F.lag(t, 1).over(w)
        preds[f"_r_{i}"] = F.avg(t).over(frame)
    with_preds = df.select(*keys, *order, "split", *targets, *[c.alias(n) for n, c in preds.items()])
    rows = []
    for i, t in enumerate(targets):
        rows.append(F.struct(F.lit("persistence").alias("family"), F.lit(t).alias("target"),
                             F.col(t).alias("actual"), F.col(f"_p_{i}").alias("prediction")))
        rows.append(F.struct(F.lit("rolling_mean").alias("family"), F.lit(t).alias("target"),
                             F.col(t).alias("actual"), F.col(f"_r_{i}").alias("prediction")))
    stacked = with_preds.select(*keys, *order, "split", F.inline(F.array(*rows)))
    return stacked.filter(F.col("split") == "test")


def pooled_errors(report: DataFrame, by: Sequence[str] = ("family", "target")) -> DataFrame:
    """Pool per-series errors weighted by ``n_test`` (RMSE through its squares)."""
    used = report.filter(F.col("n_test") > 0)
    n = F.col("n_test")
    return used.groupBy(*by).agg(
        F.sum(n).alias("n_test"),
        (F.sum(n * F.col("mae")) / F.sum(n)).alias("mae"),
        F.sqrt(F.sum(n * F.col("rmse") * F.col("rmse")) / F.sum(n)).alias("rmse"),
        (F.sum(n * F.col("smape")) / F.sum(n)).alias("smape"))


def select_champion(report: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Per target, the family with the lowest pooled RMSE; ties go to the smaller name.

    ``families`` restricts the choice to families that can be served.
    """
    if families is not None:
        report = report.filter(F.col("family").isin(list(families)))
    pooled = pooled_errors(report).filter(F.col("rmse").isNotNull())
    best = pooled.groupBy("target").agg(
        F.min(F.struct("rmse", "family", "n_test", "mae", "smape")).alias("b"))
    return best.select("target", F.col("b.family").alias("model_type"), F.col("b.n_test").alias("n_test"),
                       F.col("b.mae").alias("mae"), F.col("b.rmse").alias("rmse"),
                       F.col("b.smape").alias("smape"))


def metrics_summary(reports: dict[str, DataFrame | None]) -> DataFrame | None:
    """Union of per-family error reports under a ``family`` column; missing reports add nothing."""
    frames = [df.withColumn("family", F.lit(name)) for name, df in reports.items() if df is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
