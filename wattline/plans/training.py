"""Model jobs: ARIMA, LSTM and boosted trees per target, their errors, scoring and serving.

Fitted models live in the model store keyed by the input tables and parameters, so
the jobs that need one model (errors, per-step forecasts, scoring, serving) fit it
once.  Error rows follow each family's own protocol: ARIMA forecasts the whole test
split from the end of validation, the LSTM predicts one step from true history, and
trees are pooled over links.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.models import arima as arima_kernel
from wattline.models import lstm as lstm_kernel
from wattline.models import registry, trees
from wattline.models.series import (ARIMA_ORDERS, arima_steps, fit_arima, fit_lstm, long_series, lstm_scores,
                                    next_values, score_windows)
from wattline.operators.evaluation import (eligible_series as eligibility, error_aggregates,
                                           forecast_errors, metrics_summary, select_champion,
                                           split_counts)
from wattline.operators.features import sequence_samples
from wattline.operators.joins import bounded_broadcast
from wattline.plans.forecasting import (SEQ_LEN, build_features, load_kpis, split_series)
from wattline.plans.links import gold_frame
from wattline.schemas import LINK_KEYS, TARGETS
from wattline.session import ship_package, table_path, work_dir
from wattline.sources.tables import load

ERRORS = ["n_test", "mae", "rmse", "smape"]
LSTM_PARAMS = {"hidden": 64, "layers": 2, "epochs": 20, "batch_size": 64, "lr": 1e-3,
               "seq_len": SEQ_LEN, "standardize": True}
SERVED_FAMILIES = ("xgboost", "lstm")
SERVED_TARGET = "sum_energy_Wh"


def _inputs(spark: SparkSession, base_dir: str, names, params: dict) -> str:
    return registry.input_fingerprint(spark, [table_path(base_dir, n) for n in names], params)


def stored_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table, built and persisted once per input version."""
    fp = _inputs(spark, base_dir, ("link_events", "site_kpis"), {"table": "features"})
    return registry.cached_table(spark, "feature_table", fp, lambda: build_features(
        gold_frame(spark, base_dir), load_kpis(spark, base_dir)))


def stored_split_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold series with splits (no KPI table), persisted once per input version."""
    fp = _inputs(spark, base_dir, ("link_events",), {"table": "split_series"})
    return registry.cached_table(spark, "split_series", fp, lambda: split_series(spark, base_dir))


def arima_path(spark: SparkSession, base_dir: str, orders=()) -> str:
    """Where the ARIMA models per link and target are stored: parameters, end state and test forecasts."""
    fp = _inputs(spark, base_dir, ("link_events",), {"family": "arima", "order": [1, 0, 1], "orders": orders})
    return registry.stored_path(spark, "arima", fp, lambda path: fit_arima(
        long_series(stored_split_series(spark, base_dir)), orders=orders).write.parquet(path))


def arima_models(spark: SparkSession, base_dir: str, orders=()) -> DataFrame:
    """Stored ARIMA models, of order (1,0,1) or of the best of ``orders`` for each series."""
    return spark.read.parquet(arima_path(spark, base_dir, orders))


def arima_order_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ARIMA order that forecasts each link's validation windows best, and its test errors."""
    keys = [*LINK_KEYS, "target"]
    models = arima_models(spark, base_dir, ARIMA_ORDERS)
    errs = forecast_errors(arima_steps(models), keys, "actual", "forecast")
    return models.select(*keys, "p", "d", "q", "n_val", "val_rmse", "status", "n_fit", "n_test") \
        .join(errs.drop("n_test"), keys, "left")


def fit_arima_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,0,1) per link and target on train+val with multi-step test errors."""
    models = arima_models(spark, base_dir)
    errs = forecast_errors(arima_steps(models), [*LINK_KEYS, "target"], "actual", "forecast")
    return models.select(*LINK_KEYS, "target", "status", "n_fit", "n_test") \
        .join(errs.drop("n_test"), [*LINK_KEYS, "target"], "left")


def arima_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-step test forecasts of every fitted ARIMA model."""
    return arima_steps(arima_models(spark, base_dir))


def _lstm_eligible(split: DataFrame) -> DataFrame:
    return eligibility(split_counts(split).drop("n_rows"), SEQ_LEN).filter("lstm_ok")


def lstm_path(spark: SparkSession, base_dir: str) -> str:
    """Where the LSTM weights, scaling and test predictions per eligible link and target are stored."""
    fp = _inputs(spark, base_dir, ("link_events",), {"family": "lstm", **LSTM_PARAMS})

    def build():
        split = stored_split_series(spark, base_dir)
        samples = sequence_samples(split, TARGETS, SEQ_LEN)
        p = {k: v for k, v in LSTM_PARAMS.items()}
        return fit_lstm(samples, _lstm_eligible(split), **p)
    return registry.stored_path(spark, "lstm", fp, lambda path: build().write.parquet(path))


def lstm_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored LSTM models per eligible link and target."""
    return spark.read.parquet(lstm_path(spark, base_dir))


def fit_lstm_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One LSTM per eligible link and target with one-step test errors."""
    split = stored_split_series(spark, base_dir)
    pairs = _lstm_eligible(split).select(*LINK_KEYS, F.explode(F.array(*[F.lit(t) for t in TARGETS]))
                                         .alias("target"))
    models = lstm_models(spark, base_dir)
    errs = forecast_errors(lstm_scores(models), [*LINK_KEYS, "target"], "label", "prediction")
    keys = [*LINK_KEYS, "target"]
    out = pairs.join(models.select(*keys, "n_train", "n_test"), keys, "left") \
        .join(errs.drop("n_test"), keys, "left")
    return out.select(*keys, F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                      F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "mae", "rmse", "smape")


def score_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-step predictions for every test history window of the eligible links."""
    return lstm_scores(lstm_models(spark, base_dir))


def _trees_ok(features: DataFrame) -> bool:
    row = features.agg(F.count_if(F.col("split") == "train").alias("t"),
                       F.count_if(F.col("split") == "test").alias("s")).first()
    return bool(row["t"] >= 10 and row["s"] >= 1)


def tree_path(spark: SparkSession, base_dir: str, target: str, tuned: bool = True) -> str:
    """Where the boosted-tree model and feature spec for ``target`` are stored (tuned or baseline)."""
    params = trees.TUNED_PARAMS if tuned else None
    family = "trees" if tuned else "baseline_trees"
    fp = _inputs(spark, base_dir, ("link_events", "site_kpis"),
                 {"family": family, "target": target, "params": params})
    features = stored_feature_table(spark, base_dir)

    def write(path):
        model, spec, _ = trees.fit_trees(features, target, params, impute_means=not tuned)
        trees.save(model, spec, path, spark)
    return registry.stored_path(spark, family, fp, write)


def tree_model(spark: SparkSession, base_dir: str, target: str, tuned: bool = True):
    """Stored boosted-tree model and feature spec for ``target`` (tuned or baseline)."""
    return trees.load(spark, tree_path(spark, base_dir, target, tuned))


def tree_models(spark: SparkSession, base_dir: str, tuned: bool = True) -> dict:
    """Stored models for every target, fitted concurrently when missing.

    Boosting spends most of its time scheduling small jobs, one tree after another;
    the targets' fits are independent, so running them from parallel driver threads
    overlaps that scheduling and keeps the cluster busy.
    """
    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        fitted = pool.map(lambda t: (t, tree_model(spark, base_dir, t, tuned)), TARGETS)
        return dict(fitted)


def _tree_report(spark: SparkSession, base_dir: str, tuned: bool) -> DataFrame:
    features = stored_feature_table(spark, base_dir)
    schema = "target string, n_train long, n_test long, feature_names array<string>, " \
             "mae double, rmse double, smape double"
    if not _trees_ok(features):
        return spark.createDataFrame([], schema)
    models = tree_models(spark, base_dir, tuned)
    frames = []
    for target in TARGETS:
        model, spec = models[target]
        n_train = features.filter((F.col("split") == "train") & F.col(target).isNotNull()).count()
        test = features.filter((F.col("split") == "test") & F.col(target).isNotNull())
        scored = trees.score(model, spec, test, target)
        errs = scored.agg(*error_aggregates("actual", "prediction"))
        frames.append(errs.select(F.lit(target).alias("target"), F.lit(n_train).cast("long").alias("n_train"),
                                  "n_test", spec.names_column().alias("feature_names"),
                                  "mae", "rmse", "smape"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned boosted trees per target over all links: pooled test errors and feature names."""
    return _tree_report(spark, base_dir, tuned=True)


def fit_baseline_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default boosted trees with train-mean imputation per target, the error to beat."""
    return _tree_report(spark, base_dir, tuned=False)


def tree_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-table rows as dense vectors with one-hot nodes, labelled with the energy target."""
    features = stored_feature_table(spark, base_dir)
    spec = trees.feature_spec(features, SERVED_TARGET)
    return trees.with_vector(features, spec).select(*LINK_KEYS, "date", "window_start_ts", "split",
                                                    F.col(SERVED_TARGET).alias("label"), vector_to_array("features").alias("features"))


def score_tabular(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test row of the feature table scored by the tree model of each target."""
    features = stored_feature_table(spark, base_dir)
    test = features.filter(F.col("split") == "test")
    models = tree_models(spark, base_dir)
    frames = []
    for target in TARGETS:
        model, spec = models[target]
        scored = trees.score(model, spec, test, target)
        frames.append(scored.select(*LINK_KEYS, "date", "window_start_ts", F.lit(target).alias("target"),
                                    "actual", "prediction"))
    return frames[0].unionByName(frames[1])


def align_request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tabular requests aligned to the energy model's feature order, absent names as 0.0."""
    spec = trees.feature_spec(stored_feature_table(spark, base_dir), SERVED_TARGET)
    requests = load(spark, base_dir, "prediction_requests").filter(F.col("features").isNotNull())
    aligned, present, extra = trees.request_vector(spec)
    return requests.select("request_id", aligned.alias("aligned"), present.cast("int").alias("n_present"),
                           extra.cast("int").alias("n_extra"))


def error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combined test-error report of the ARIMA, LSTM and tree families.

    Trees are pooled over links, so their rows carry NULL links; a family without a
    report adds no rows.
    """
    reports = {
        "arima": fit_arima_links(spark, base_dir).filter(F.col("status") == "ok")
        .select("target", *LINK_KEYS, *ERRORS),
        "lstm": fit_lstm_links(spark, base_dir).select("target", *LINK_KEYS, *ERRORS),
        "xgboost": fit_boosted_trees(spark, base_dir).select(
            "target", F.lit(None).cast("string").alias("src_node"),
            F.lit(None).cast("string").alias("dst_node"), *ERRORS),
    }
    return metrics_summary(reports).select("family", "target", *LINK_KEYS, *ERRORS)


def champion_record(spark: SparkSession, base_dir: str, summary: DataFrame | None = None) -> DataFrame:
    """The champion record: per target, the served family with the lowest pooled RMSE.

    Training writes it from its error ``summary`` and scoring reads it; scoring before any
    training trains first.
    """
    fp = _inputs(spark, base_dir, ("link_events", "site_kpis"),
                 {"record": "champion", "families": list(SERVED_FAMILIES)})
    return registry.cached_table(spark, "champion", fp, lambda: with_model_paths(spark, base_dir, select_champion(
        error_summary(spark, base_dir) if summary is None else summary, SERVED_FAMILIES)))


def with_model_paths(spark: SparkSession, base_dir: str, champions: DataFrame) -> DataFrame:
    """Champion rows, one per target, with the folder of the stored model in ``model_path``."""
    path = {"arima": lambda t: arima_path(spark, base_dir), "lstm": lambda t: lstm_path(spark, base_dir),
            "xgboost": lambda t: tree_path(spark, base_dir, t)}
    found = [(r.target, path[r.model_type](r.target)) for r in champions.select("target", "model_type").collect()]
    return champions.join(F.broadcast(spark.createDataFrame(found, "target string, model_path string")), "target")


def series_champions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The champion record of the forecasters that need nothing but a link's own past."""
    fp = _inputs(spark, base_dir, ("link_events",), {"record": "series champion"})
    reports = {"arima": lambda: fit_arima_links(spark, base_dir).filter(F.col("status") == "ok"),
               "lstm": lambda: fit_lstm_links(spark, base_dir)}
    return registry.cached_table(spark, "series_champion", fp, lambda: with_model_paths(spark, base_dir, select_champion(
        metrics_summary({family: report().select("target", *LINK_KEYS, *ERRORS) for family, report in reports.items()}))))


def next_window_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every link's next window of energy and duration, forecast by the target's champion model."""
    series = long_series(stored_split_series(spark, base_dir))
    record = {r.target: r for r in series_champions(spark, base_dir).collect()}
    frames = []
    for target in TARGETS:
        family = record[target].model_type if target in record else None
        models = spark.read.parquet(record[target].model_path if family else arima_path(spark, base_dir))
        models = models.filter(F.col("target") == target) if family else models.limit(0)
        found = next_values(series.filter(F.col("target") == target), models, family or "arima", SEQ_LEN)
        frames.append(found.select(*LINK_KEYS, "target", F.lit(family).cast("string").alias("model_type"), "n_rows", "last_window_start_ts",
                                   "forecast", "status"))
    return reduce(DataFrame.unionByName, frames)


def train_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train every family, write the per-family reports, the summary and the champion record."""
    out = work_dir(spark, "train_and_evaluate")
    summary = error_summary(spark, base_dir)
    summary.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy("family") \
        .json(f"{out}/reports")
    back = spark.read.schema(summary.schema).json(f"{out}/reports").select("family", "target", *LINK_KEYS, *ERRORS)
    champion_record(spark, base_dir, back)
    return back


@dataclass(frozen=True)
class ServedModel:
    """The champion family with its stored model: trees and their features, or LSTM weights per link."""
    family: str
    trees: tuple | None = None
    links: DataFrame | None = None


def load_served(spark: SparkSession, base_dir: str) -> ServedModel:
    """The model that the champion record names for the energy target, loaded from the store."""
    row = champion_record(spark, base_dir).filter(F.col("target") == SERVED_TARGET).first()
    family = row["model_type"] if row else SERVED_FAMILIES[0]
    if family == "lstm":
        return ServedModel(family, links=lstm_models(spark, base_dir))
    return ServedModel(family, trees=tree_model(spark, base_dir, SERVED_TARGET))


def _valid_window(seq_len: int = SEQ_LEN):
    w = F.col("window")
    return w.isNotNull() & (F.size(w) == seq_len) & F.forall(
        w, lambda step: (F.size(step) == 1) & step[0].isNotNull())


def score_requests(requests: DataFrame, served: ServedModel) -> DataFrame:
    """Answer requests with the champion family; requests lacking its input get an ``error``.

    The family is chosen when the plan is built, so each request runs through one model
    only.  Trees score every request in one pass; the LSTM path checks each request
    against the set of links with a model (one row per link, size-checked broadcast)
    and scores the valid windows with the link's weights through a salted cogroup.
    """
    if served.family == "xgboost":
        model, spec = served.trees
        reqs = requests.withColumnRenamed("features", "request_features")
        filled = F.coalesce(F.col("request_features"), F.create_map().cast("map<string,double>"))
        aligned = F.transform(spec.names_column(),
                              lambda n: F.coalesce(F.try_element_at(filled, n), F.lit(0.0)))
        scored = model.transform(reqs.withColumn("features", array_to_vector(aligned)))
        error = F.when(F.col("request_features").isNull(), F.lit("missing features"))
        out = scored.withColumn("error", error).withColumn("power_forecast", F.col("prediction"))
    elif served.family == "lstm":
        models = served.links.filter(F.col("target") == SERVED_TARGET) \
            .filter(F.col("weights").isNotNull())
        trained = bounded_broadcast(models.select(*LINK_KEYS, F.lit(True).alias("_has_model")))
        checked = requests.join(trained, list(LINK_KEYS), "left")
        error = (F.when(~_valid_window(), F.lit("missing window"))
                  .when(F.col("_has_model").isNull(), F.lit("no model")))
        checked = checked.withColumn("error", error)
        preds = score_windows(checked.filter(F.col("error").isNull()), models)
        out = checked.join(preds, "request_id", "left")
    else:
        raise ValueError(f"cannot serve model type {served.family!r}")
    return out.select("request_id", F.lit(served.family).alias("model_type"),
                      F.when(F.col("error").isNull(), F.col("power_forecast")).alias("power_forecast"),
                      "error")


def forecast_requests_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every forecast request answered by the champion model, or an error."""
    requests = load(spark, base_dir, "prediction_requests")
    return score_requests(requests, load_served(spark, base_dir))


def model_registry_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fitted models in one table, reloaded and re-scored to check identical predictions.

    One row per model: family, target, link (NULL for pooled trees), the stored
    parameters, and ``max_abs_diff`` between the predictions of the stored and the
    reloaded model on its test inputs (0.0 when they are identical).
    """
    arima = arima_models(spark, base_dir).filter(F.col("status") == "ok").select(
        F.lit("arima").alias("family"), "target", *LINK_KEYS,
        F.concat(F.array("mu", "sigma2"), "phi", "theta", "last_y", "last_e").alias("params"),
        F.to_json(F.struct("p", "d", "q", F.size("forecast").alias("horizon"))).alias("meta"),
        F.col("forecast").alias("expected"))
    lstm_rows = lstm_models(spark, base_dir).filter(F.col("weights").isNotNull()).select(
        F.lit("lstm").alias("family"), "target", *LINK_KEYS, F.col("weights").alias("params"),
        F.to_json(F.struct("x_mean", "x_std", "hidden", "layers", "seq_len")).alias("meta"),
        F.col("prediction").alias("expected"))
    table = arima.unionByName(lstm_rows)
    out = work_dir(spark, "model_registry")
    table.write.mode("overwrite").parquet(f"{out}/models")
    reloaded = spark.read.parquet(f"{out}/models")

    split = stored_split_series(spark, base_dir)
    samples = sequence_samples(split, TARGETS, SEQ_LEN).filter(F.col("split") == "test") \
        .groupBy(*LINK_KEYS, "target").agg(
            F.sort_array(F.collect_list(F.struct("window_start_ts", "date", "history"))).alias("inputs"))
    with_inputs = reloaded.join(samples, [*LINK_KEYS, "target"], "left")

    def rescore(batches):
        for pdf in batches:
            diffs = []
            for r in pdf.itertuples(index=False):
                p = np.asarray(r.params, dtype=float)
                meta = json.loads(r.meta)
                if r.family == "arima":
                    order = meta["p"], meta["d"], meta["q"]
                    phi, theta, last_y, last_e = np.split(p[2:], np.cumsum([order[0], order[2], order[0] + order[1]]))
                    model = {"order": order, "mu": p[0], "phi": phi, "theta": theta, "last_y": last_y, "last_e": last_e}
                    pred = arima_kernel.forecast(model, int(meta["horizon"]))
                else:
                    x = np.array([i["history"] for i in (r.inputs if r.inputs is not None else [])], dtype=float)
                    x = x.reshape(len(x), int(meta["seq_len"]))
                    std = meta["x_std"] or 1.0
                    pred = lstm_kernel.predict(p, ((x - meta["x_mean"]) / std)[:, :, None],
                                               int(meta["hidden"]), int(meta["layers"])) * std + meta["x_mean"]
                exp = np.asarray(r.expected if r.expected is not None else [], dtype=float)
                diffs.append(float(np.max(np.abs(pred - exp))) if len(exp) else 0.0)
            yield pd.DataFrame({"family": pdf["family"], "target": pdf["target"], "src_node": pdf["src_node"],
                                "dst_node": pdf["dst_node"], "n_params": pdf["params"].map(len),
                                "max_abs_diff": diffs})

    schema = "family string, target string, src_node string, dst_node string, n_params long, max_abs_diff double"
    ship_package(spark)
    series_rows = with_inputs.mapInPandas(rescore, schema)

    tree_rows = []
    features = stored_feature_table(spark, base_dir)
    if _trees_ok(features):
        for target in TARGETS:
            model, spec = tree_model(spark, base_dir, target)
            path = f"{out}/trees/{target}"
            trees.save(model, spec, path, spark)
            again, spec2 = trees.load(spark, path)
            test = features.filter(F.col("split") == "test")
            once = trees.score(model, spec, test, target).withColumnRenamed("prediction", "p1")
            both = trees.score(again, spec2, once, target)
            diff = both.agg(F.coalesce(F.max(F.abs(F.col("p1") - F.col("prediction"))), F.lit(0.0)).alias("d")).first()["d"]
            tree_rows.append(("xgboost", target, None, None, len(spec.names), float(diff)))
    trees_df = spark.createDataFrame(tree_rows, schema)
    return series_rows.unionByName(trees_df)
