"""Modelled transfer energy for clean link events and its gap to the reported energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.energy import (congestion, delivered_mb, side_watts, transfer_seconds,
                                       watt_hours)
from wattline.functions.times import utc_hour
from wattline.operators.clean import clean_events
from wattline.operators.gold import ratio
from wattline.operators.joins import bounded_broadcast
from wattline.schemas import LINK_KEYS
from wattline.session import table_path
from wattline.sources.tables import load_link_events


def estimate_link_energy(events: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Expected congestion, transfer time, delivered MB and tx/rx energy per transfer.

    Per-link biases come from ``profiles`` (exact link match), 1.0 when a link has none
    or a bias is NULL.  The profile table is a per-link dimension, broadcast after its
    size is checked.
    """
    if profiles is not None:
        biases = bounded_broadcast(profiles.select(*LINK_KEYS, "tx_bias", "rx_bias"))
        events = events.join(biases, list(LINK_KEYS), "left")
    else:
        events = events.withColumns({"tx_bias": F.lit(None).cast("double"),
                                     "rx_bias": F.lit(None).cast("double")})
    c = congestion(utc_hour("start_ts"))
    tx_bias = F.coalesce(F.col("tx_bias"), F.lit(1.0))
    rx_bias = F.coalesce(F.col("rx_bias"), F.lit(1.0))
    tx_w = side_watts("throughput_mbps", tx_bias, F.col("c"), 0.70, 0.10, 0.10)
    rx_w = side_watts("throughput_mbps", rx_bias, F.col("c"), 0.12, 0.05, 0.08)
    loss, jitter = "packet_loss_percent", "jitter_ms"
    return (events.withColumn("c", c)
            .withColumn("tx_Wh_est", watt_hours(tx_w, "duration_s", loss, jitter))
            .withColumn("rx_Wh_est", watt_hours(rx_w, "duration_s", loss, jitter))
            .select(*events.columns, "c",
                    transfer_seconds("data_amount_mb", "throughput_mbps").alias("transfer_s"),
                    delivered_mb("data_amount_mb", loss).alias("effective_mb_est"),
                    "tx_Wh_est", "rx_Wh_est",
                    (F.col("tx_Wh_est") + F.col("rx_Wh_est")).alias("energy_Wh_est")))


def _estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_events(load_link_events(spark, base_dir))
    profiles = spark.read.parquet(table_path(base_dir, "link_profiles"))
    return estimate_link_energy(clean, profiles)


def link_energy_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelled congestion, transfer time, delivered data and energy for each clean transfer."""
    return _estimates(spark, base_dir).select(
        "exec_unit_id", *LINK_KEYS, "c", "transfer_s", "effective_mb_est", "tx_Wh_est",
        "rx_Wh_est", "energy_Wh_est")


def link_energy_estimate_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported against modelled transfer energy per link and day."""
    est = _estimates(spark, base_dir)
    daily = est.groupBy(*LINK_KEYS, "date").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("energy_Wh").alias("reported_Wh"),
        F.sum("energy_Wh_est").alias("estimated_Wh"))
    return daily.withColumn("ratio", ratio("reported_Wh", "estimated_Wh"))


def link_gap_alerts(spark: SparkSession, base_dir: str, factor: float = 1.25) -> DataFrame:
    """Links whose energy of a day is off the modelled energy by more than ``factor``, for operators.

    Only transfers with both figures count, so a missing figure raises no alert.
    ``direction`` says whether the reported energy lies above or below the model.
    """
    both = _estimates(spark, base_dir).filter(F.col("energy_Wh").isNotNull() & F.col("energy_Wh_est").isNotNull())
    daily = both.groupBy(*LINK_KEYS, "date").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("energy_Wh").alias("reported_Wh"),
        F.sum("energy_Wh_est").alias("estimated_Wh"))
    off = F.when(F.col("ratio") > factor, "above").when(F.col("ratio") < 1 / factor, "below")
    return (daily.withColumn("ratio", ratio("reported_Wh", "estimated_Wh")).withColumn("direction", off)
            .filter(F.col("direction").isNotNull()))
