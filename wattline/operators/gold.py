"""Per-link tumbling-window aggregates of clean transfer events (the gold table)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.schemas import GOLD_COLUMNS, LINK_KEYS

# Relative rank error of the quantile sketch is 1/accuracy; 10,000 keeps groups of up to
# a few thousand values exact and stays within n/1000 ranks above that.
PERCENTILE_ACCURACY = 10_000


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator``, NULL unless the denominator is positive."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d > 0, n / d)


def window_totals() -> list[Column]:
    """Count and sums of one window (skip NULLs; NULL when all are NULL)."""
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.sum("data_amount_mb").alias("sum_data_amount_mb"),
        F.sum("effective_mb").alias("sum_effective_mb"),
        F.sum("duration_s").alias("sum_duration_s"),
        F.sum("energy_Wh").alias("sum_energy_Wh"),
        F.sum("tx_Wh").alias("sum_tx_Wh"),
        F.sum("rx_Wh").alias("sum_rx_Wh"),
    ]


def window_means() -> list[Column]:
    """Unweighted means of the service-quality measures."""
    return [
        F.avg("bandwidth_req_mbps").alias("avg_bandwidth_req_mbps"),
        F.avg("throughput_mbps").alias("avg_throughput_mbps"),
        F.avg("jitter_ms").alias("avg_jitter_ms"),
        F.avg("packet_loss_percent").alias("avg_packet_loss_percent"),
    ]


def window_percentiles(accuracy: int = PERCENTILE_ACCURACY) -> list[Column]:
    """Median throughput and 95th-percentile loss: observed values from a mergeable sketch."""
    return [
        F.percentile_approx("throughput_mbps", 0.5, accuracy).alias("p50_throughput_mbps"),
        F.percentile_approx("packet_loss_percent", 0.95, accuracy).alias("p95_packet_loss_percent"),
    ]


def link_windows(clean: DataFrame, window: str = "5 minutes",
                 keys: Sequence[str] = LINK_KEYS, aggregates: Sequence[Column] | None = None) -> DataFrame:
    """Group clean events by link, ``date`` and an epoch-aligned tumbling window.

    Windows are half-open and an event counts wholly in the window holding its start.
    ``date`` is part of the key, so a window spanning midnight yields one row per date.
    All aggregates are partial/final (map-side combined), so a hot link only adds rows
    to the map side, never to one reducer.
    """
    if aggregates is None:
        aggregates = window_totals() + window_means() + window_percentiles()
    grouped = clean.groupBy(*keys, "date", F.window("start_ts", window).alias("_w")).agg(*aggregates)
    names = [c for c in grouped.columns if c not in (*keys, "date", "_w")]
    return grouped.select(*keys, "date", F.col("_w.start").alias("window_start_ts"),
                          F.col("_w.end").alias("window_end_ts"), *names)


def add_efficiency_ratios(gold: DataFrame) -> DataFrame:
    """Energy per delivered MB, energy per second and throughput over requested bandwidth."""
    return gold.withColumns({
        "energy_Wh_per_effective_mb": ratio("sum_energy_Wh", "sum_effective_mb"),
        "energy_Wh_per_s": ratio("sum_energy_Wh", "sum_duration_s"),
        "throughput_efficiency_ratio": ratio("avg_throughput_mbps", "avg_bandwidth_req_mbps"),
    })


def stamp_ingestion(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``ingested_at_ts``: the run time, or a fixed ``now``."""
    value = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("ingested_at_ts", value)


def build_gold(clean: DataFrame, window: str = "5 minutes", now: datetime | None = None) -> DataFrame:
    """Clean events to gold windows with ratios and the ingestion stamp."""
    return (link_windows(clean, window).transform(add_efficiency_ratios)
            .transform(lambda d: stamp_ingestion(d, now)).select(*GOLD_COLUMNS))
