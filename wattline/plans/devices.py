"""Device-reading jobs: parsed times, node enrichment, quarantine, estimates and replay shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.energy import cpu_power_watts, network_joules
from wattline.functions.times import iso_z, utc_date
from wattline.operators.availability import daily_availability, slot_maps
from wattline.operators.clean import nan_to_null
from wattline.operators.joins import asof_join, bounded_broadcast
from wattline.operators.readings import (WIFI_METRICS, build_payload, build_topic, classify_readings,
                                         enrich_with_nodes, latest_per_series, parse_readings,
                                         tick_groups as group_ticks, wide_wifi)
from wattline.operators.registry import latest_per_key, node_identity as identity
from wattline.session import table_path, work_dir
from wattline.sources.sinks import publish_records
from wattline.sources.tables import load

ENRICHED_COLUMNS = ["pos", "node_id", "subsystem", "metric", "ts", "value", "unit", "source_type",
                    "region", "country", "site_slug", "grid_api", "renewable_share"]


def load_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric readings with their arrival position ``pos``."""
    return load(spark, base_dir, "metric_readings", position="pos")


def load_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The node dimension."""
    return spark.read.parquet(table_path(base_dir, "nodes"))


def clean_readings(spark: SparkSession, base_dir: str, metrics: Sequence[str] = ()) -> DataFrame:
    """Readings without a quarantine reason, enriched, with ``ts_utc``; all metrics or the named ones.

    The metric is part of what makes a reading a duplicate, so other metrics can leave first.
    """
    readings = load_readings(spark, base_dir)
    if metrics:
        readings = readings.filter(F.col("metric").isin(*metrics))
    classified = classify_readings(readings, load_nodes(spark, base_dir))
    return classified.filter(F.col("reason").isNull())


def normalized_reading_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw time text of each reading with its UTC instant and canonical ISO text."""
    parsed = parse_readings(load_readings(spark, base_dir))
    return parsed.select("pos", "ts", "ts_utc", iso_z("ts_utc").alias("ts_iso"))


def enrich_readings(readings: DataFrame, nodes: DataFrame, identity: Sequence[str] = ("pos",)) -> DataFrame:
    """Readings with parsed time, NaN-free value and node attributes (batch or stream).

    ``identity`` names the columns that tell the rows apart.
    """
    enriched = enrich_with_nodes(parse_readings(readings), nodes)
    return enriched.select(*identity, *[F.col("ts_utc").alias("ts") if c == "ts" else c
                                        for c in ENRICHED_COLUMNS if c != "pos"])


def enriched_metric_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with parsed time and its node's region, country, type, grid and share."""
    return enrich_readings(load_readings(spark, base_dir), load_nodes(spark, base_dir))


def rejected_metric_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined readings with their reason; the clean readings are written apart."""
    classified = classify_readings(load_readings(spark, base_dir), load_nodes(spark, base_dir))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    out = work_dir(spark, "readings_quality")
    (classified.filter(F.col("reason").isNull()).drop("reason")
     .write.mode("overwrite").parquet(f"{out}/clean"))
    (classified.filter(F.col("reason").isNotNull())
     .select("pos", "node_id", "metric", "ts", "reason")
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    classified.unpersist()
    return spark.read.parquet(f"{out}/rejected")


def latest_reading_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reading per node and metric, with the number of readings."""
    return latest_per_series(load_readings(spark, base_dir))


def cpu_power_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated CPU watts from every clean utilisation reading."""
    clean = clean_readings(spark, base_dir, ["utilisation"])
    return clean.select("pos", "node_id", F.col("ts_utc").alias("ts"),
                        F.col("value").alias("utilisation"),
                        cpu_power_watts("value").alias("watts"))


def network_energy_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted throughput and interval energy per device and tick from Wi-Fi readings."""
    wide = wide_wifi(clean_readings(spark, base_dir, WIFI_METRICS))
    return wide.select(
        "node_id", "ts", "capacity", "link_load", "observed_mbps",
        (F.col("capacity") * F.col("link_load")).alias("predicted_mbps"),
        network_joules("observed_mbps", F.col("_interval_ms") / F.lit(1000.0)).alias("joules"))


def regional_network_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily estimated Wi-Fi energy per country and region from observed throughput."""
    clean = clean_readings(spark, base_dir, ["throughput_observed"])
    joules = network_joules("value", interval_ms="interval_ms")
    return clean.groupBy("country", "region", utc_date("ts_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(joules).alias("joules"))


def regional_renewable_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily device energy per country and region, and how much of it was renewable.

    A reading's renewable share is the latest one that its node reported by then, else the
    share of the node table, limited to 0..1.
    """
    out = f"{work_dir(spark, 'renewable_energy')}/readings"
    columns = ["node_id", "metric", "ts_utc", "value", "interval_ms", "country", "region", "renewable_share"]
    clean_readings(spark, base_dir, ["power", "throughput_observed", "renewable_share"]).select(*columns).write.parquet(out)
    clean = spark.read.parquet(out)
    shares = clean.filter(F.col("metric") == "renewable_share").select("node_id", "ts_utc", F.col("value").alias("share"))
    used = asof_join(clean.filter(F.col("metric") != "renewable_share"), shares, ["node_id"], "ts_utc", "grid")
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("grid.share", "renewable_share")))
    cpu = F.when(F.col("metric") == "power", F.col("value") * F.col("interval_ms") / F.lit(3_600_000.0))
    network = F.when(F.col("metric") == "throughput_observed", network_joules("value", interval_ms="interval_ms") / F.lit(3600.0))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    sums = used.groupBy("country", "region", utc_date("ts_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("n_readings"), total(cpu).alias("cpu_Wh"), total(network).alias("network_Wh"),
        total(F.coalesce(cpu, network) * share).alias("renewable_Wh"))
    energy = F.col("cpu_Wh") + F.col("network_Wh")
    return sums.withColumn("renewable_share", F.when(energy > 0, F.col("renewable_Wh") / energy))


def device_availability_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each day every registered device reported, its longest silence and last reading."""
    nodes = load_nodes(spark, base_dir)
    readings = parse_readings(spark.read.parquet(table_path(base_dir, "metric_readings"))).filter(F.col("ts_utc").isNotNull())
    known = readings.join(bounded_broadcast(nodes.select("node_id").distinct()), "node_id", "left_semi")
    out = f"{work_dir(spark, 'availability')}/slots"
    slot_maps(known, ["node_id"], "ts_utc").write.parquet(out)
    return daily_availability(spark.read.parquet(out), nodes)


def reading_topics_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker topic and compact JSON payload of every IoT reading, as a replay sends them."""
    iot = load_readings(spark, base_dir).filter(F.col("source_type") == "IoT")
    return iot.select("pos", build_topic().alias("topic"), build_payload().alias("payload"))


def tick_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """IoT readings batched per distinct time text, for paced replay."""
    iot = load_readings(spark, base_dir).filter(F.col("source_type") == "IoT")
    return group_ticks(iot)


def metric_record_messages(readings: DataFrame) -> DataFrame:
    """Keyed JSON message per reading: key ``<node_id or unknown-device>:power_w``."""
    device = F.when(F.coalesce(F.col("node_id"), F.lit("")) != "", F.col("node_id")) \
        .otherwise(F.lit("unknown-device"))
    cols = ["source_type", "site", "node_id", "subsystem", "metric", "ts", "value", "unit",
            "labels", "interval_ms", "quality"]
    body = readings.withColumn("value", nan_to_null("value"))
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return body.select("pos", F.concat(device, F.lit(":power_w")).alias("key"), value.alias("value"))


def publish_metric_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading sent as a keyed JSON message to a file sink standing in for the topic."""
    messages = metric_record_messages(load_readings(spark, base_dir))
    out = work_dir(spark, "metric_messages")
    publish_records(messages, out, fmt="parquet")
    return spark.read.schema(messages.schema).parquet(out)


def device_registry_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current device registry from the changelog: latest attributes, deletions removed."""
    changes = load(spark, base_dir, "device_changes")
    return latest_per_key(changes)


def node_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site slug, country and region codes, site code and structured id for each node."""
    return identity(load_nodes(spark, base_dir))


def node_daily_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean and peak estimated CPU watts per node from clean utilisation readings.

    One row per (node_id, date of the reading's UTC time) with the number of readings.
    """
    watts = cpu_power_estimate(spark, base_dir)
    return watts.groupBy("node_id", utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("watts").alias("avg_watts"),
        F.max("watts").alias("max_watts"))
