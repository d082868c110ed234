"""Device metric readings: parsing, node attributes, quarantine, current values and replay shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.naming import slug
from wattline.functions.times import normalize_timestamp
from wattline.operators.clean import nan_to_null
from wattline.operators.joins import bounded_broadcast

READING_KEY = ("node_id", "metric", "ts_utc")
WIFI_METRICS = ("channel_capacity", "link_load", "throughput_observed")


def parse_readings(df: DataFrame) -> DataFrame:
    """Add ``ts_utc`` (ISO, bare date or epoch milliseconds; NULL otherwise) and NaN-free ``value``."""
    return df.withColumn("ts_utc", normalize_timestamp("ts")).withColumn("value", nan_to_null("value"))


def node_attributes(nodes: DataFrame) -> DataFrame:
    """The node columns readings are enriched with, one row per ``node_id``."""
    return nodes.select(
        "node_id",
        F.col("Region").alias("_region"), F.col("Country").alias("_country"),
        F.col("SourceType").alias("_source_type"),
        F.col("energyContext.gridAPI").alias("_grid_api"),
        F.col("energyContext.renewableShare").alias("_renewable_share"),
        F.lit(True).alias("_known"))


def enrich_with_nodes(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Left-join node attributes on ``node_id`` with fixed defaults.

    Region and country default to ``unknown``, source type to ``IoT``, grid operator to
    the empty string and renewable share to 0.0.  ``site_slug`` is the slug of the
    region.  The node table is a dimension, broadcast after its size is checked; the
    join also works with a streaming ``readings`` frame.
    """
    attrs = bounded_broadcast(node_attributes(nodes))
    joined = readings.join(attrs, "node_id", "left")
    region = F.coalesce(F.col("_region"), F.lit("unknown"))
    return (joined.withColumns({
        "source_type": F.coalesce(F.col("_source_type"), F.lit("IoT")),
        "region": region,
        "country": F.coalesce(F.col("_country"), F.lit("unknown")),
        "site_slug": slug(region),
        "grid_api": F.coalesce(F.col("_grid_api"), F.lit("")),
        "renewable_share": F.coalesce(F.col("_renewable_share"), F.lit(0.0)),
        "known_node": F.coalesce(F.col("_known"), F.lit(False)),
    }).drop("_region", "_country", "_source_type", "_grid_api", "_renewable_share", "_known"))


def classify_readings(readings: DataFrame, nodes: DataFrame, pos: str = "pos") -> DataFrame:
    """Every reading with ``reason``: the first of ``bad_time``, ``unknown_node``,
    ``no_value``, ``duplicate``, or NULL for a clean reading.

    A duplicate repeats the (node, metric, time) of an earlier clean-so-far reading.
    The earliest position per key comes from a ``min`` aggregate (combined map-side, so
    a device that resends a lot stays cheap) and is matched back on the unique position.
    """
    parsed = enrich_with_nodes(parse_readings(readings), nodes)
    first_pass = (F.when(F.col("ts_utc").isNull(), "bad_time")
                   .when(~F.col("known_node"), "unknown_node")
                   .when(F.col("value").isNull(), "no_value"))
    staged = parsed.withColumn("_pre", first_pass)
    firsts = (staged.filter(F.col("_pre").isNull()).groupBy(*READING_KEY)
              .agg(F.min(pos).alias(pos)).select(pos, F.lit(True).alias("_first")))
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_first").isNull(), F.lit("duplicate")))
    return staged.join(firsts, pos, "left").withColumn("reason", reason).drop("_pre", "_first")


def latest_per_series(readings: DataFrame, pos: str = "pos") -> DataFrame:
    """Current value per (node, metric): the latest parsed time, ties to the later arrival.

    ``max(struct(ts, pos, ...))`` is a map-side-combined aggregate, so a hot device is
    reduced on every mapper before the shuffle.
    """
    parsed = parse_readings(readings).filter(F.col("ts_utc").isNotNull())
    best = parsed.groupBy("node_id", "metric").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max(F.struct("ts_utc", pos, "value", "unit")).alias("_b"))
    return best.select("node_id", "metric", "n_readings", F.col("_b.ts_utc").alias("ts"),
                       F.col("_b.value").alias("value"), F.col("_b.unit").alias("unit"))


def wide_wifi(clean: DataFrame) -> DataFrame:
    """Channel capacity, link load and observed throughput side by side per (node, time)."""
    metric = F.col("metric")
    return clean.filter(metric.isin(*WIFI_METRICS)) \
        .groupBy("node_id", F.col("ts_utc").alias("ts")).agg(
            F.max(F.when(metric == "channel_capacity", F.col("value"))).alias("capacity"),
            F.max(F.when(metric == "link_load", F.col("value"))).alias("link_load"),
            F.max(F.when(metric == "throughput_observed", F.col("value"))).alias("observed_mbps"),
            F.max(F.when(metric == "throughput_observed", F.col("interval_ms"))).alias("_interval_ms"))


def build_topic(root: str = "ecc/metrics") -> Column:
    """``root/source_type/site/node_id/subsystem/metric``; NULL when any level is NULL."""
    parts = [F.lit(root)]
    for c in ("source_type", "site", "node_id", "subsystem", "metric"):
        parts += [F.lit("/"), F.col(c)]
    return F.concat(*parts)


def build_payload(send_time: Column | None = None) -> Column:
    """Compact JSON of ts, value, unit, labels, interval_ms and quality with replay defaults.

    Unit defaults to the empty string, labels to ``{}`` and quality to ``measured``;
    NaN and missing values are written as JSON null.  ``send_time`` restamps ``ts``.
    """
    empty_labels = F.create_map().cast("map<string,string>")
    body = F.struct(
        (send_time if send_time is not None else F.col("ts")).alias("ts"),
        nan_to_null("value").alias("value"),
        F.coalesce(F.col("unit"), F.lit("")).alias("unit"),
        F.coalesce(F.col("labels"), empty_labels).alias("labels"),
        F.col("interval_ms").alias("interval_ms"),
        F.coalesce(F.col("quality"), F.lit("measured")).alias("quality"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def tick_groups(readings: DataFrame, ts: str = "ts") -> DataFrame:
    """One row per distinct time text with its records sorted by node, metric and value.

    A tick holds one reading per device and metric plus resends, so its array is
    bounded by the device fleet; it is the unit a replay publishes at once.
    """
    rec = F.struct("node_id", "metric", F.col("value").alias("value"))
    return readings.filter(F.col(ts).isNotNull()).groupBy(ts).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sort_array(F.collect_list(rec)).alias("records"))


def filter_source_type(df: DataFrame, source_type: str | None = "IoT") -> DataFrame:
    """Keep one source type (exact match); an empty or missing type keeps every row."""
    return df.filter(F.col("source_type") == source_type) if source_type else df
