"""Fixed schemas of the raw inputs and of the tables the jobs write."""

from pyspark.sql import types as T

ENERGY_RESULTS = T.StructType([
    T.StructField("total_tx_Wh", T.DoubleType()),
    T.StructField("total_rx_Wh", T.DoubleType()),
    T.StructField("total_energy_Wh", T.DoubleType()),
    T.StructField("MB", T.DoubleType()),
])

# One network transfer as received (JSON lines or Parquet); every field nullable.
LINK_EVENT = T.StructType([
    T.StructField("exec_unit_id", T.StringType()),
    T.StructField("src_node", T.StringType()),
    T.StructField("dst_node", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("data_amount_mb", T.DoubleType()),
    T.StructField("bandwidth_req_mbps", T.DoubleType()),
    T.StructField("throughput_mbps", T.DoubleType()),
    T.StructField("jitter_ms", T.DoubleType()),
    T.StructField("packet_loss_percent", T.DoubleType()),
    T.StructField("energy_results", ENERGY_RESULTS),
])

# Long-format device metric record.
METRIC_RECORD = T.StructType([
    T.StructField("source_type", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("subsystem", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("interval_ms", T.LongType()),
    T.StructField("quality", T.StringType()),
])

LINK_KEYS = ("src_node", "dst_node")
TARGETS = ("sum_energy_Wh", "sum_duration_s")

CLEAN_EVENT_COLUMNS = [
    "exec_unit_id", "src_node", "dst_node", "start_ts", "end_ts", "date", "duration_s",
    "data_amount_mb", "bandwidth_req_mbps", "throughput_mbps", "jitter_ms",
    "packet_loss_percent", "tx_Wh", "rx_Wh", "energy_Wh", "effective_mb",
]

GOLD_COLUMNS = [
    "src_node", "dst_node", "date", "window_start_ts", "window_end_ts", "n_events",
    "sum_data_amount_mb", "sum_effective_mb", "sum_duration_s", "sum_energy_Wh", "sum_tx_Wh",
    "sum_rx_Wh", "avg_bandwidth_req_mbps", "avg_throughput_mbps", "avg_jitter_ms",
    "avg_packet_loss_percent", "p50_throughput_mbps", "p95_packet_loss_percent",
    "energy_Wh_per_effective_mb", "energy_Wh_per_s", "throughput_efficiency_ratio",
    "ingested_at_ts",
]
