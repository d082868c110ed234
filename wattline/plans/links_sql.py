"""Reference SQL (DuckDB dialect) for the link-event jobs, used to test them.

Each constant reads the raw tables as views named after them and states what the
matching job in ``links.py`` returns.  Timestamps come out as TIMESTAMPTZ instants.
"""


def iso_utc_sql(col: str) -> str:
    """DuckDB expression: ISO-8601 text to an instant, NULL when not accepted; no zone is UTC."""
    return (
        f"CASE WHEN regexp_full_match({col}, "
        r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') "
        f"THEN try_cast(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') "
        f"THEN {col} ELSE {col} || '+00:00' END AS TIMESTAMPTZ) END"
    )


def nan_null_sql(expr: str) -> str:
    """DuckDB expression: NaN as NULL.

    The test goes through text because Parquet statistics leave NaN out of a column's
    min and max, and DuckDB folds ``isnan`` to false from those statistics.
    """
    return f"CASE WHEN lower(CAST({expr} AS VARCHAR)) = 'nan' THEN NULL ELSE {expr} END"


# Raw events typed: parsed times, UTC date, NaN as NULL, flat energy columns.
TYPED_LINK_EVENTS_SQL = f"""
SELECT exec_unit_id, src_node, dst_node,
       {iso_utc_sql('start_time')} AS start_ts,
       {iso_utc_sql('end_time')} AS end_ts,
       CAST(timezone('UTC', {iso_utc_sql('start_time')}) AS DATE) AS date,
       {nan_null_sql('duration_s')} AS duration_s,
       {nan_null_sql('data_amount_mb')} AS data_amount_mb,
       {nan_null_sql('bandwidth_req_mbps')} AS bandwidth_req_mbps,
       {nan_null_sql('throughput_mbps')} AS throughput_mbps,
       {nan_null_sql('jitter_ms')} AS jitter_ms,
       {nan_null_sql('packet_loss_percent')} AS packet_loss_percent,
       {nan_null_sql('energy_results.total_tx_Wh')} AS tx_Wh,
       {nan_null_sql('energy_results.total_rx_Wh')} AS rx_Wh,
       {nan_null_sql('energy_results.total_energy_Wh')} AS energy_Wh,
       {nan_null_sql('energy_results.MB')} AS effective_mb,
       start_time AS raw_start_time,
       row_number() OVER () - 1 AS pos
FROM link_events
"""

_REST_ORDER = ("end_ts ASC NULLS FIRST, date ASC NULLS FIRST, duration_s ASC NULLS FIRST, "
               "data_amount_mb ASC NULLS FIRST, bandwidth_req_mbps ASC NULLS FIRST, "
               "throughput_mbps ASC NULLS FIRST, jitter_ms ASC NULLS FIRST, "
               "packet_loss_percent ASC NULLS FIRST, tx_Wh ASC NULLS FIRST, rx_Wh ASC NULLS FIRST, "
               "energy_Wh ASC NULLS FIRST, effective_mb ASC NULLS FIRST")

_CLEAN_COLUMNS = ("exec_unit_id, src_node, dst_node, start_ts, end_ts, date, duration_s, "
                  "data_amount_mb, bandwidth_req_mbps, throughput_mbps, jitter_ms, "
                  "packet_loss_percent, tx_Wh, rx_Wh, energy_Wh, effective_mb")

# Winners per execution id among complete rows, ranked as the cleaning rules say.
RANKED_LINK_EVENTS_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY exec_unit_id
    ORDER BY start_ts, src_node, dst_node, {_REST_ORDER}, pos) AS rank_in_id
FROM ({TYPED_LINK_EVENTS_SQL}) t
WHERE src_node IS NOT NULL AND dst_node IS NOT NULL AND start_ts IS NOT NULL
"""

CLEAN_LINK_EVENTS_SQL = f"""
SELECT {_CLEAN_COLUMNS}
FROM ({RANKED_LINK_EVENTS_SQL}) r
WHERE rank_in_id = 1 AND src_node <> dst_node AND duration_s > 0
"""

DEDUP_EVENTS_PER_LINK_SQL = f"""
SELECT {_CLEAN_COLUMNS}
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY exec_unit_id, src_node, dst_node
      ORDER BY start_ts, {_REST_ORDER}, pos) AS rank_in_key
  FROM ({TYPED_LINK_EVENTS_SQL}) t
  WHERE src_node IS NOT NULL AND dst_node IS NOT NULL AND start_ts IS NOT NULL
) r
WHERE rank_in_key = 1 AND src_node <> dst_node AND duration_s > 0
"""

REJECTED_LINK_EVENTS_SQL = f"""
SELECT t.pos, t.exec_unit_id, t.src_node, t.dst_node, t.raw_start_time AS start_time,
       CASE WHEN t.src_node IS NULL OR t.dst_node IS NULL OR t.start_ts IS NULL THEN 'missing_key'
            WHEN r.rank_in_id > 1 THEN 'duplicate_id'
            WHEN t.src_node = t.dst_node THEN 'self_link'
            WHEN t.duration_s IS NULL OR t.duration_s <= 0 THEN 'bad_duration' END AS reason
FROM ({TYPED_LINK_EVENTS_SQL}) t
LEFT JOIN ({RANKED_LINK_EVENTS_SQL}) r ON t.pos = r.pos
WHERE t.src_node IS NULL OR t.dst_node IS NULL OR t.start_ts IS NULL OR r.rank_in_id > 1
   OR t.src_node = t.dst_node OR t.duration_s IS NULL OR t.duration_s <= 0
"""


def gold_windows_sql(width_minutes: int) -> str:
    """Gold windows of ``width_minutes`` without the run-time stamp."""
    return f"""
SELECT src_node, dst_node, date,
       time_bucket(INTERVAL '{width_minutes} minutes', start_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start_ts,
       time_bucket(INTERVAL '{width_minutes} minutes', start_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         + INTERVAL '{width_minutes} minutes' AS window_end_ts,
       count(*) AS n_events,
       sum(data_amount_mb) AS sum_data_amount_mb, sum(effective_mb) AS sum_effective_mb,
       sum(duration_s) AS sum_duration_s, sum(energy_Wh) AS sum_energy_Wh,
       sum(tx_Wh) AS sum_tx_Wh, sum(rx_Wh) AS sum_rx_Wh,
       avg(bandwidth_req_mbps) AS avg_bandwidth_req_mbps, avg(throughput_mbps) AS avg_throughput_mbps,
       avg(jitter_ms) AS avg_jitter_ms, avg(packet_loss_percent) AS avg_packet_loss_percent,
       quantile_disc(throughput_mbps, 0.5) AS p50_throughput_mbps,
       quantile_disc(packet_loss_percent, 0.95) AS p95_packet_loss_percent,
       CASE WHEN sum(effective_mb) > 0 THEN sum(energy_Wh) / sum(effective_mb) END AS energy_Wh_per_effective_mb,
       CASE WHEN sum(duration_s) > 0 THEN sum(energy_Wh) / sum(duration_s) END AS energy_Wh_per_s,
       CASE WHEN avg(bandwidth_req_mbps) > 0 THEN avg(throughput_mbps) / avg(bandwidth_req_mbps) END
         AS throughput_efficiency_ratio
FROM ({CLEAN_LINK_EVENTS_SQL}) c
GROUP BY ALL
"""


GOLD_LINK_WINDOWS_SQL = gold_windows_sql(5)
GOLD_HOURLY_WINDOWS_SQL = gold_windows_sql(60)

LINK_WINDOW_PERCENTILES_SQL = f"""
SELECT src_node, dst_node, date,
       time_bucket(INTERVAL '60 minutes', start_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start_ts,
       count(*) AS n_events, count(throughput_mbps) AS n_throughput, count(packet_loss_percent) AS n_loss,
       quantile_disc(throughput_mbps, 0.5) AS p50_throughput_mbps,
       quantile_disc(packet_loss_percent, 0.95) AS p95_packet_loss_percent
FROM ({CLEAN_LINK_EVENTS_SQL}) c
GROUP BY ALL
"""

LINK_ENERGY_PER_MB_DAILY_SQL = f"""
SELECT src_node, dst_node, date, count(*) AS n_events,
       sum(energy_Wh) AS sum_energy_Wh, sum(effective_mb) AS sum_effective_mb,
       CASE WHEN sum(effective_mb) > 0 THEN sum(energy_Wh) / sum(effective_mb) END AS energy_Wh_per_effective_mb
FROM ({CLEAN_LINK_EVENTS_SQL}) c
GROUP BY ALL
"""
