"""Reference SQL (DuckDB dialect) for the device-reading and energy jobs."""

from wattline.plans.links_sql import CLEAN_LINK_EVENTS_SQL, iso_utc_sql, nan_null_sql


def reading_time_sql(col: str) -> str:
    """DuckDB expression: ISO date-time, bare date or epoch milliseconds to an instant."""
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{1,15}}') "
            f"THEN timezone('UTC', epoch_ms(CAST({col} AS BIGINT))) "
            f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_cast({col} || 'T00:00:00+00:00' AS TIMESTAMPTZ) "
            f"ELSE {iso_utc_sql(col)} END")


def slug_sql(col: str) -> str:
    """DuckDB expression: lower-case slug with runs outside a-z0-9 as hyphens."""
    return (f"regexp_replace(regexp_replace(lower({col}), '[^a-z0-9]+', '-', 'g'), "
            f"'^-+|-+$', '', 'g')")


READINGS_SQL = f"""
SELECT *, row_number() OVER () - 1 AS pos, {reading_time_sql('ts')} AS ts_utc,
       {nan_null_sql('value')} AS clean_value
FROM metric_readings
"""

NORMALIZED_READING_TIMES_SQL = f"""
SELECT pos, ts, ts_utc, strftime(timezone('UTC', ts_utc), '%Y-%m-%dT%H:%M:%SZ') AS ts_iso
FROM ({READINGS_SQL}) r
"""

ENRICHED_METRIC_READINGS_SQL = f"""
SELECT r.pos, r.node_id, r.subsystem, r.metric, r.ts_utc AS ts, r.clean_value AS value, r.unit,
       coalesce(n.SourceType, 'IoT') AS source_type,
       coalesce(n.Region, 'unknown') AS region, coalesce(n.Country, 'unknown') AS country,
       {slug_sql("coalesce(n.Region, 'unknown')")} AS site_slug,
       coalesce(n.energyContext.gridAPI, '') AS grid_api,
       coalesce(n.energyContext.renewableShare, 0.0) AS renewable_share
FROM ({READINGS_SQL}) r
LEFT JOIN nodes n ON n.node_id = r.node_id
"""

CLASSIFIED_READINGS_SQL = f"""
SELECT *, CASE WHEN pre IS NOT NULL THEN pre
               WHEN row_number() OVER (PARTITION BY node_id, metric, ts_utc, pre IS NULL ORDER BY pos) > 1
               THEN 'duplicate' END AS reason
FROM (
  SELECT e.*, r.ts AS raw_ts, r.interval_ms,
         CASE WHEN e.ts IS NULL THEN 'bad_time'
              WHEN r.node_id NOT IN (SELECT node_id FROM nodes) THEN 'unknown_node'
              WHEN e.value IS NULL THEN 'no_value' END AS pre,
         e.ts AS ts_utc
  FROM ({ENRICHED_METRIC_READINGS_SQL}) e
  JOIN ({READINGS_SQL}) r ON r.pos = e.pos
) c
"""

REJECTED_METRIC_READINGS_SQL = f"""
SELECT pos, node_id, metric, raw_ts AS ts, reason FROM ({CLASSIFIED_READINGS_SQL}) c WHERE reason IS NOT NULL
"""

LATEST_READING_PER_SERIES_SQL = f"""
SELECT node_id, metric, n_readings, ts_utc AS ts, clean_value AS value, unit
FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id, metric ORDER BY ts_utc DESC, pos DESC) AS k,
         count(*) OVER (PARTITION BY node_id, metric) AS n_readings
  FROM ({READINGS_SQL}) r
  WHERE ts_utc IS NOT NULL
) x
WHERE k = 1
"""

CPU_POWER_ESTIMATE_SQL = f"""
SELECT pos, node_id, ts_utc AS ts, value AS utilisation,
       0.021::DOUBLE * least(greatest(value, 0.0::DOUBLE), 100.0::DOUBLE) + 0.45::DOUBLE AS watts
FROM ({CLASSIFIED_READINGS_SQL}) c
WHERE reason IS NULL AND metric = 'utilisation'
"""

_JOULES = "2.2e-7::DOUBLE * 0.95::DOUBLE * {v} * 1e6::DOUBLE / 8.0::DOUBLE * ({i} / 1000.0::DOUBLE)"

NETWORK_ENERGY_ESTIMATE_SQL = f"""
SELECT node_id, ts, capacity, link_load, observed_mbps, capacity * link_load AS predicted_mbps,
       {_JOULES.format(v='observed_mbps', i='interval_ms')} AS joules
FROM (
  SELECT node_id, ts_utc AS ts,
         max(value) FILTER (WHERE metric = 'channel_capacity') AS capacity,
         max(value) FILTER (WHERE metric = 'link_load') AS link_load,
         max(value) FILTER (WHERE metric = 'throughput_observed') AS observed_mbps,
         max(interval_ms) FILTER (WHERE metric = 'throughput_observed') AS interval_ms
  FROM ({CLASSIFIED_READINGS_SQL}) c
  WHERE reason IS NULL AND metric IN ('channel_capacity', 'link_load', 'throughput_observed')
  GROUP BY node_id, ts_utc
) w
"""

REGIONAL_NETWORK_ENERGY_SQL = f"""
SELECT country, region, CAST(timezone('UTC', ts_utc) AS DATE) AS date, count(*) AS n_readings,
       sum(2.2e-7::DOUBLE * 0.95::DOUBLE * value * 1e6::DOUBLE / 8.0::DOUBLE * interval_ms / 1000.0::DOUBLE)
         AS joules
FROM ({CLASSIFIED_READINGS_SQL}) c
WHERE reason IS NULL AND metric = 'throughput_observed'
GROUP BY ALL
"""

REGIONAL_RENEWABLE_ENERGY_SQL = f"""
WITH clean AS MATERIALIZED (
  SELECT node_id, metric, ts_utc, value, interval_ms, country, region, renewable_share
  FROM ({CLASSIFIED_READINGS_SQL}) c
  WHERE reason IS NULL AND metric IN ('power', 'throughput_observed', 'renewable_share')
), used AS (
  SELECT c.*, greatest(0.0, least(1.0, coalesce(
           (SELECT arg_max(s.value, s.ts_utc) FROM clean s
            WHERE s.metric = 'renewable_share' AND s.node_id = c.node_id AND s.ts_utc <= c.ts_utc),
           c.renewable_share))) AS share,
         CASE WHEN metric = 'power' THEN value * interval_ms / 3600000.0::DOUBLE END AS cpu,
         CASE WHEN metric <> 'power' THEN 2.2e-7::DOUBLE * 0.95::DOUBLE * value * 1e6::DOUBLE / 8.0::DOUBLE
                * interval_ms / 1000.0::DOUBLE / 3600.0::DOUBLE END AS network
  FROM clean c WHERE metric <> 'renewable_share'
), days AS (
  SELECT country, region, CAST(timezone('UTC', ts_utc) AS DATE) AS date, count(*) AS n_readings,
         coalesce(sum(cpu), 0) AS "cpu_Wh", coalesce(sum(network), 0) AS "network_Wh",
         coalesce(sum(coalesce(cpu, network) * share), 0) AS "renewable_Wh"
  FROM used GROUP BY ALL
)
SELECT *, CASE WHEN "cpu_Wh" + "network_Wh" > 0 THEN "renewable_Wh" / ("cpu_Wh" + "network_Wh") END AS renewable_share
FROM days
"""

DEVICE_AVAILABILITY_DAILY_SQL = f"""
WITH seen AS (
  SELECT node_id, ts_utc, CAST(timezone('UTC', ts_utc) AS DATE) AS date,
         CAST(floor((epoch_ms(ts_utc) % 86400000 + 86400000) % 86400000 / 180000) AS INT) AS slot
  FROM ({READINGS_SQL}) r WHERE ts_utc IS NOT NULL AND node_id IN (SELECT node_id FROM nodes)
), days AS (
  SELECT n.node_id, d.date FROM (SELECT DISTINCT node_id FROM nodes) n, (SELECT DISTINCT date FROM seen) d
), slots AS (
  SELECT DISTINCT node_id, date, slot FROM seen
  UNION ALL SELECT node_id, date, -1 FROM days UNION ALL SELECT node_id, date, 480 FROM days
), gaps AS (
  SELECT node_id, date, slot, slot - lag(slot) OVER (PARTITION BY node_id, date ORDER BY slot) - 1 AS gap FROM slots
)
SELECT g.node_id, g.date, CAST(count(*) - 2 AS INT) AS slots_seen, (count(*) - 2) / 480 AS availability,
       CAST(3 * max(gap) AS INT) AS longest_silence_min, any_value(l.last) AS last_seen_ts
FROM gaps g
LEFT JOIN (SELECT node_id, date, max(ts_utc) AS last FROM seen GROUP BY ALL) l ON l.node_id = g.node_id AND l.date = g.date
GROUP BY g.node_id, g.date
"""

TICK_GROUPS_SQL = """
SELECT ts, count(*) AS n_records,
       list({'node_id': node_id, 'metric': metric, 'value': value}
            ORDER BY node_id NULLS FIRST, metric NULLS FIRST, value NULLS FIRST) AS records
FROM metric_readings
WHERE source_type = 'IoT' AND ts IS NOT NULL
GROUP BY ts
"""

DEVICE_REGISTRY_LATEST_SQL = """
SELECT device_id, changed_at, change_offset, attributes, n_changes
FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC, change_offset DESC) AS k,
         count(*) OVER (PARTITION BY device_id) AS n_changes
  FROM device_changes
) c
WHERE k = 1 AND attributes IS NOT NULL
"""

NODE_IDENTITY_SQL = f"""
SELECT node_id, coalesce({slug_sql('Region')}, '') AS site_slug, cc AS country_code, rc AS region_code,
       CASE WHEN cc IS NOT NULL THEN cc || '-' || rc END AS site_code,
       CASE WHEN cc IS NOT NULL THEN cc || '-' || rc || '-' ||
         CASE SourceType WHEN 'IoT' THEN 'EDGE' WHEN 'Network' THEN 'NET' WHEN 'Cloud' THEN 'CLD'
                         WHEN 'Grid' THEN 'GRID' ELSE 'EDGE' END || CASE WHEN nn < 10 THEN '0' ELSE '' END || CAST(nn AS VARCHAR)
       END AS new_node_id
FROM (
  SELECT *,
    CASE Country WHEN 'Netherlands' THEN 'NL' WHEN 'Italy' THEN 'IT' WHEN 'Hungary' THEN 'HU'
                 WHEN 'Spain' THEN 'ES' WHEN 'France' THEN 'FR' WHEN 'Germany' THEN 'DE'
                 ELSE upper(substring(Country, 1, 2)) END AS cc,
    coalesce(nullif(substring(regexp_replace(upper(Region), '[^A-Z0-9]', '', 'g'), 1, 4), ''), 'REGN') AS rc,
    row_number() OVER (PARTITION BY SourceType ORDER BY registered_at NULLS LAST, node_id) AS nn
  FROM nodes
) n
"""

_CLEAN_WITH_BIAS = f"""
SELECT c.*, coalesce(p.tx_bias, 1.0) AS txb, coalesce(p.rx_bias, 1.0) AS rxb,
       least(greatest(0.15 + 0.85 * (sin((hour(timezone('UTC', c.start_ts)) - 15) / 24.0 * 2 * pi()) + 1) / 2,
                      0.0), 1.0) AS c
FROM ({CLEAN_LINK_EVENTS_SQL}) c
LEFT JOIN link_profiles p ON p.src_node = c.src_node AND p.dst_node = c.dst_node
"""

# least/greatest skip NULLs in DuckDB too, so NULL inputs are passed through explicitly.
_WH = ("{w} * duration_s / 3600.0 * (1 + 0.003 * packet_loss_percent "
       "+ 0.0015 * CASE WHEN jitter_ms IS NOT NULL THEN least(jitter_ms, 100.0) END)")

LINK_ENERGY_ESTIMATE_SQL = f"""
SELECT exec_unit_id, src_node, dst_node, c,
       8.0 * data_amount_mb / CASE WHEN throughput_mbps IS NOT NULL THEN greatest(throughput_mbps, 0.08) END
         AS transfer_s,
       CASE WHEN data_amount_mb * (1 - packet_loss_percent / 100.0) IS NOT NULL
            THEN least(greatest(data_amount_mb * (1 - packet_loss_percent / 100.0), 0.0), data_amount_mb)
       END AS effective_mb_est,
       {_WH.format(w='(0.70 + 0.10 * throughput_mbps) * txb * (1 + 0.10 * c)')} AS tx_Wh_est,
       {_WH.format(w='(0.12 + 0.05 * throughput_mbps) * rxb * (1 + 0.08 * c)')} AS rx_Wh_est,
       {_WH.format(w='(0.70 + 0.10 * throughput_mbps) * txb * (1 + 0.10 * c)')}
         + {_WH.format(w='(0.12 + 0.05 * throughput_mbps) * rxb * (1 + 0.08 * c)')} AS energy_Wh_est,
       date, energy_Wh
FROM ({_CLEAN_WITH_BIAS}) e
"""

LINK_ENERGY_ESTIMATE_GAP_SQL = f"""
SELECT src_node, dst_node, date, count(*) AS n_events, sum(energy_Wh) AS reported_Wh,
       sum(energy_Wh_est) AS estimated_Wh,
       CASE WHEN sum(energy_Wh_est) > 0 THEN sum(energy_Wh) / sum(energy_Wh_est) END AS ratio
FROM ({LINK_ENERGY_ESTIMATE_SQL}) e
GROUP BY ALL
"""

LINK_ENERGY_ESTIMATE_COLUMNS_SQL = f"""
SELECT exec_unit_id, src_node, dst_node, c, transfer_s, effective_mb_est, tx_Wh_est, rx_Wh_est, energy_Wh_est
FROM ({LINK_ENERGY_ESTIMATE_SQL}) e
"""

NODE_DAILY_POWER_SQL = f"""
SELECT node_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS n_readings,
       avg(watts) AS avg_watts, max(watts) AS max_watts
FROM ({CPU_POWER_ESTIMATE_SQL}) w
GROUP BY ALL
"""
