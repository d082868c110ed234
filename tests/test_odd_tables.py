"""Jobs with reference SQL agree with it on the small tables full of NULLs and repeats."""

import pytest

from tests.conftest import assert_same_rows, duck
from wattline.plans import (devices, devices_sql, energy, forecasting, forecasting_sql, links,
                            links_sql)

CASES = [
    (links.clean_link_events, links_sql.CLEAN_LINK_EVENTS_SQL, ["exec_unit_id"]),
    (links.rejected_link_events, links_sql.REJECTED_LINK_EVENTS_SQL, ["pos"]),
    (links.dedup_events_per_link, links_sql.DEDUP_EVENTS_PER_LINK_SQL, ["exec_unit_id", "src_node", "dst_node"]),
    (links.link_window_percentiles, links_sql.LINK_WINDOW_PERCENTILES_SQL,
     ["src_node", "dst_node", "date", "window_start_ts"]),
    (forecasting.eligible_series, forecasting_sql.ELIGIBLE_SERIES_SQL, ["src_node", "dst_node"]),
    (forecasting.baseline_error_summary, forecasting_sql.BASELINE_ERROR_SUMMARY_SQL,
     ["family", "target", "src_node", "dst_node"]),
    (devices.rejected_metric_readings, devices_sql.REJECTED_METRIC_READINGS_SQL, ["pos"]),
    (devices.latest_reading_per_series, devices_sql.LATEST_READING_PER_SERIES_SQL, ["node_id", "metric"]),
    (devices.regional_network_energy, devices_sql.REGIONAL_NETWORK_ENERGY_SQL, ["country", "region", "date"]),
    (devices.node_identity, devices_sql.NODE_IDENTITY_SQL, ["node_id"]),
    (devices.device_registry_latest, devices_sql.DEVICE_REGISTRY_LATEST_SQL, ["device_id"]),
    (energy.link_energy_estimate_gap, devices_sql.LINK_ENERGY_ESTIMATE_GAP_SQL, ["src_node", "dst_node", "date"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql, keys):
    assert_same_rows(job(spark, odd).toPandas(), duck(odd).sql(sql).df(), keys)
