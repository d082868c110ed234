"""Device readings, node identity, registry and energy estimates against reference SQL."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from wattline.functions.energy import cpu_power_watts
from wattline.functions.naming import country_code, region_code, slug
from wattline.plans import devices, devices_sql, energy


def test_reading_times_and_enrichment_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(devices.normalized_reading_times(spark, sf001).toPandas(),
                     con.sql(devices_sql.NORMALIZED_READING_TIMES_SQL).df(), ["pos"])
    assert_same_rows(devices.enriched_metric_readings(spark, sf001).toPandas(),
                     con.sql(devices_sql.ENRICHED_METRIC_READINGS_SQL).df(), ["pos"])


def test_quarantine_and_latest_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(devices.rejected_metric_readings(spark, sf001).toPandas(),
                     con.sql(devices_sql.REJECTED_METRIC_READINGS_SQL).df(), ["pos"])
    assert_same_rows(devices.latest_reading_per_series(spark, sf001).toPandas(),
                     con.sql(devices_sql.LATEST_READING_PER_SERIES_SQL).df(), ["node_id", "metric"])


def test_energy_estimates_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(devices.cpu_power_estimate(spark, sf001).toPandas(),
                     con.sql(devices_sql.CPU_POWER_ESTIMATE_SQL).df(), ["pos"])
    assert_same_rows(devices.network_energy_estimate(spark, sf001).toPandas(),
                     con.sql(devices_sql.NETWORK_ENERGY_ESTIMATE_SQL).df(), ["node_id", "ts"])
    assert_same_rows(devices.regional_network_energy(spark, sf001).toPandas(),
                     con.sql(devices_sql.REGIONAL_NETWORK_ENERGY_SQL).df(), ["country", "region", "date"])
    cols = ["exec_unit_id", "src_node", "dst_node", "c", "transfer_s", "effective_mb_est",
            "tx_Wh_est", "rx_Wh_est", "energy_Wh_est"]
    assert_same_rows(energy.link_energy_estimate(spark, sf001).toPandas(),
                     con.sql(devices_sql.LINK_ENERGY_ESTIMATE_SQL).df(), ["exec_unit_id"], columns=cols)
    assert_same_rows(energy.link_energy_estimate_gap(spark, sf001).toPandas(),
                     con.sql(devices_sql.LINK_ENERGY_ESTIMATE_GAP_SQL).df(), ["src_node", "dst_node", "date"])


def test_registry_nodes_and_ticks_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(devices.device_registry_latest(spark, sf001).toPandas(),
                     con.sql(devices_sql.DEVICE_REGISTRY_LATEST_SQL).df(), ["device_id"])
    assert_same_rows(devices.node_identity(spark, sf001).toPandas(),
                     con.sql(devices_sql.NODE_IDENTITY_SQL).df(), ["node_id"])
    got = devices.tick_groups(spark, sf001).toPandas()
    want = con.sql(devices_sql.TICK_GROUPS_SQL).df()
    got["records"] = got["records"].map(
        lambda rs: [tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in rs])
    want["records"] = want["records"].map(lambda rs: [tuple(r.values()) for r in rs])
    assert_same_rows(got, want, ["ts"])


def test_payloads_and_messages(spark, sf001):
    payloads = devices.reading_topics_payloads(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/metric_readings.parquet")
    assert len(payloads) == raw.filter(F.col("source_type") == "IoT").count()
    for p in payloads["payload"].head(200):
        body = json.loads(p)
        assert set(body) == {"ts", "value", "unit", "labels", "interval_ms", "quality"}
        assert body["quality"] is not None and body["unit"] is not None
    msgs = devices.publish_metric_records(spark, sf001).toPandas()
    assert len(msgs) == raw.count() and msgs["pos"].is_unique
    assert all(k.endswith(":power_w") for k in msgs["key"])
    assert all(len(json.loads(v)) == 11 for v in msgs["value"].head(200))


def test_naming_hand_worked(spark):
    row = spark.createDataFrame([("Île-de-France", "France")], "r string, c string").select(
        slug("r").alias("s"), region_code("r").alias("rc"), country_code("c").alias("cc")).first()
    assert (row.s, row.rc, row.cc) == ("le-de-france", "LEDE", "FR")


def test_cpu_power_clamp(spark):
    df = spark.createDataFrame([(50.0,), (130.0,), (-5.0,), (None,)], "u double")
    got = [r.w for r in df.select(cpu_power_watts("u").alias("w")).collect()]
    assert abs(got[0] - 1.5) < 1e-12 and abs(got[1] - 2.55) < 1e-12 and abs(got[2] - 0.45) < 1e-12
    assert got[3] is None


def test_node_daily_power_matches_sql(spark, sf001):
    assert_same_rows(devices.node_daily_power(spark, sf001).toPandas(),
                     duck(sf001).sql(devices_sql.NODE_DAILY_POWER_SQL).df(), ["node_id", "date"])
