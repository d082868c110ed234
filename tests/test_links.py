"""Link-event cleaning and gold windows against reference SQL over the same tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from wattline.functions.times import parse_iso_utc
from wattline.operators.clean import dedup_events
from wattline.operators.gold import build_gold, link_windows
from wattline.plans import links
from wattline.plans import links_sql
from wattline.schemas import GOLD_COLUMNS

CLEAN_KEYS = ["exec_unit_id"]
GOLD_KEYS = ["src_node", "dst_node", "date", "window_start_ts"]


def test_clean_link_events_match_sql(spark, sf001):
    got = links.clean_link_events(spark, sf001).toPandas()
    want = duck(sf001).sql(links_sql.CLEAN_LINK_EVENTS_SQL).df()
    assert_same_rows(got, want, CLEAN_KEYS)


def test_dedup_per_link_match_sql(spark, sf001):
    got = links.dedup_events_per_link(spark, sf001).toPandas()
    want = duck(sf001).sql(links_sql.DEDUP_EVENTS_PER_LINK_SQL).df()
    assert_same_rows(got, want, ["exec_unit_id", "src_node", "dst_node"])


def test_rejected_plus_clean_cover_input(spark, sf001):
    rejected = links.rejected_link_events(spark, sf001).toPandas()
    want = duck(sf001).sql(links_sql.REJECTED_LINK_EVENTS_SQL).df()
    assert_same_rows(rejected, want, ["pos"])
    total = spark.read.parquet(f"{sf001}/link_events.parquet").count()
    assert len(rejected) + links.clean_link_events(spark, sf001).count() == total


def test_gold_windows_match_sql(spark, sf001):
    got = links.gold_link_windows(spark, sf001)
    assert got.columns == GOLD_COLUMNS
    want = duck(sf001).sql(links_sql.GOLD_LINK_WINDOWS_SQL).df()
    assert_same_rows(got.toPandas(), want, GOLD_KEYS, columns=GOLD_COLUMNS[:-1])


def test_hourly_gold_and_percentiles_match_sql(spark, sf001):
    got = links.gold_hourly_windows(spark, sf001).toPandas()
    want = duck(sf001).sql(links_sql.GOLD_HOURLY_WINDOWS_SQL).df()
    assert_same_rows(got, want, GOLD_KEYS, columns=GOLD_COLUMNS[:-1])
    pct = links.link_window_percentiles(spark, sf001).toPandas()
    want = duck(sf001).sql(links_sql.LINK_WINDOW_PERCENTILES_SQL).df()
    assert_same_rows(pct, want, GOLD_KEYS)


def test_daily_energy_per_mb_match_sql(spark, sf001):
    got = links.link_energy_per_mb_daily(spark, sf001).toPandas()
    want = duck(sf001).sql(links_sql.LINK_ENERGY_PER_MB_DAILY_SQL).df()
    assert_same_rows(got, want, ["src_node", "dst_node", "date"])


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    inc = links.gold_incremental_refresh(spark, sf001).drop("ingested_at_ts").toPandas()
    full = links.gold_link_windows(spark, sf001).drop("ingested_at_ts").toPandas()
    assert_same_rows(inc, full, GOLD_KEYS)


def _event(exec_id, src, start, energy=1.0):
    """A made-up transfer from ``src`` to n2."""
    return (exec_id, src, "n2", start, None, 10.0, 50.0, 5.0, 1.0, 3.0, 0.0, (0.5, 0.25, energy, 40.0))


def _event_table(spark, folder, rows):
    from wattline.schemas import LINK_EVENT
    spark.createDataFrame(rows, LINK_EVENT).coalesce(1).write.parquet(f"{folder}/link_events.parquet")
    return str(folder)


def test_incremental_refresh_drops_emptied_dates_and_leaves_others(spark, tmp_path):
    # Made-up events: x moves from 5 to 4 February; rows without an id stay in batch 1's favour.
    base = _event_table(spark, tmp_path, [
        _event("x", "n1", "2026-02-05T10:00:00Z"), _event(None, "n1", "2026-02-01T10:00:00Z"),
        _event("y", "n1", "2026-02-02T10:00:00Z"),
        _event("x", "n1", "2026-02-04T10:00:00Z"), _event(None, "n1", "2026-02-03T10:00:00Z"),
        _event("z", "n1", "2026-02-03T11:00:00Z")])
    inc = links.gold_incremental_refresh(spark, base).toPandas()
    assert_same_rows(inc, links.gold_link_windows(spark, base).toPandas(), GOLD_KEYS, columns=GOLD_COLUMNS[:-1])
    stamps = inc.groupby(inc["date"].astype(str))["ingested_at_ts"].max()
    assert list(stamps.index) == ["2026-02-01", "2026-02-02", "2026-02-03", "2026-02-04"]
    assert stamps.iloc[:2].max() < stamps.iloc[2:].min()


def test_gold_job_replaces_appends_and_keeps_node_names(spark, tmp_path):
    # Made-up events with node names that folder names do not keep: empty text, leading zeros.
    rows = [_event(str(i), src, "2026-02-05T10:00:00Z") for i, src in enumerate(["", "007", " A", "a"])]
    source = _event_table(spark, tmp_path, rows)
    spark.read.parquet(f"{source}/link_events.parquet").write.json(f"{source}/in/part1")
    out = str(tmp_path / "gold")
    how = {"window": "1 hour", "partition_cols": ["src_node"]}
    for mode, times in (("overwrite", 1), ("append", 2), ("overwrite", 1)):
        got = links.gold_job(spark, f"{source}/in/part*/*.json", out, mode=mode, **how)
        assert sorted(r.src_node for r in got.collect()) == sorted(["", "007", " A", "a"] * times)
    assert {r.src_node for r in links.link_series_export(spark, source).collect()} == {"", "007", " A", "a"}
    with pytest.raises(RuntimeError, match="Delta"):
        links.gold_job(spark, f"{source}/in/part*/*.json", str(tmp_path / "delta"), fmt="delta")
    appended = links.gold_job_append(spark, source)
    assert appended.columns == GOLD_COLUMNS and appended.count() == 4


def test_gap_alerts_keep_links_past_the_factor(spark, small):
    from wattline.plans import energy
    got = energy.link_gap_alerts(spark, small).toPandas()
    assert len(got) and ((got.ratio > 1.25) == (got.direction == "above")).all()
    assert ((got.ratio > 1.25) | (got.ratio < 0.8)).all()
    assert energy.link_gap_alerts(spark, small, factor=2.0).count() <= len(got)


def test_series_export_numbers_each_link(spark, small):
    out = links.link_series_export(spark, small)
    per_link = out.groupBy("src_node", "dst_node").agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.countDistinct("seq").alias("d"))
    assert per_link.filter("lo != 1 OR hi != n OR d != n").count() == 0


def test_time_parsing_edge_cases(spark):
    # Made-up time texts covering each accepted and rejected shape.
    rows = [("2026-02-02T10:00:00Z", dt.datetime(2026, 2, 2, 10)),
            ("2026-02-02T10:00:00.5+02:00", dt.datetime(2026, 2, 2, 8, 0, 0, 500000)),
            ("2026-02-02 10:00:00", dt.datetime(2026, 2, 2, 10)),
            ("1770026400000", None), ("not-a-time", None), ("", None), (None, None),
            (" 2026-02-02T10:00:00Z", None), ("2026-02-30T10:00:00Z", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r.t for r in df.select(parse_iso_utc("s").alias("t")).collect()]
    assert got == [r[1] for r in rows]


def test_dedup_keeps_earliest_and_null_ids_group(spark):
    # Made-up events: two share an id, two have no id.
    df = spark.createDataFrame([
        ("a", "n1", "n2", dt.datetime(2026, 1, 1, 0, 5), 1.0),
        ("a", "n0", "n2", dt.datetime(2026, 1, 1, 0, 5), 2.0),
        ("a", "n1", "n2", dt.datetime(2026, 1, 1, 0, 1), None),
        (None, "n1", "n2", dt.datetime(2026, 1, 1, 0, 3), 4.0),
        (None, "n1", "n3", dt.datetime(2026, 1, 1, 0, 2), 5.0),
    ], "exec_unit_id string, src_node string, dst_node string, start_ts timestamp, duration_s double")
    got = {(r.exec_unit_id, r.duration_s) for r in dedup_events(df).collect()}
    assert got == {("a", None), (None, 5.0)}


def test_window_edges_and_percentiles(spark):
    # Made-up clean events: window edges and a four-value percentile group.
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(minutes=4, seconds=59, microseconds=999999), 1.0, 1.0),
            (base + dt.timedelta(minutes=5), 2.0, 2.0),
            (base + dt.timedelta(minutes=6), 3.0, 3.0),
            (base + dt.timedelta(minutes=7), 4.0, 4.0),
            (base + dt.timedelta(minutes=8), None, None)]
    df = spark.createDataFrame(
        [("a", "b", ts, ts.date(), t, l, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0) for ts, t, l in rows],
        "src_node string, dst_node string, start_ts timestamp, date date, throughput_mbps double, "
        "packet_loss_percent double, duration_s double, data_amount_mb double, bandwidth_req_mbps double, "
        "jitter_ms double, effective_mb double, energy_Wh double, tx_Wh double, rx_Wh double")
    gold = build_gold(df, now=dt.datetime(2024, 2, 1)).orderBy("window_start_ts").collect()
    assert [g.n_events for g in gold] == [1, 4]
    assert gold[1].p50_throughput_mbps == 3.0 and gold[1].p95_packet_loss_percent == 4.0
    assert gold[1].energy_Wh_per_effective_mb is None
    assert gold[1].throughput_efficiency_ratio == 3.0
