"""As-of joins, slot maps and the device reports built on them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from wattline.functions.times import normalize_timestamp
from wattline.operators import availability
from wattline.operators.joins import asof_join
from wattline.plans import devices, devices_sql


def at(minutes):
    return dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("slice_minutes", [7, 60, 100_000])
def test_asof_join_equals_brute_force(spark, slice_minutes):
    rng = random.Random(slice_minutes)
    keys = ["a", "b", None]
    states = [(rng.choice(keys), at(rng.randrange(300)), rng.choice([None, 1.0, 2.0])) for _ in range(60)]
    rows = [(i, rng.choice(keys + ["c"]), rng.choice([None, at(rng.randrange(-20, 300))])) for i in range(150)]
    left = spark.createDataFrame(rows, "id long, node string, ts timestamp")
    right = spark.createDataFrame(states, "node string, ts timestamp, share double")
    got = {r.id: tuple(r.state) if r.state else None for r in asof_join(left, right, ["node"], "ts", "state", slice_minutes * 60_000_000).collect()}
    order = lambda s: (s[1], s[2] is not None, s[2] or 0)
    for i, node, ts in rows:
        fits = [s for s in states if s[0] == node and ts and s[1] <= ts]
        want = max(fits, key=order) if fits else None
        assert (got[i] and (got[i][0].astimezone(dt.timezone.utc), got[i][1])) == (want and want[1:])
    assert len(got) == len(rows)


def test_reports_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        con = duck(base)
        assert_same_rows(devices.regional_renewable_energy(spark, base).toPandas(),
                         con.sql(devices_sql.REGIONAL_RENEWABLE_ENERGY_SQL).df(), ["country", "region", "date"])
        assert_same_rows(devices.device_availability_daily(spark, base).toPandas(),
                         con.sql(devices_sql.DEVICE_AVAILABILITY_DAILY_SQL).df(), ["node_id", "date"])


def test_slot_maps_merge_and_ignore_repeats(spark):
    rng = random.Random(2)
    rows = [("n1", at(rng.randrange(1440))) for _ in range(200)] + [("n2", at(0)), ("n2", at(1439.9)), ("n3", at(1440))]
    frame = spark.createDataFrame(rows, "node_id string, ts timestamp")
    nodes = spark.createDataFrame([("n1",), ("n2",), ("n3",), ("n4",)], "node_id string")
    whole = availability.slot_maps(frame.union(frame), ["node_id"], "ts")
    halves = [availability.slot_maps(frame.filter(F.minute("ts") % 2 == i), ["node_id"], "ts") for i in (0, 1)]
    merged = availability.merged_maps(halves[0].union(halves[1]), ["node_id"])
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in whole.collect()}
    got = {(r.node_id, r.date.day): (r.slots_seen, r.longest_silence_min) for r in availability.daily_availability(merged, nodes).collect()}
    seen = {int((ts - at(0)).total_seconds() // 180) for n, ts in rows if n == "n1"}
    gap = max(len(run) for run in "".join("1" if i in seen else "0" for i in range(480)).split("1"))
    assert got[("n1", 2)] == (len(seen), 3 * gap)
    assert (got[("n2", 2)], got[("n3", 2)], got[("n3", 3)], got[("n4", 3)]) == ((2, 1434), (0, 1440), (1, 1437), (0, 1440))


def test_a_final_line_feed_makes_a_time_unreadable(spark):
    texts = ["1700000000000\n", "2026-02-02\n", "2026-02-02T00:00:00Z\n", "1700000000000"]
    frame = spark.createDataFrame([(t,) for t in texts], "ts string")
    assert [r[0] is None for r in frame.select(normalize_timestamp("ts")).collect()] == [True, True, True, False]
