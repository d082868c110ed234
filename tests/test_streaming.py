"""Streams equal their batch jobs and survive a stop and restart from the checkpoint."""

import datetime as dt
import shutil

from pyspark.sql import functions as F
from wattline.operators.clean import prepare_events
from wattline.sources.tables import with_position
from wattline.streaming.keyed_log import KeyedLog

GOLD_KEYS = ["src_node", "dst_node", "date", "window_start_ts"]


def _split_table(spark, src, dest_dir, name, first_fraction=0.5):
    """Land the first part of a table in a folder; returns the rest and the folder."""
    df = with_position(spark.read.parquet(src), "_pos")
    n = df.count()
    cut = int(n * first_fraction)
    table = f"{dest_dir}/{name}.parquet"
    df.filter(F.col("_pos") < cut).drop("_pos").coalesce(1).write.mode("append").parquet(table)
    return df.filter(F.col("_pos") >= cut).drop("_pos").coalesce(1), table


def _windows_with_late_rows(spark, path):
    """Keys of five-minute windows that received a row more than 10 minutes behind the
    latest start time seen before it in arrival order."""
    from pyspark.sql import Window
    typed = prepare_events(with_position(spark.read.parquet(path), "pos")).filter(F.col("start_ts").isNotNull())
    before = F.max("start_ts").over(Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1))
    late = typed.withColumn("late", F.col("start_ts") < before - F.expr("INTERVAL 10 MINUTES")).filter("late")
    keys = late.select("src_node", "dst_node", "date", F.window("start_ts", "5 minutes").start.alias("w")).toPandas()
    return set(map(tuple, keys.astype(str).values))


def test_log_of_changes_holds_the_newest_rows_after_merges_and_replays(spark, tmp_path):
    schema = "device_id string, changed_at long, attributes string"
    new_log = lambda: KeyedLog(spark, str(tmp_path / "log"), ["device_id"], schema, "attributes IS NULL", merge_every=2)
    log, want = new_log(), {}
    assert log.read().count() == 0
    batches = [[("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")], [("a", 2, None)], [], [("c", 3, "z"), (None, 3, "y")],
               [("a", 4, "back")], [("b", 5, None)], [("d", 6, "w")]]
    for number, rows in enumerate(batches):
        want = {k: v for k, v in (want | {r[0]: r for r in rows}).items() if v[2] is not None}
        log.append(spark.createDataFrame(rows, schema), number)
        assert {r.device_id: tuple(r) for r in log.read().collect()} == want
        if number in (3, 5):  # a restart that runs the last batch again
            log = new_log()
            log.append(spark.createDataFrame(rows, schema), number)
            assert {r.device_id: tuple(r) for r in log.read().collect()} == want


def test_log_of_changes_writes_only_changes_and_drops_merged_ones(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), ["k"], "k long, v long", merge_every=3)
    log.append(spark.range(1000).selectExpr("id AS k", "id AS v"), 0)
    for number in range(1, 9):
        log.append(spark.createDataFrame([(number, -1)], "k long, v long"), number)
    assert spark.read.parquet(str(tmp_path / "changes" / f"{7:020d}")).count() == 1
    assert sorted(int(p.name) for p in (tmp_path / "changes").iterdir()) == [6, 7, 8]
    assert sorted(int(p.name) for p in (tmp_path / "merged").iterdir()) == [5, 8]
    got = {r.k: r.v for r in log.read().collect()}
    assert len(got) == 1000 and sum(v == -1 for v in got.values()) == 8
