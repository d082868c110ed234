"""Readers and writers: JSON round trips, blank and malformed lines, positions, sinks."""

import json

import pandas as pd
import pytest

from tests.conftest import assert_same_rows
from wattline.operators.clean import clean_events
from wattline.operators.joins import bounded_broadcast, stored_bytes
from wattline.sources import sinks, tables
from wattline.sources.tables import read_csv_lines


def test_link_events_json_round_trip(spark, small, tmp_path):
    parquet = tables.load_link_events(spark, small)
    out = str(tmp_path / "events_json")
    sinks.write_json(parquet, out)
    back = tables.read_link_events(spark, out)
    assert back.schema == parquet.schema
    assert_same_rows(clean_events(back).toPandas(), clean_events(parquet).toPandas(), ["exec_unit_id"])


def test_metric_records_skip_blank_lines_and_fail_on_bad_ones(spark, tmp_path):
    # Made-up NDJSON records with a blank line between them.
    good = tmp_path / "good.ndjson"
    good.write_text('{"node_id": "n1", "metric": "power", "value": 1.5, "labels": {"a": "b"}}\n\n'
                    '{"node_id": "n2", "metric": "power", "value": null}\n')
    rows = tables.read_metric_records(spark, str(good)).collect()
    assert [(r.node_id, r.value, r.labels) for r in rows] == [("n1", 1.5, {"a": "b"}), ("n2", None, None)]
    bad = tmp_path / "bad.ndjson"
    bad.write_text('{"node_id": "n1"}\n{not json\n')
    with pytest.raises(Exception):
        tables.read_metric_records(spark, str(bad)).collect()


def test_nodes_from_an_indented_json_array(spark, small, tmp_path):
    nodes = pd.read_parquet(f"{small}/nodes.parquet").head(5)
    records = json.loads(nodes.to_json(orient="records", date_format="iso"))
    path = tmp_path / "nodes.json"
    path.write_text(json.dumps(records, indent=2))
    back = tables.read_nodes(spark, str(path))
    assert back.count() == 5 and set(back.columns) >= {"node_id", "SourceType", "energyContext"}


def test_positions_follow_files_in_path_order(spark, tmp_path):
    df = spark.range(10).withColumnRenamed("id", "v")
    folder = str(tmp_path / "t")
    df.filter("v < 4").coalesce(1).write.parquet(f"{folder}/a")
    df.filter("v >= 4").coalesce(1).write.parquet(f"{folder}/b")
    got = tables.with_position(spark.read.parquet(f"{folder}/a", f"{folder}/b"), "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(10)) and [r.v for r in got] == list(range(10))


def test_partitioned_overwrite_only_touched(spark, tmp_path):
    path = str(tmp_path / "p")
    first = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2)], "date string, v int")
    sinks.write_partitioned(first, path)
    second = spark.createDataFrame([("2026-01-02", 20)], "date string, v int")
    sinks.write_partitioned(second, path, mode="overwrite", only_touched=True)
    rows = sorted((r.date, r.v) for r in spark.read.parquet(path).collect())
    assert [(str(d), v) for d, v in rows] == [("2026-01-01", 1), ("2026-01-02", 20)]
    sinks.write_partitioned(second, path, mode="overwrite")
    assert spark.read.parquet(path).count() == 1


def test_writers_refuse_an_existing_path_by_default(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("2026-01-01", 1)], "date string, v int")
    sinks.write_partitioned(df, path)
    with pytest.raises(Exception):
        sinks.write_partitioned(df, path)
    assert spark.read.parquet(path).count() == 1


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, tmp_path):
    files = {"long": [f"row {i}," + "x" * (i % 37) if i % 11 else "" for i in range(3000)], "short": ["a", "", "b"], "one": [""]}
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes("".join(f"{line}{chr(13) * (i % 2)}\n" for i, line in enumerate(lines)).encode())
    (tmp_path / "open end.csv").write_bytes(b"a\nb")
    (tmp_path / "empty.csv").write_bytes(b"")
    old = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in old:
        spark.conf.set(key, "5000")
    try:
        found = read_csv_lines(spark, str(tmp_path))
        rows = found.orderBy("source_file", "line_no").collect()
        assert len(spark.read.option("lineSep", "\n").text(str(tmp_path / "long.csv")).select("_metadata.file_block_start").distinct().collect()) > 5
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    got = {}
    for r in rows:
        got.setdefault(r.source_file.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    want = {f"{name}.csv": list(enumerate(lines, 1)) for name, lines in files.items()}
    assert got == want | {"open%20end.csv": [(1, "a"), (2, "b")]}


def test_broadcasts_are_bounded_in_bytes(spark):
    few_but_large = spark.createDataFrame([(i, "x" * 5000) for i in range(20)], "k long, text string")
    fact = spark.range(10).withColumnRenamed("id", "k")
    hinted = lambda limit: "strategy=broadcast" in fact.join(
        bounded_broadcast(few_but_large, limit), "k")._jdf.queryExecution().logical().toString()
    assert stored_bytes(few_but_large) >= 100_000 and stored_bytes(few_but_large.limit(0)) == 0
    assert hinted(200_000) and not hinted(50_000)
