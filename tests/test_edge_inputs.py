"""Inputs at the edges: unknown CSV columns, short paths, blank lines and dead letters.

All lines and messages are made up for the tests.
"""

from pyspark.sql import functions as F

from wattline.operators import csv_series


def test_unlisted_columns_and_short_paths_become_records(spark):
    kept = spark.createDataFrame([("a.csv", 2, {"voltage_v": "230.5", "power_w": "7", "tag": "x"})],
                                 "source_file string, line_no long, fields map<string,string>")
    got = csv_series.to_metric_records(kept.withColumn("ts", F.lit("2026-02-02").cast("timestamp"))).collect()
    assert {(r.site, r.node_id, r.subsystem, r.metric, r.value) for r in got} == {
        (None, None, "other", "voltage_v", 230.5), (None, None, "cpu", "power", 7.0)}


def test_a_line_of_tabs_is_blank(spark):
    lines = spark.createDataFrame([("f", 1, "ts,power_w"), ("f", 2, "\t"), ("f", 3, "2026-02-02T00:00:00Z,1")],
                                  "source_file string, line_no long, line string")
    got = {r.line_no: r.blank for r in csv_series.parse_lines(lines).collect()}
    assert got == {2: True, 3: False}
