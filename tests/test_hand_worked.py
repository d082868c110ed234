"""Hand-worked cases for ratios, payload decoding, envelopes and message keys."""

import datetime as dt
import json

from wattline.operators.csv_series import csv_messages
from wattline.operators.gold import ratio


def test_ratio_needs_a_positive_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, -2.0), (1.0, None), (3.0, 2.0)], "n double, d double")
    assert [r.x for r in df.select(ratio("n", "d").alias("x")).collect()] == [None, None, None, 1.5]


def _messages(spark, payloads):
    rows = [(i, dt.datetime(2026, 1, 1), "ecc/metrics/a", bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, topic string, payload binary")


def test_file_message_key_defaults_metric(spark):
    # Made-up tidy CSV row with a device column.
    kept = spark.createDataFrame(
        [("f.csv", 2, dt.datetime(2026, 1, 1), {"device_id": "", "NodeID": "n1", "power": "3"}, "ts")],
        "source_file string, line_no long, ts timestamp, fields map<string,string>, time_name string")
    row = csv_messages(kept).first()
    assert row.key == "n1:power_w"
    assert json.loads(row.value) == {"ts": "2026-01-01T00:00:00Z", "device_id": "", "NodeID": "n1", "power": "3"}
