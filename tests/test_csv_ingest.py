"""CSV ingestion checked against a brute-force per-file implementation in plain Python."""

import csv
import datetime as dt
import json
import re

import pandas as pd
import pytest

from tests.conftest import data_dir
from wattline.plans import csv_ingest

TIME_NAMES = ["timestamp", "time", "datetime", "date", "ts", "Timestamp", "Date", "TIMESTAMP"]
ALIASES = ["rapl_power_total_watts", "target", "power", "power_w", "pwr"]
ISO = re.compile(r"^(\d{4})([-/])(\d{2})\2(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def parse_time(text):
    m = ISO.match(text or "")
    if not m:
        return None
    y, _, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micro = int((frac or ".0")[1:7].ljust(6, "0"))
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def fields_of(line):
    row = next(csv.reader([line], skipinitialspace=True)) if line.strip() else []
    return [f.strip() for f in row]


def brute_force(lines: pd.DataFrame):
    kept, dropped, reports = [], [], {}
    for name, grp in lines.groupby("source_file"):
        grp = grp.sort_values("line_no")
        header = fields_of(grp.iloc[0]["line"])
        present = [c for c in TIME_NAMES if c in header]
        tpos = header.index(present[0]) if present else 0
        alias = next((c for c in ALIASES if c in header), None)
        seen = set()
        bad_type = negative = False
        for _, r in grp.iloc[1:].iterrows():
            if r["line"].strip() == "":
                dropped.append((name, r["line_no"], "blank"))
                continue
            vals = fields_of(r["line"])
            if alias is not None:
                idx = header.index(alias)
                t = vals[idx] if idx < len(vals) else ""
                if t != "":
                    if re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", t):
                        negative |= float(t) < 0
                    else:
                        bad_type = True
            ts = parse_time(vals[tpos] if tpos < len(vals) else None)
            if ts is None:
                dropped.append((name, r["line_no"], "bad_time"))
            elif ts in seen:
                dropped.append((name, r["line_no"], "duplicate_time"))
            else:
                seen.add(ts)
                fields = {}
                for i, h in enumerate(header):
                    if i == tpos or h == "" or h in fields:
                        continue
                    v = vals[i] if i < len(vals) else ""
                    fields[h] = v if v != "" else None
                kept.append((name, r["line_no"], ts, fields))
        missing = ([] if present else ["time"]) + ([] if alias else ["target"])
        reports[name] = (missing, ["target"] if bad_type else [], ["target"] if negative else [],
                         {alias: "target"} if alias and alias != "target" else {})
    return kept, dropped, reports


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def expected(sf01):
    return brute_force(pd.read_parquet(f"{sf01}/csv_lines.parquet"))


def test_tidy_series_match_brute_force(spark, sf01, expected):
    got = csv_ingest.tidy_csv_series(spark, sf01).toPandas()
    kept = expected[0]
    assert len(got) == len(kept)
    want = {(f, int(n)): (ts, fields) for f, n, ts, fields in kept}
    for r in got.itertuples():
        ts, fields = want[(r.source_file, int(r.line_no))]
        assert pd.Timestamp(r.ts).to_pydatetime().replace(tzinfo=None) == ts
        assert dict(r.fields) == fields


def test_drops_and_counts_cover_every_line(spark, sf01, expected):
    dropped = csv_ingest.csv_dropped_rows(spark, sf01).toPandas()
    got = {(r.source_file, int(r.line_no), r.reason) for r in dropped.itertuples()}
    assert got == {(f, int(n), why) for f, n, why in expected[1]}
    counts = csv_ingest.csv_ingest_counts(spark, sf01).toPandas()
    per_file = pd.Series([k[0] for k in expected[0]]).value_counts().to_dict()
    total = counts[counts.source_file.isna()].n_rows.iloc[0]
    assert total == len(expected[0])
    for r in counts.dropna(subset=["source_file"]).itertuples():
        assert r.n_rows == per_file.get(r.source_file, 0)


def test_schema_report_match_brute_force(spark, sf01, expected):
    rep = csv_ingest.schema_validation_report(spark, sf01).toPandas()
    assert len(rep) == len(expected[2])
    for r in rep.itertuples():
        missing, dtype, rng, aliases = expected[2][r.source_file]
        assert list(r.missing) == missing and list(r.dtype_issues) == dtype
        assert list(r.range_issues) == rng and dict(r.applied_aliases) == aliases
        assert r.ok == (not missing and not dtype and not rng) and r.schema_version == "unknown"


def test_aliases_and_messages(spark, sf01):
    aliased = csv_ingest.aliased_csv_series(spark, sf01).toPandas()
    for r in aliased.itertuples():
        if r.alias_from is not None:
            assert "target" in dict(r.fields) and r.alias_from not in dict(r.fields)
    msgs = csv_ingest.publish_csv_records(spark, sf01).toPandas()
    assert len(msgs) == len(aliased)
    for r in msgs.head(500).itertuples():
        body = json.loads(r.value)
        assert any(isinstance(v, str) and v.endswith("Z") for v in body.values())
        assert r.key.count(":") >= 1


def test_quoted_commas_and_mixed_headers(spark, tmp_path):
    # Made-up CSV lines: quoted commas, reordered headers, a blank line and a repeated time.
    rows = [("a.csv", 1, "ts,v"), ("a.csv", 2, "2026-01-01T00:00:00Z,1"),
            ("a.csv", 3, "   "), ("a.csv", 4, "2026-01-01 00:00:00,2"),
            ("b.csv", 1, "v,ts,note"), ("b.csv", 2, '5,2026/01/02 03:04:05+01:00,"x, y"'),
            ("b.csv", 3, "6,bad-time,z")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    path = tmp_path / "csv_lines.parquet"
    df.write.parquet(str(path))
    got = csv_ingest.tidy_csv_series(spark, str(tmp_path)).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no) for r in got] == [("a.csv", 2), ("b.csv", 2)]
    assert dict(got[0].fields) == {"v": "1"}
    assert dict(got[1].fields) == {"v": "5", "note": "x, y"}
    assert got[1].ts == dt.datetime(2026, 1, 2, 2, 4, 5)


def test_tidy_csv_from_a_folder_of_files(spark, tmp_path):
    # Made-up device CSV files: one with a repeated time and a trailing newline.
    raw = tmp_path / "raw" / "site-a" / "nd-1"
    raw.mkdir(parents=True)
    (raw / "s1.csv").write_text("ts,power\n2026-01-01T00:00:00Z,1.5\n2026-01-01T00:00:00Z,2\n"
                                "2026-01-01T00:05:00Z,3\n")
    (raw / "s2.csv").write_text("power,Date\n4,2026/01/01 01:00:00")
    counts = csv_ingest.tidy_csv(spark, str(tmp_path / "raw"), str(tmp_path / "clean")).toPandas()
    per_file = {r.source_file.rsplit("/", 1)[-1] if r.source_file else None: r.n_rows for r in counts.itertuples()}
    assert per_file == {"s1.csv": 2, "s2.csv": 1, None: 3}


def test_apply_aliases_first_present_wins(spark):
    from wattline.operators.csv_series import TARGET_ALIASES, apply_aliases
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "pwr double, power double, ts double")
    out = apply_aliases(df, {"target": TARGET_ALIASES})
    assert out.columns == ["pwr", "target", "ts"]


def test_wide_lines_blank_names_quoted_spaces_and_tabs(spark, tmp_path):
    # Made-up CSV lines: a nameless time column, a very wide line, quoted spaces, a lone tab.
    rows = [("a.csv", 1, ',v,,"say ""x"""'), ("a.csv", 2, '2026-01-01T00:00:00Z," 1 ",7,"a ""b"", c"'),
            ("a.csv", 3, "\t"), ("a.csv", 4, "x" + "," * 5000), ("a.csv", 5, "2026-01-02T00:00:00Z")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    df.write.parquet(str(tmp_path / "csv_lines.parquet"))
    tidy = {r.line_no: r.fields for r in csv_ingest.tidy_csv_series(spark, str(tmp_path)).collect()}
    assert tidy == {2: {"v": "1", 'say "x"': 'a "b", c'}, 5: {"v": None, 'say "x"': None}}
    dropped = {(r.line_no, r.reason) for r in csv_ingest.csv_dropped_rows(spark, str(tmp_path)).collect()}
    assert dropped == {(3, "blank"), (4, "bad_time")}
    sent = {r.line_no: json.loads(r.value) for r in csv_ingest.publish_csv_records(spark, str(tmp_path)).collect()}
    assert sent[2] == {"": "2026-01-01T00:00:00Z", "v": "1", 'say "x"': 'a "b", c'}


def test_alias_keeps_an_existing_target_column(spark, tmp_path):
    # Made-up file with two power columns.
    rows = [("a.csv", 1, "ts,target,rapl_power_total_watts"), ("a.csv", 2, "2026-01-01T00:00:00Z,5,7")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    df.write.parquet(str(tmp_path / "csv_lines.parquet"))
    row = csv_ingest.aliased_csv_series(spark, str(tmp_path)).first()
    assert row.fields == {"target": "7", "target_original": "5"} and row.alias_from == "rapl_power_total_watts"
