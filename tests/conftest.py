"""Shared fixtures: a local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from wattline.session import build_session

TABLES = ("link_events", "metric_readings", "nodes", "link_profiles", "site_kpis", "csv_lines",
          "bridge_messages", "device_changes", "prediction_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale of the raw tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="wattline-test-ckpt-")
    session = build_session("wattline-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": ckpt,
                                  "spark.ui.showConsoleProgress": "false",
                                  "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else os.path.join(
        os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every raw table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    try:
        return bool(pd.isna(v)) if not hasattr(v, "__len__") or isinstance(v, str) else False
    except (TypeError, ValueError):
        return False


def _same(a, b, tol: float) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "__len__") and not isinstance(a, str):
        a_list = a.tolist() if hasattr(a, "tolist") else list(a)
        b_list = b.tolist() if hasattr(b, "tolist") else list(b)
        return len(a_list) == len(b_list) and all(_same(x, y, tol) for x, y in zip(a_list, b_list))
    try:
        import datetime as _dt
        if isinstance(a, (pd.Timestamp, _dt.datetime)) or isinstance(b, (pd.Timestamp, _dt.datetime)):
            return pd.Timestamp(a) == pd.Timestamp(b)
        if isinstance(a, _dt.date) or isinstance(b, _dt.date):
            return pd.Timestamp(a) == pd.Timestamp(b)
    except Exception:
        pass
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                     tol: float = 1e-9, columns: list[str] | None = None) -> None:
    """Rows match by key, every listed column equal (floats within ``tol``)."""
    cols = columns or list(expected.columns)
    a = _normalise(actual[cols]).sort_values(keys, na_position="first").reset_index(drop=True)
    e = _normalise(expected[cols]).sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = []
    for i in range(len(a)):
        for c in cols:
            if not _same(a.at[i, c], e.at[i, c], tol):
                bad.append((i, c, a.at[i, c], e.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, actual, expected): {bad}"
