"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import math
import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

DATA_DIR = os.environ["TEST_DATA_DIR"]
PROJECT_TABLES = ["tx_records", "holder_changes", "cardholders", "holder_edits", "queue_messages"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from cardwatch.session import monitor_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = monitor_session(
        app_name="cardwatch-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": str(ckpt), "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


def duck_for(source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES + ["events", "customer"]:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


import pandas as _pd

_NA, _NAT = _pd.NA, _pd.NaT


def canon(x):
    """A comparable form of one cell: floats stay floats (integral ones become ints), the rest text."""
    if x is None or x is _NA or x is _NAT:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        if x.is_integer() and abs(x) < 1e15:
            return str(int(x))
        return x
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        return canon(x.item())
    if isinstance(x, (bytes, bytearray)):
        return x.hex()
    return str(x)


def _sort_key(row):
    return tuple(("" if v is None else ("%.3f" % v if isinstance(v, float) else v)) for v in row)


def normalise(pdf):
    """Canonical, sorted rows of a result frame and its sorted column names."""
    import pandas as pd

    df = pdf.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str).replace("NaT", None)
    cols = sorted(df.columns)
    rows = [tuple(canon(v) for v in r) for r in df[cols].astype(object).values.tolist()]
    return sorted(rows, key=_sort_key), cols


def same_rows(a, b) -> bool:
    """Row lists equal, floats within 1e-9 relative (1e-6 absolute)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                try:
                    if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6):
                        return False
                except (TypeError, ValueError):
                    return False
            elif x != y:
                return False
    return True
