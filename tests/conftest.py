"""Shared fixtures: one local Spark session and DuckDB over the landed tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest

from shoplake.session import local_session
from shoplake.sources.schemas import LANDED

# Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="shoplake-tests")
    yield session


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = pd.Timestamp(value).tz_convert("UTC").tz_localize(None).to_pydatetime()
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def _missing(v) -> bool:
    if v is pd.NaT:
        return True
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return False
    return bool(pd.isna(v))


def rows_of_frame(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(None if _missing(v) else _norm(v) for v in rec)
           for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of_frame(df.toPandas())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of_frame(con.execute(sql).df())


def assert_same_rows(got: list[tuple], want: list[tuple]):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
