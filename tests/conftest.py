"""Shared fixtures: one local session, the test-data folders and a result comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from ratingflow.session import build_session

TABLE_NAMES = ("ratings", "requests", "reviews", "users", "businesses", "tips", "rating_changes")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratingflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_query(data_dir: str, sql: str):
    """Run reference SQL in DuckDB with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, np.ndarray):
        return tuple(_norm(v, digits) for v in value.tolist())
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime.combine(value, datetime.time())
    return value


def rows_of(pdf, columns, digits: int):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if _is_na(v) else v, digits) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _is_na(v):
    if v is None:
        return True
    if isinstance(v, (np.ndarray, list, tuple, str)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same_rows(spark_df, expected_pdf, digits: int = 9):
    """Compare a Spark result with a pandas frame as multisets of rounded rows."""
    columns = list(spark_df.columns)
    assert list(expected_pdf.columns) == columns, (list(expected_pdf.columns), columns)
    got = rows_of(spark_df.toPandas(), columns, digits)
    want = rows_of(expected_pdf, columns, digits)
    assert len(got) == len(want), (len(got), len(want))
    got_sorted, want_sorted = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    mismatches = [(g, w) for g, w in zip(got_sorted, want_sorted) if g != w]
    assert not mismatches, mismatches[:5]
