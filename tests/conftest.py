"""Shared test fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from reelrank import config

TABLE_NAMES = ["movie_ratings", "movie_catalog", "movie_links", "movie_tags",
               "slate_requests", "slate_offers", "rating_answers"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelrank-test-")
    session = config.local_session(
        cores=8, shuffle_partitions=8, app_name="reelrank-tests",
        extra={"spark.checkpoint.dir": scratch + "/checkpoints",
               "spark.sql.warehouse.dir": scratch + "/warehouse",
               "spark.local.dir": scratch + "/local"})
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")


def duck_run(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[col] = series.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(series):
            out[col] = series.astype("datetime64[us]")
        elif series.dtype == object:
            out[col] = series.map(_plain)
    return out


def _plain(v):
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes, dict)):
        return tuple(_plain(x) for x in v)
    return v


def to_pandas(df) -> pd.DataFrame:
    return _normalise(df.toPandas())


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                        sort_by: list[str] | None = None) -> None:
    """Order-insensitive comparison with a relative tolerance on floats."""
    actual = _normalise(actual)
    expected = _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    keys = sort_by or list(actual.columns)
    a = actual.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    e = expected.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            if _is_missing(x) and _is_missing(y):
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert not _is_missing(x) and not _is_missing(y), (col, i, x, y)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (col, i, x, y)
            else:
                assert x == y, (col, i, x, y)


def _is_missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def check_against_sql(spark_df, data_dir: str, sql: str, sort_by: list[str] | None = None,
                      rel: float = 1e-9) -> pd.DataFrame:
    actual = to_pandas(spark_df)
    expected = duck_run(data_dir, sql)
    assert len(expected) > 0, "the DuckDB statement returned no rows"
    assert_frames_match(actual, expected, rel=rel, sort_by=sort_by)
    return actual
