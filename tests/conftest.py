"""Shared fixtures: one local Spark session, the sample data folders, and a
DuckDB connection with the stored tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from fulgur.session import build_session

TABLES = ["strikes", "strike_scores", "strike_uploads", "sites", "variable_dictionary"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fulgur-test-ckpt-")
    s = build_session("local[4]", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    import pandas as pd
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(pdf, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(got_pdf, want_pdf, cols, key, rel=1e-9, abs_tol=1e-9):
    """Compare two pandas frames as sets keyed by ``key``, floats with a tolerance."""
    assert len(got_pdf) == len(want_pdf), (len(got_pdf), len(want_pdf))
    got = sorted(rows_of(got_pdf, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    want = sorted(rows_of(want_pdf, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            else:
                assert a == b, (c, g, w)
