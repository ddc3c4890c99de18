import os

import duckdb
import pytest

from feedmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("feedmart-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck(tables_dir, names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def normalize(rows):
    """Rows as comparable tuples: floats rounded, NaN as a marker, sorted."""
    out = []
    for r in rows:
        t = []
        for v in tuple(r):
            if isinstance(v, float):
                v = "NaN" if v != v else round(v, 6)
            elif isinstance(v, dict):
                v = tuple(sorted(v.items()))
            t.append(v)
        out.append(tuple(t))
    return sorted(out, key=repr)
