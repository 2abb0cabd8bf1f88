import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "patient_list",
    "practice_catchment",
    "area_population",
    "area_deprivation",
    "area_crosswalk",
    "practice_geography",
    "practice_payments",
    "care_locations",
    "care_providers",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("listpanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="listpanel-test-ckpt-"))
    yield session


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    """Order-insensitive comparison of row tuples; doubles to 1e-9."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for r1, r2 in zip(g, w):
        assert all(_same(x, y) for x, y in zip(r1, r2)), f"{r1} != {r2}"
