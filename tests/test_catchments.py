"""Jobs on home areas, on hand-worked rows and against a general solver."""

import datetime as dt

import numpy as np
import pytest

from listpanel.plans import catchments as C
from tests.conftest import assert_same_rows, tables_dir

D = dt.date
CATCHMENT = "GP_Practice_Code string, LSOA_Code string, Sex string, Effective_Snapshot_Date date, Size long"


def test_patients_of_a_closed_practice_go_where_lists_grow(spark):
    a, b, c = D(2025, 1, 1), D(2025, 3, 1), D(2025, 4, 1)
    rows = [("X", "E1", a, 60), ("X", "E2", a, 40), ("Y", "E1", a, 10), ("Y", "E1", b, 40), ("Z", "E1", a, 5), ("Z", "E1", b, 15), ("Z", "E2", b, 100), ("Y", "E1", c, 40), ("Z", "E1", c, 1)]
    df = spark.createDataFrame([(p, e, "Male", d, n) for p, e, d, n in rows + rows[3:4]], CATCHMENT)
    # In E1 lists grew by 40 and 60 patients became free; in E2 a list grew by more than the 40 that did.
    want = [("X", "Y", a, 100, 30.0), ("X", "Z", a, 100, 50.0), ("X", "none", a, 100, 20.0)]
    assert_same_rows(C.successors_of_closed(df).collect(), want)
    assert C.successors_of_closed(df.where("GP_Practice_Code != 'X'")).collect() == []


def test_overlap_is_the_sum_of_smaller_shares(spark):
    o = D(2025, 10, 1)
    rows = [("A", "E1", o, 70), ("A", "E2", o, 30), ("B", "E1", o, 2), ("B", "E2", o, 8), ("C", "E3", o, 5), ("C", "E1", D(2024, 10, 1), 5), ("C", "E1", o, 0)]
    got = C.overlapping_catchments(spark.createDataFrame([(p, e, "Male", d, n) for p, e, d, n in rows], CATCHMENT))
    assert_same_rows(got.collect(), [("A", "B", 2, 0.5)])


def test_estimates_meet_all_totals(spark):
    folder = tables_dir("sf0.001")
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
    got = C.area_age_registrations(spark, folder).toPandas()
    assert (got.groupby("LSOA_CODE").size() == 7).all()
    catchment = read("practice_catchment").where("Effective_Snapshot_Date = '2026-06-01'")
    listed = read("patient_list").where("Effective_Snapshot_Date = '2026-06-01' and Age is not null and Size > 0").select("GP_Practice_Code").distinct()
    areas = catchment.join(listed, "GP_Practice_Code", "left_semi").groupBy("LSOA_Code").sum("Size").toPandas().set_index("LSOA_Code")["sum(Size)"]
    sums = got.groupby("LSOA_CODE")["patients"].sum()
    assert set(sums.index) == set(areas.index)
    assert np.allclose(sums, areas[sums.index])
    assert got["residents"].isna().eq(got["ratio"].isna() & got["residents"].ne(0)).all()


@pytest.mark.parametrize("seed", range(4))
def test_fitted_matrix_keeps_its_cross_ratios(seed):
    rng = np.random.default_rng(seed)
    start, rows, columns = rng.integers(1, 900, (50, 7)).astype(float), rng.integers(0, 300, 50).astype(float), rng.integers(0, 80, 7).astype(float)
    columns[0] = 5
    found = C.fitted(start, rows, columns)
    assert np.allclose(found.sum(1), rows, rtol=1e-11) and np.allclose(found.sum(0), columns * rows.sum() / columns.sum(), rtol=1e-9)
    used = np.ix_(rows > 0, columns > 0)
    logs = np.log(found[used] / start[used])
    assert np.allclose(logs - logs[:1] - logs[:, :1] + logs[0, 0], 0, atol=1e-9)
