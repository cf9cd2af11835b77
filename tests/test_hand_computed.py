"""Scores, pay gaps, box statistics and region profiles against values worked out by hand."""

from __future__ import annotations

import pytest

from equitylens.operators import profiling as pf
from equitylens.operators import scores as sc

# Eight employees made up for the test.
STAFF = [
    ("E1", 1, "Male", "Quebec", "Tax", 100.0, 2.0, 30.0, "L3"),
    ("E2", 1, "Male", "Quebec", "Tax", 200.0, 4.0, 40.0, "L5"),
    ("E3", 1, "Female", "Quebec", "Tax", 100.0, 6.0, 50.0, "L2"),
    ("E4", 1, "Female", "Ontario", "Audit", 50.0, 8.0, 20.0, "L4"),
    ("E5", 2, "Male", "Ontario", "Audit", 10.0, 5.0, 30.0, None),
    ("E6", 2, "Male", "Ontario", "Audit", 20.0, 5.0, 30.0, "L2"),
    ("E7", 2, "Male", "Ontario", None, 30.0, 5.0, 30.0, "L2"),
    ("E8", 2, "Female", "Ontario", "Audit", 1000.0, 5.0, 30.0, "L2"),
]


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame(STAFF, "employee_id string, org_id long, gender string, state_of_origin string, department string, salary double, tenure_years double, age double, job_level string")


def by_key(df, key: str, *cols: str) -> dict:
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_scores(staff):
    assert by_key(sc.gender_balance(staff), "org_id", "male_share", "female_share", "balance") == {1: (0.5, 0.5, 100.0), 2: (0.75, 0.25, 50.0)}
    assert by_key(sc.origin_evenness(staff), "org_id", "states", "evenness") == {1: (2, 50.0), 2: (1, 100.0)}
    # Means of 150 and 75 around 112.5; in the other employer the gap exceeds the mean.
    assert by_key(sc.equity_score(staff), "org_id", "equity") == {1: (33.33,), 2: (0.0,)}
    # Tenures of 2, 4, 6 and 8: the square root of 20/3 over 5.
    assert by_key(sc.inclusion_score(staff), "org_id", "inclusion") == {1: (48.36,), 2: (100.0,)}


def test_pay_gap(staff):
    assert by_key(sc.pay_gap_overall(staff), "org_id", "groups", "gap", "two_lowest_gap", "advise_audit") == {1: (2, 75.0, 75.0, False), 2: (2, 980.0, 980.0, False)}


def test_box_statistics(staff):
    cols = ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
    out = by_key(pf.box_stats(staff.where("department IS NOT NULL"), "department", "salary"), "key_value", *cols)
    assert out == {"Tax": (3, 100.0, 100.0, 150.0, 100.0, 200.0, 0), "Audit": (4, 17.5, 35.0, 287.5, 10.0, 50.0, 1)}


def test_region_profile(staff):
    out = by_key(pf.region_profile(staff), "state_of_origin", "n", "female_ratio", "avg_level", "avg_salary", "avg_age")
    assert out["Ontario"] == (4, 0.5, 2.5, 275.0, 27.5)
    assert out["Quebec"] == pytest.approx((3, 1 / 3, 10 / 3, 400 / 3, 40.0))
