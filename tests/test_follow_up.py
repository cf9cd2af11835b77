"""Progress between audits, raises that close pay gaps, and groups that leave, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import mean, variance

import numpy as np
import pytest
from equitylens.operators import raises as rs
from equitylens.sources.tables import  STAFF_ROSTER_SCHEMA

PAY = "employee_id string, org_id long, department string, level double, gender string, salary double"


def test_p_values_at_published_critical_values():
    df, t = np.array([1, 2, 5, 10, 30, 100, 1e6]), np.array([12.7062, 4.30265, 2.57058, 2.22814, 2.04227, 1.98397, 1.95997])
    assert np.allclose(rs.two_sided_p(t, df), 0.05, atol=2e-6)
    assert np.allclose(rs.two_sided_p(-t, df), rs.two_sided_p(t, df))
    assert (rs.two_sided_p(np.full(3, 1e9), np.array([1.0, 3.0, 500.0])) < 0.05).all()


def peers():
    draw = random.Random(11)
    rows = []
    for org in range(1, 9):
        for dept in "AB":
            for gender, lead in (("Female", 0), ("Male", draw.choice([0, 300, 2500, -2500]))):
                for _ in range(draw.choice([1, 2, 9, 40])):
                    rows.append((f"e{len(rows)}", org, dept, 2.0, gender, float(draw.randrange(100, 140) * 100 + lead)))
    fixed = [(20, "Female", 50.0), (20, "Female", 50.0), (20, "Male", 60.0), (20, "Male", 60.0), (21, "Female", 70.0), (21, "Female", 70.0), (21, "Male", 70.0), (21, "Male", 70.0)]
    return rows + [(f"f{i}", org, "A", 1.0, g, s) for i, (org, g, s) in enumerate(fixed)]


def plain_raises(rows):
    """Raises group by group, the floor found by halving an interval."""
    groups, out = defaultdict(lambda: {"Female": [], "Male": []}), {}
    for e, org, dept, level, gender, salary in rows:
        groups[org, dept, level][gender].append((salary, e))
    for g in groups.values():
        w, m = ([s for s, _ in g[k]] for k in ("Female", "Male"))
        if min(len(w), len(m)) < 2:
            continue
        a, b = variance(w) / len(w), variance(m) / len(m)
        if a + b:
            t, df = (mean(m) - mean(w)) / (a + b) ** 0.5, (a + b) ** 2 / (a * a / (len(w) - 1) + b * b / (len(m) - 1))
            apart = rs.two_sided_p(np.array([t]), np.array([df]))[0] < 0.05
        else:
            apart = mean(m) != mean(w)
        if apart:
            low = g["Female" if mean(w) < mean(m) else "Male"]
            lacks, lo, hi = abs(mean(m) - mean(w)) * len(low), 0.0, 1e6
            for _ in range(100):
                mid = (lo + hi) / 2
                lo, hi = (mid, hi) if sum(max(mid - s, 0) for s, _ in low) < lacks else (lo, mid)
            out |= {e: hi - s for s, e in low if hi - s >= 0.01}
    return out


def raises(spark, rows):
    return {r.employee_id: r["raise"] for r in rs.pay_raises(spark.createDataFrame(rows, PAY)).collect()}


def test_raises_against_a_plain_version_and_their_laws(spark):
    rows = peers()
    got = raises(spark, rows)
    assert got and got == pytest.approx(plain_raises(rows), abs=1e-6)
    assert got["f0"] == got["f1"] == pytest.approx(10.0) and "f4" not in got
    assert raises(spark, [(*r[:5], 2 * r[5]) for r in rows]) == pytest.approx({e: 2 * v for e, v in got.items()}, abs=1e-6)
    other = {"Female": "Male", "Male": "Female"}
    assert raises(spark, [(*r[:4], other[r[4]], r[5]) for r in rows]) == pytest.approx(got, abs=1e-6)
    assert raises(spark, []) == {}


def roster(spark, women, men):
    """One department's staff, all at the Manager level."""
    people = [("Female", y) for y in women] + [("Male", y) for y in men]
    return spark.createDataFrame([(f"e{i}", 1, "x", g, "Sales", "Manager", y) for i, (g, y) in enumerate(people)], STAFF_ROSTER_SCHEMA)
