"""The adjusted pay gap against a plain least-squares fit on employees, and its stated laws."""

from __future__ import annotations

import random

import numpy as np

from equitylens.operators import profiling as pf
from equitylens.operators import scores as sc
from equitylens.plans import breakdowns, hr_jobs

SCHEMA = "org_id long, gender string, department string, level double, tenure_years double, salary double"


def plain(rows):
    """The coefficient of male with every employee a row of its own; None when the rest explains gender."""
    names = [sorted({r[i] for r in rows}) for i in (2, 3)]
    x = np.array([[1.0, r[4], *(float(r[2] == d) for d in names[0]), *(float(r[3] == v) for v in names[1])] for r in rows])
    male, pay = np.array([float(r[1] == "Male") for r in rows]), np.array([r[5] for r in rows])
    if np.linalg.matrix_rank(np.column_stack([x, male])) == np.linalg.matrix_rank(x):
        return None
    return np.linalg.lstsq(np.column_stack([male, x]), pay, rcond=None)[0][0]


def gaps(spark, rows):
    return {r.org_id: r for r in sc.adjusted_pay_gap(spark.createDataFrame(rows, SCHEMA)).collect()}


def staff():
    """Employees made up for the test, of employers with and without an answer."""
    draw = random.Random(6)
    rows = []
    for org in range(1, 9):
        for _ in range(draw.choice([6, 40, 200])):
            d, v, t, g = draw.choice("ABC"), draw.choice([2.0, 3.0, 4.0]), draw.randrange(12) / 2, draw.choice(["Male", "Female"])
            rows.append((org, g, d, v, t, 40_000 + 9000 * v + 700 * t + 3000 * (g == "Male") + 5000 * (d == "A") + draw.gauss(0, 900)))
    rows += [(20, "Male", "A", 2.0, 1.0, 100.0), (20, "Male", "B", 2.0, 3.0, 90.0)]
    rows += [(21, g, d, 2.0, 3.0, s) for g, d, s in (("Male", "A", 5.0), ("Male", "A", 7.0), ("Female", "B", 4.0), ("Female", "B", 4.0))]
    rows += [(22, "Male", "A", 2.0, 3.0, 10.0), (22, "Female", "A", 2.0, 5.0, 8.0)]
    return rows


def test_against_a_fit_on_employees(spark):
    rows = staff()
    out = gaps(spark, rows + [(1, None, "A", 2.0, 1.0, 1e9), (1, "Male", None, 2.0, 1.0, 1e9), (1, "Male", "A", None, 1.0, 1e9), (30, "Non-binary", "A", 2.0, 1.0, 1.0)])
    assert out.keys() == {r[0] for r in rows}
    for org, r in out.items():
        own = [x for x in rows if x[0] == org]
        pay = {g: [x[5] for x in own if x[1] == g] for g in ("Male", "Female")}
        assert (r.men, r.women) == (len(pay["Male"]), len(pay["Female"]))
        raw = np.mean(pay["Male"]) - np.mean(pay["Female"]) if all(pay.values()) else None
        for got, want in ((r.raw_gap, raw), (r.adjusted_gap, plain(own))):
            assert got is None if want is None else abs(got - want) < 1e-6, (org, got, want)
        assert (r.explained is None) == (r.raw_gap is None or r.adjusted_gap is None)
    assert out[20].adjusted_gap is None and out[21].adjusted_gap is None and out[21].raw_gap == 2.0


def test_laws(spark):
    rows = staff()
    first = gaps(spark, rows)
    change = lambda f: gaps(spark, [(*r[:5], f(r)) for r in rows])
    for name in ("raw_gap", "adjusted_gap", "explained"):
        for factor, other in ((1, change(lambda r: r[5] + 12_345)), (2, change(lambda r: 2 * r[5]))):
            for org, r in first.items():
                assert r[name] is None and other[org][name] is None or abs(factor * r[name] - other[org][name]) < 1e-6
    ranks = {"A": 1000.0, "B": 2000.0, "C": 7000.0}
    assert all(r.adjusted_gap is None or abs(r.adjusted_gap) < 1e-6 for r in change(lambda r: ranks[r[2]] + r[3] * 500).values())


def test_on_all_employees(spark, sf001):
    hr = pf.with_level(hr_jobs.hr_snapshot(spark, sf001)).where("gender IN ('Female', 'Male') AND department IS NOT NULL AND level IS NOT NULL")
    rows = [tuple(r) for r in hr.select(*(f.split()[0] for f in SCHEMA.split(", "))).collect()]
    out = {r.org_id: r for r in breakdowns.adjusted_pay_gap(spark, sf001).collect()}
    assert out.keys() == {r[0] for r in rows}
    for org, r in out.items():
        want = plain([x for x in rows if x[0] == org])
        assert r.adjusted_gap is None if want is None else abs(r.adjusted_gap - want) < 1e-5 * max(1, abs(want))


def test_an_employer_without_known_genders_keeps_its_row(spark):
    rows = spark.createDataFrame([(1, None, "A", 2.0, 1.0, 5.0), (2, "Male", "A", 2.0, 1.0, 5.0), (2, None, "A", 2.0, 1.0, 9.0)], SCHEMA)
    out = {r.org_id: (r.groups, r.gap, r.two_lowest_gap, r.advise_audit) for r in sc.pay_gap_overall(rows).collect()}
    assert out == {1: (0, None, None, False), 2: (1, 0.0, None, False)}
