"""Edge cases of the cleaning rules, finding thresholds and reply parsers on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from equitylens.config import AuditThresholds
from equitylens.functions.expressions import parse_number, round_half_even, title_case, ws_strip
from equitylens.operators import cleaning as cl
from equitylens.operators import enrich as en
from equitylens.operators import findings as fnd
from equitylens.operators import profiling as pf
from equitylens.operators import workforce as wf


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_gender_aliases_ignore_case_and_white_space(spark):
    raw = ["m", " F ", "male", "MALE", "nb", "Nonbinary", "non-binary", "Female\t", "X", "Prefer not to say", None, " x "]
    got = _one(spark, raw, cl.gender_expr)
    assert got == ["Male", "Female", "Male", "Male", "Non-binary", "Non-binary", "Non-binary", "Female", "X",
                   "Prefer not to say", None, " x "]


def test_title_case_letter_runs_and_idempotence(spark):
    raw = ["  port-d'argent\t", "SAINTE-élodie", "zhen-hai north", " o'bram isles", None, ""]
    got = _one(spark, raw, lambda c: title_case(ws_strip(c)))
    assert got == ["Port-D'Argent", "Sainte-Élodie", "Zhen-Hai North", "O'Bram Isles", None, ""]
    again = _one(spark, [g for g in got if g is not None], lambda c: title_case(ws_strip(c)))
    assert again == [g for g in got if g is not None]


def test_plain_numbers_only(spark):
    raw = ["34.0", " 31 ", "", "abc", "12d", "NaN", "n/a", "1,050,000", "-3", "+4.50", "Infinity", None]
    got = _one(spark, raw, parse_number)
    assert got == [34.0, 31.0, None, None, None, None, None, None, -3.0, 4.5, None, None]


def test_round_half_even_like_numpy(spark):
    import numpy as np

    values = [0.125, 0.135, 2.5, 3.5, -0.5, 29.96, 0.25, 0.35, 12.5, 1 / 3, 2 / 3]
    for digits in (0, 1, 2):
        got = _one(spark, values, lambda c: round_half_even(c, digits), "double")
        assert got == [float(np.round(v, digits)) for v in values]


def test_rating_domain_is_exact(spark):
    got = _one(spark, ["Exceeds Expectations", "exceeds expectations", " Meets Expectations", "", None, "Outstanding"], cl.rating_expr)
    assert got == ["Exceeds Expectations"] + ["Meets Expectations"] * 5


def test_representation_thresholds_are_strict(spark):
    depts = spark.createDataFrame(
        [(1, "A", 29.9), (1, "B", 30.0), (1, "C", 39.9), (1, "D", 40.0)], "org_id long, department string, female_pct double"
    )
    got = {r.department: r.severity for r in fnd.representation_findings(depts).collect()}
    assert got == {"A": "HIGH", "B": "MEDIUM", "C": "MEDIUM"}


def test_tenure_thresholds_and_missing_gaps(spark):
    gaps = spark.createDataFrame(
        [(1, "A", 3.0), (1, "B", 3.1), (1, "C", 4.0), (1, "D", 4.1), (1, "E", -5.0), (1, "F", None)],
        "org_id long, department string, tenure_gap double",
    )
    got = {r.department: r.severity for r in fnd.tenure_findings(gaps).collect()}
    assert got == {"B": "MEDIUM", "C": "MEDIUM", "D": "HIGH"}


def test_ladder_drop_of_exactly_thirty_does_not_fire(spark):
    levels = spark.createDataFrame(
        [(1, 1, "Associate", 60.3), (1, 5, "Director", 30.3), (2, 1, "Associate", 60.4), (2, 5, "Director", 30.3), (3, 2, "Manager", 10.0)],
        "org_id long, level_rank int, level_name string, female_pct double",
    )
    got = {r.org_id: r.value for r in fnd.ladder_findings(levels).collect()}
    assert got == {2: 30.1}


def test_no_leaders_is_zero_percent_and_fires(spark):
    staff = spark.createDataFrame(
        [("S1", 1, "F", "Female", "Audit", "Associate", 3), ("S1", 1, "F", "Female", "Audit", "Associate", 3),
         ("S2", 2, "F", "Male", "Tax", "Director", 9)],
        "employee_id string, org_id long, office string, gender string, department string, job_level string, years_at_firm long",
    )
    ladder = spark.createDataFrame(
        [(1, "Associate", False), (4, "Senior Manager", True), (5, "Director", True)],
        "level_rank int, level_name string, is_leadership boolean",
    )
    lead = {r.org_id: (r.women, r.leaders, r.leadership_pct) for r in wf.leadership_share(wf.staff_cube(staff), ladder).collect()}
    assert lead == {1: (0, 0, 0.0), 2: (0, 1, 0.0)}
    found = fnd.leadership_findings(wf.leadership_share(wf.staff_cube(staff), ladder))
    assert sorted(r.org_id for r in found.collect()) == [1, 2]


def test_required_columns_are_named_when_missing(spark):
    df = spark.createDataFrame([("S1", "Female")], "employee_id string, gender string")
    try:
        wf.require_columns(df)
    except ValueError as exc:
        assert "department" in str(exc) and "job_level" in str(exc) and "years_at_firm" in str(exc)
    else:
        raise AssertionError("missing columns were accepted")


def _replies(spark, texts, task="feedback"):
    rows = [(i, 1, f"E{i}", task, t, None, dt.datetime(2025, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "reply_id long, org_id long, employee_id string, task string, reply string, error string, received_at timestamp")


def test_feedback_reply_lines(spark):
    # Replies below are made up for the test.
    texts = [
        "Sentiment: Positive\nSummary: Likes: the team\nRating: 80/100",
        "Here is my view.\nSentiment: Negative\r\nSentiment: Mixed\nRating: none",
        "**Inclusion rating:** 7 out of 10",
        "Summary only",
        "rating: 250",
    ]
    got = {r.reply_id: (r.sentiment, r.summary, r.score, r.score_parsed) for r in en.parse_feedback(_replies(spark, texts)).collect()}
    assert got[0] == ("Positive", "the team", 80, True)
    assert got[1] == ("Mixed", "", 50, False)
    assert got[2] == ("Neutral", "", 7, True)
    assert got[3] == ("Neutral", "Summary only", 50, False)
    assert got[4] == ("Neutral", "", 50, False)


def test_numbered_items(spark):
    # Made-up action-plan replies.
    texts = [
        "Preamble line\n1. First\n   more detail\n\n2) not an item\n2. Second\n3. Third\n4. Fourth",
        "10. Ten\n11. Eleven",
        "no items at all",
    ]
    got = {}
    for r in en.parse_numbered_items(_replies(spark, texts, "action_plan")).collect():
        got.setdefault(r.reply_id, []).append((r.item_no, r.item))
    assert got[0] == [(1, "First more detail  2) not an item"), (2, "Second"), (3, "Third")]
    assert got[1] == [(1, "Ten"), (2, "Eleven")]
    assert 2 not in got


def test_triage_of_empty_comments(spark):
    hr = spark.createDataFrame(
        [("E1", None), ("E2", "  "), ("E3", " no FEEDBACK provided. "), ("E4", "Great team")], "employee_id string, feedback_text string"
    )
    got = {r.employee_id: (r.needs_model, r.score) for r in en.triage_feedback(hr).collect()}
    assert got == {"E1": (False, 50), "E2": (False, 50), "E3": (False, 50), "E4": (True, None)}


def test_corr_of_constant_column_is_null(spark):
    df = spark.createDataFrame([("A", 1.0, 5.0), ("A", 2.0, 5.0), ("B", 1.0, 1.0), ("C", 1.0, 2.0), ("C", 2.0, 4.0)], "department string, x double, y double")
    got = {r.department: r.r for r in pf.corr_pair(df, "department", "x", "y").collect()}
    assert got["A"] is None and got["B"] is None and abs(got["C"] - 1.0) < 1e-12


def test_exact_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "age double")
    row = cl.median_table(df, ["age"]).first()
    assert row.median == 2.5 and row.filled == 1


def test_thresholds_defaults():
    t = AuditThresholds()
    assert (t.dept_high_pct, t.dept_medium_pct, t.tenure_medium_gap, t.tenure_high_gap) == (30.0, 40.0, 3.0, 4.0)


def test_select_features_orders_and_renames(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x long, y string, z double")
    out = cl.select_features(df, {"feature_z": "z", "feature_x": "x"})
    assert out.columns == ["feature_z", "feature_x"] and out.first() == (2.0, 1)


def test_scoped_audit_equals_separate_runs(spark, sf001):
    from equitylens.sources.tables import read_table

    staff = read_table(spark, sf001, "staff_roster")
    scoped = wf.department_representation(wf.staff_cube(staff, ("org_id", "office")), ("org_id", "office"))
    office = staff.select("office").where(F.col("office").isNotNull()).first()[0]
    alone = wf.department_representation(wf.staff_cube(staff.where(F.col("office") == office)))
    a = sorted(tuple(r) for r in scoped.where(F.col("office") == office).drop("office").collect())
    b = sorted(tuple(r) for r in alone.collect())
    assert a == b


def test_office_audit_equals_audit_of_each_office_alone(spark, sf001):
    from equitylens.plans import breakdowns
    from equitylens.plans.staff_audit import StaffAudit
    from equitylens.sources.tables import read_table

    scoped = breakdowns.office_audit(spark, sf001)
    staff = read_table(spark, sf001, "staff_roster")
    ladder = read_table(spark, sf001, "job_ladder")
    offices = [r[0] for r in staff.select("office").distinct().limit(3).collect()]
    for office in offices:
        alone = StaffAudit(staff.where(F.col("office") == office), ladder).findings()
        a = sorted(tuple(r) for r in scoped.where(F.col("office") == office).drop("office").collect())
        b = sorted(tuple(r) for r in alone.collect())
        assert a == b
