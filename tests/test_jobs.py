"""Jobs whose output is not fixed: checked against brute-force recomputation and stated laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from equitylens.plans import audit_report, feedback_jobs, hr_analytics, ml_jobs, staff_audit


def test_table_prompts_render_each_small_table(spark, sf001):
    rows = {r.purpose: r for r in feedback_jobs.table_prompts(spark, sf001).collect()}
    assert set(rows) == {"executive_summary", "bias_explanation", "question"}
    assert rows["question"].n_rows == 10 and rows["question"].prompt.count("\n") == 10
    assert rows["executive_summary"].n_rows == 6
    genders = hr_analytics.group_profile(spark, sf001).count()
    assert rows["bias_explanation"].n_rows == genders


def test_audit_report_lines_are_numbered_in_section_order(spark, sf001):
    lines = audit_report.policy_audit(spark, sf001).collect()
    by_org: dict[int, list] = {}
    for r in lines:
        by_org.setdefault(r.org_id, []).append(r)
    order = audit_report.SECTIONS
    for rows in by_org.values():
        rows.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
        assert [order[r.section] for r in rows] == sorted(order[r.section] for r in rows)
        assert rows[0].section == "snapshot"
    findings = staff_audit.detect_findings(spark, sf001).count()
    assert sum(1 for r in lines if r.section == "findings") == findings


def test_web_view_panels(spark, sf001):
    view = audit_report.web_audit_view(spark, sf001)
    panels = {r.panel for r in view.select("panel").distinct().collect()}
    assert {"kpi", "bands", "level_chart", "findings"} <= panels
    kpis = view.where(F.col("panel") == "kpi").groupBy("org_id").count().collect()
    assert all(r["count"] == 7 for r in kpis)


def test_promotion_model_separates_favoured_pairs(spark, sf001):
    df = ml_jobs.promotion_model(spark, sf001)
    fav = (F.col("rating_score") >= 4) & (F.col("tenure_years") > 2)
    r = df.agg(
        (F.sum(F.when(fav, F.col("p_eligible") * F.col("n"))) / F.sum(F.when(fav, F.col("n")))).alias("a"),
        (F.sum(F.when(~fav, F.col("p_eligible") * F.col("n"))) / F.sum(F.when(~fav, F.col("n")))).alias("b"),
    ).first()
    assert r.a - r.b >= 0.2


def test_driver_analysis_reports_ratio_and_lift(spark, sf001):
    rows = ml_jobs.promotion_driver_analysis(spark, sf001).collect()
    ratio = {r.cycle: r.ratio for r in hr_analytics.promotion_score_ratio(spark, sf001).collect()}
    got = {r.key: r.value for r in rows if r.section == "score_ratio"}
    assert got == ratio
    drivers = [r for r in rows if r.section == "driver"]
    assert 1 <= len(drivers) <= 2 and all(r.value >= 0 for r in drivers)


def test_cluster_actions_match_brute_force(spark, sf001):
    clusters = {r.state_of_origin: r.cluster for r in ml_jobs.region_clustering(spark, sf001).collect()}
    prof = {r.state_of_origin: r for r in hr_analytics.region_profile(spark, sf001).collect()}
    got = {r.cluster: r for r in ml_jobs.cluster_actions(spark, sf001).collect()}
    for c, r in got.items():
        members = sorted(s for s, k in clusters.items() if k == c)
        assert r.states == ", ".join(members)
        fr = sum(prof[s].female_ratio for s in members) / len(members)
        lv = sum(prof[s].avg_level for s in members) / len(members)
        assert abs(r.female_ratio - fr) < 1e-9 and abs(r.avg_level - lv) < 1e-9
        assert r.female_advice == ("strengthen_leadership" if fr > 0.5 else "revisit_hiring")
        assert r.level_advice == ("elevation_retention" if lv < 3 else "upskilling")
