"""Finding rules: threshold breaches of the workforce metrics, with a severity.

Rules compare the rounded metrics with strict inequalities. Each finding
carries a sentence for the report (``issue``) and the text used to search the
policy handbooks for it (``search_query``), both filled from templates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AuditThresholds, FindingTemplates
from ..functions.sizing import ordered_positions
from ..functions.templates import fill_template

BY = ("org_id",)
FINDING_COLUMNS = ("kind", "department", "severity", "value", "issue", "search_query")
_KIND_ORDER = {"representation": 0, "tenure": 1, "leadership": 2, "ladder": 3}


def representation_findings(
    depts: DataFrame,
    thresholds: AuditThresholds = AuditThresholds(),
    templates: FindingTemplates = FindingTemplates(),
    by: Sequence[str] = BY,
) -> DataFrame:
    """Departments below the representation thresholds: HIGH below 30%, MEDIUM below 40%."""
    p = F.col("female_pct")
    dept = F.col("department")
    high = p < F.lit(thresholds.dept_high_pct)
    return depts.where(p < F.lit(thresholds.dept_medium_pct)).select(
        *by,
        F.lit("representation").alias("kind"),
        dept,
        F.when(high, "HIGH").otherwise("MEDIUM").alias("severity"),
        p.alias("value"),
        F.when(high, fill_template(templates.representation_high, dept=dept, value=p))
        .otherwise(fill_template(templates.representation_medium, dept=dept, value=p))
        .alias("issue"),
        F.when(high, fill_template(templates.representation_query_high, dept=dept))
        .otherwise(fill_template(templates.representation_query_medium, dept=dept))
        .alias("search_query"),
    )


def tenure_findings(
    gaps: DataFrame,
    thresholds: AuditThresholds = AuditThresholds(),
    templates: FindingTemplates = FindingTemplates(),
    by: Sequence[str] = BY,
) -> DataFrame:
    """Departments where men stay longer: MEDIUM above 3 years, HIGH above 4."""
    gap = F.col("tenure_gap")
    dept = F.col("department")
    return gaps.where(gap > F.lit(thresholds.tenure_medium_gap)).select(
        *by,
        F.lit("tenure").alias("kind"),
        dept,
        F.when(gap > F.lit(thresholds.tenure_high_gap), "HIGH").otherwise("MEDIUM").alias("severity"),
        gap.alias("value"),
        fill_template(templates.tenure, dept=dept, value=gap).alias("issue"),
        F.lit(templates.tenure_query).alias("search_query"),
    )


def leadership_findings(
    leadership: DataFrame,
    thresholds: AuditThresholds = AuditThresholds(),
    templates: FindingTemplates = FindingTemplates(),
    by: Sequence[str] = BY,
) -> DataFrame:
    """Scopes whose leadership is under 30% female, also those with no leaders at all."""
    p = F.col("leadership_pct")
    return leadership.where(p < F.lit(thresholds.leadership_high_pct)).select(
        *by,
        F.lit("leadership").alias("kind"),
        F.lit(None).cast("string").alias("department"),
        F.lit("HIGH").alias("severity"),
        p.alias("value"),
        fill_template(templates.leadership, value=p, women=F.col("women"), leaders=F.col("leaders")).alias("issue"),
        F.lit(templates.leadership_query).alias("search_query"),
        "women",
        "leaders",
    )


def ladder_findings(
    levels: DataFrame,
    thresholds: AuditThresholds = AuditThresholds(),
    templates: FindingTemplates = FindingTemplates(),
    by: Sequence[str] = BY,
) -> DataFrame:
    """A steep fall of the female share from the lowest to the highest level present; exactly 30.0 never counts."""
    value = F.col("drop").cast("double")
    return (
        ladder_drops(levels, by)
        .where(F.col("drop") > F.lit(thresholds.ladder_high_drop).cast("decimal(6,1)"))
        .select(
            *by,
            F.lit("ladder").alias("kind"),
            F.lit(None).cast("string").alias("department"),
            F.lit("HIGH").alias("severity"),
            value.alias("value"),
            fill_template(templates.ladder, value=value, entry=F.col("entry_level"), top=F.col("top_level")).alias("issue"),
            F.lit(templates.ladder_query).alias("search_query"),
            "entry_level",
            "top_level",
        )
    )


def ladder_drops(levels: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """How far the female share falls from the lowest to the highest level, for scopes with two levels or more.

    ``drop`` is taken exactly on the one-decimal percentages, as a decimal.
    """
    pct = F.col("female_pct").cast("decimal(6,1)")
    ends = levels.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_levels"),
        (F.min_by(pct, "level_rank") - F.max_by(pct, "level_rank")).alias("drop"),
        F.min_by("level_name", "level_rank").alias("entry_level"),
        F.max_by("level_name", "level_rank").alias("top_level"),
    )
    return ends.where(F.col("_levels") >= 2).drop("_levels")


def detect_findings(
    representation: DataFrame,
    tenure: DataFrame,
    leadership: DataFrame,
    ladder: DataFrame,
    by: Sequence[str] = BY,
) -> DataFrame:
    """All findings of a scope numbered from 1 in report order.

    Department findings come first, by department (binary order), representation
    before tenure; then the leadership finding; then the ladder finding.
    """
    cols = [*by, *FINDING_COLUMNS]
    allf = (
        representation.select(*cols)
        .unionByName(tenure.select(*cols))
        .unionByName(leadership.select(*cols))
        .unionByName(ladder.select(*cols))
    )
    kind_order = F.create_map(*[x for k, v in _KIND_ORDER.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy(*by).orderBy(
        F.col("department").isNull(), F.col("department"), kind_order[F.col("kind")]
    )
    return allf.withColumn("finding_no", F.row_number().over(w).cast("int"))


def finding_details(findings: DataFrame, depts: DataFrame, gaps: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Department figures next to each finding; NULL for findings without a department."""
    keys = [*by, "department"]
    return (
        findings.select(*by, "finding_no", "department")
        .join(depts.select(*keys, "female_pct", "female", "total"), keys, "left")
        .join(gaps.select(*keys, "tenure_gap"), keys, "left")
        .select(*by, "finding_no", "department", "female_pct", "tenure_gap", "female", "total")
    )


def org_audit_rollup(population: DataFrame, findings: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Findings per scope by severity and a rank of the worst scopes.

    ``population`` lists the audited scopes, so scopes without findings appear
    with zero counts. Rank 1 has the most HIGH findings, then the most in all,
    ties by scope key ascending.
    """
    counts = findings.groupBy(*by).agg(
        F.count_if(F.col("severity") == "HIGH").alias("high"),
        F.count_if(F.col("severity") == "MEDIUM").alias("medium"),
        F.count(F.lit(1)).alias("total"),
    )
    scopes = population.select(*by).distinct()
    joined = scopes.join(counts, list(by), "left").select(
        *by,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("high", "medium", "total")],
    )
    order = [F.col("high").desc(), F.col("total").desc(), *[F.col(b).asc() for b in by]]
    return ordered_positions(joined, order, "rank")


def rule_figures(depts: DataFrame, gaps: DataFrame, leadership: DataFrame, levels: DataFrame, findings: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Every figure that a rule compares, whether or not it gives a finding, and once more with the severity of each finding."""
    none = F.lit(None).cast("string")
    out = findings.select(*by, "kind", "department", "value", "severity")
    for kind, rows, department, value in (
        ("representation", depts, F.col("department"), "female_pct"),
        ("tenure", gaps, F.col("department"), "tenure_gap"),
        ("leadership", leadership, none, "leadership_pct"),
        ("ladder", ladder_drops(levels, by), none, "drop"),
    ):
        out = out.unionByName(rows.select(*by, F.lit(kind).alias("kind"), department.alias("department"), F.col(value).cast("double").alias("value"), none.alias("severity")))
    return out


def audit_progress(before: DataFrame, now: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """What became of each finding between two audits, given the ``rule_figures`` of both.

    ``status`` is new, resolved, gone (its figure no longer exists), worse, better or same. One aggregate
    brings both audits together, NULL departments included.
    """
    both = before.withColumn("_now", F.lit(False)).unionByName(now.withColumn("_now", F.lit(True)))
    of = lambda c, later: F.max(F.when(F.col("_now") == later, F.col(c)))
    found = both.groupBy(*by, "kind", "department").agg(
        of("value", False).alias("before"), of("value", True).alias("now"), of("severity", False).alias("severity_before"), of("severity", True).alias("severity_now")
    )
    earlier, later = F.col("before"), F.col("now")
    worse = F.when(F.col("kind").isin("representation", "leadership"), later < earlier).otherwise(later > earlier)
    status = (
        F.when(F.col("severity_before").isNull(), "new")
        .when(later.isNull(), "gone")
        .when(F.col("severity_now").isNull(), "resolved")
        .when(later == earlier, "same")
        .otherwise(F.when(worse, "worse").otherwise("better"))
    )
    return found.where("severity_before IS NOT NULL OR severity_now IS NOT NULL").withColumn("status", status)
