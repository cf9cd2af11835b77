"""The whole audit as report lines, and the interactive audit view.

Both are one lazy plan per run: staff metrics and findings from the roster,
citations and verdicts from the nearest handbook passages, and the stored
action plan. Lines are numbered per employer; the report is written
partitioned by employer, so each employer's report is its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import enrich as en
from ..operators import findings as fnd
from ..operators import retrieval as rt
from ..operators import workforce as wf
from ..storage import input_tag, materialize, output_path
from .feedback_jobs import action_plan
from .retrieval_jobs import finding_citations, passages_of_findings
from .staff_audit import StaffAudit

SECTIONS = {"snapshot": 1, "departments": 2, "levels": 3, "findings": 4, "passages": 5, "actions": 6}


def report_lines(audit: StaffAudit, verdicts: DataFrame, passages: DataFrame, actions: DataFrame) -> DataFrame:
    """``(org_id, section, line_no, text)`` rows of every employer's report, in order."""
    snap = audit.snapshot().join(audit.leadership(), "org_id").select(
        "org_id", F.lit("snapshot").alias("section"), F.lit(0).alias("_k1"), F.lit("").alias("_k2"),
        F.format_string(
            "Headcount %d: %.1f%% female, %.1f%% male; leadership %.1f%% female (%d of %d).",
            "headcount", "female_pct", "male_pct", "leadership_pct", "women", "leaders",
        ).alias("text"),
    )
    depts = audit.departments().join(audit.gaps(), ["org_id", "department"], "left").select(
        "org_id", F.lit("departments").alias("section"), F.lit(0).alias("_k1"), F.col("department").alias("_k2"),
        F.format_string(
            "%s: %d staff, %.1f%% female, tenure gap %s years.",
            "department", "total", "female_pct", F.coalesce(F.col("tenure_gap").cast("string"), F.lit("n/a")),
        ).alias("text"),
    )
    levels = audit.levels().select(
        "org_id", F.lit("levels").alias("section"), F.col("level_rank").alias("_k1"), F.lit("").alias("_k2"),
        F.format_string("%s: %d staff, %.1f%% female.", "level_name", "total", "female_pct").alias("text"),
    )
    finds = verdicts.select(
        "org_id", F.lit("findings").alias("section"), F.col("finding_no").alias("_k1"), F.lit("").alias("_k2"),
        F.format_string("%d. [%s] %s. %s", "finding_no", "severity", "issue", "verdict").alias("text"),
    )
    quotes = passages.select(
        "org_id", F.lit("passages").alias("section"), F.col("finding_no").alias("_k1"), F.format_string("%010d", "rank").alias("_k2"),
        F.format_string("Finding %d, passage %d: %s", "finding_no", "rank", rt.excerpt("text")).alias("text"),
    )
    acts = actions.select(
        "org_id", F.lit("actions").alias("section"), F.col("item_no").alias("_k1"), F.lit("").alias("_k2"),
        F.format_string("Action %d: %s", "item_no", "item").alias("text"),
    )
    lines = snap.unionByName(depts).unionByName(levels).unionByName(finds).unionByName(quotes).unionByName(acts)
    order = F.create_map(*[x for k, v in SECTIONS.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("org_id").orderBy(order[F.col("section")], "_k1", "_k2")
    return lines.withColumn("line_no", F.row_number().over(w).cast("int")).select("org_id", "section", "line_no", "text")


def _verdicts(spark: SparkSession, data_dir: str, audit: StaffAudit) -> tuple[DataFrame, DataFrame]:
    """The findings with their verdicts, and the passages that these cite."""
    passages = materialize(passages_of_findings(spark, data_dir, audit.findings()), "finding_passages")
    cited = finding_citations(spark, data_dir, audit.findings(), passages)
    return rt.synthesize_verdict(cited, audit.config.verdicts), passages


def policy_audit(spark: SparkSession, data_dir: str, backend: en.Backend | None = None) -> DataFrame:
    """The whole audit written as ordered report lines per employer.

    With a ``backend`` the action plans are asked of the model; without one
    the stored replies are used. A failed call leaves an employer without actions.
    """
    audit = StaffAudit.load(spark, data_dir)
    verdicts, passages = _verdicts(spark, data_dir, audit)
    lines = report_lines(audit, verdicts, passages, action_plan(spark, data_dir, backend))
    path = output_path(spark, "audit_report", input_tag(data_dir))
    lines.repartition("org_id").write.mode("overwrite").partitionBy("org_id").parquet(path)
    schema = "section string, line_no int, text string, org_id bigint"
    return spark.read.schema(schema).parquet(path).select("org_id", "section", "line_no", "text")


def web_audit_view(spark: SparkSession, data_dir: str, backend: en.Backend | None = None) -> DataFrame:
    """Validated staff table to dashboard panels: KPIs, bands, chart data, findings, verdicts, plan.

    Rows are ``(org_id, panel, item, label, value, text)``; each panel of the
    view reads its own rows.
    """
    audit = StaffAudit.load(spark, data_dir)
    findings = audit.findings()
    kpis = wf.kpi_summary(audit.snapshot(), audit.leadership(), findings, audit.config.thresholds)
    kpi_rows = kpis.select(
        "org_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("item"), F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
                    for i, c in enumerate(["headcount", "female_pct", "parity_delta", "leadership_pct", "target_delta", "findings", "high_findings"])
                ]
            )
        ).alias("k"),
    ).select("org_id", F.lit("kpi").alias("panel"), "k.item", "k.label", "k.value", F.lit(None).cast("string").alias("text"))
    bands = wf.status_bands(audit.departments(), audit.gaps(), audit.levels(), audit.config.thresholds).select(
        "org_id", F.lit("bands").alias("panel"), F.lit(0).alias("item"), F.concat_ws(":", "scope", "name").alias("label"),
        F.col("female_pct").alias("value"), F.concat_ws(" ", "band", F.coalesce("gap_band", F.lit("")), "bar").alias("text"),
    )
    chart = audit.levels().select(
        "org_id", F.lit("level_chart").alias("panel"), F.col("level_rank").alias("item"), F.col("level_name").alias("label"),
        F.col("female_pct").alias("value"), F.lit(None).cast("string").alias("text"),
    )
    details = fnd.finding_details(findings, audit.departments(), audit.gaps())
    verdicts = _verdicts(spark, data_dir, audit)[0].join(details.select("org_id", "finding_no", "female", "total"), ["org_id", "finding_no"], "left")
    find_rows = verdicts.select(
        "org_id", F.lit("findings").alias("panel"), F.col("finding_no").alias("item"),
        F.concat_ws(" ", "severity", "kind", F.coalesce("department", F.lit(""))).alias("label"),
        F.col("value"), F.concat_ws(" | ", "issue", "verdict", "citations").alias("text"),
    )
    plan = action_plan(spark, data_dir, backend).select(
        "org_id", F.lit("plan").alias("panel"), F.col("item_no").alias("item"), F.lit("action").alias("label"),
        F.lit(None).cast("double").alias("value"), F.col("item").alias("text"),
    )
    return kpi_rows.unionByName(bands).unionByName(chart).unionByName(find_rows).unionByName(plan)
