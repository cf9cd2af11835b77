"""Staff audit jobs: workforce metrics, findings and dashboard figures per employer.

Each job reads the stored ``staff_roster`` (and the fixed ``job_ladder``) from
``data_dir`` and returns a lazy DataFrame. The ``*_SQL`` constants restate
what each job returns in DuckDB SQL over the same tables; tests compare them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..config import AuditConfig
from ..functions import sqltext as q
from ..operators import findings as fnd
from ..operators import workforce as wf
from ..sources.tables import JOB_LADDER, STAFF_ROSTER, read_table
from ..storage import materialize

CONFIG = AuditConfig()
T = CONFIG.thresholds
TPL = CONFIG.templates


class StaffAudit:
    """The metrics of one staff table, built lazily on one shared cube.

    Each metric's DataFrame is built once per audit and reused by the jobs
    that combine several of them.
    """

    def __init__(self, staff: DataFrame, ladder: DataFrame, config: AuditConfig = CONFIG, by=wf.BY):
        self.staff = staff
        self.ladder = wf.checked_ladder(ladder)
        self.config = config
        self.by = tuple(by)
        self._built: dict[str, DataFrame] = {}

    @property
    def cube(self) -> DataFrame:
        """The audit cube, computed once and stored in the shared folder.

        Each metric filters and prunes the cube differently, and Spark pushes
        those filters down to the roster scan, so without this every
        metric of a combined job would scan and shuffle the roster again. The
        cube has one row per scope, department, level and gender, so it is small.
        """
        return self._once("cube", lambda: materialize(wf.staff_cube(self.staff, self.by), "staff_cube"))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "StaffAudit":
        staff = read_table(spark, data_dir, STAFF_ROSTER)
        wf.check_required(staff)
        return cls(staff, read_table(spark, data_dir, JOB_LADDER))

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def snapshot(self) -> DataFrame:
        return self._once("snapshot", lambda: wf.workforce_snapshot(self.cube, self.by))

    def departments(self) -> DataFrame:
        return self._once("departments", lambda: wf.department_representation(self.cube, self.by))

    def gaps(self) -> DataFrame:
        return self._once("gaps", lambda: wf.tenure_gap(self.cube, self.by))

    def levels(self) -> DataFrame:
        return self._once("levels", lambda: wf.level_representation(self.cube, self.ladder, self.by))

    def leadership(self) -> DataFrame:
        return self._once("leadership", lambda: wf.leadership_share(self.cube, self.ladder, self.by))

    def representation_findings(self) -> DataFrame:
        t, tpl = self.config.thresholds, self.config.templates
        return self._once("representation", lambda: fnd.representation_findings(self.departments(), t, tpl, self.by))

    def tenure_findings(self) -> DataFrame:
        t, tpl = self.config.thresholds, self.config.templates
        return self._once("tenure", lambda: fnd.tenure_findings(self.gaps(), t, tpl, self.by))

    def leadership_findings(self) -> DataFrame:
        t, tpl = self.config.thresholds, self.config.templates
        return self._once("leadership_findings", lambda: fnd.leadership_findings(self.leadership(), t, tpl, self.by))

    def ladder_findings(self) -> DataFrame:
        t, tpl = self.config.thresholds, self.config.templates
        return self._once("ladder", lambda: fnd.ladder_findings(self.levels(), t, tpl, self.by))

    def findings(self) -> DataFrame:
        return self._once(
            "findings",
            lambda: fnd.detect_findings(
                self.representation_findings(),
                self.tenure_findings(),
                self.leadership_findings(),
                self.ladder_findings(),
                self.by,
            ),
        )

    def figures(self) -> DataFrame:
        return fnd.rule_figures(self.departments(), self.gaps(), self.leadership(), self.levels(), self.findings(), self.by)


def workforce_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and female and male percentages of all staff, per employer."""
    return StaffAudit.load(spark, data_dir).snapshot()


def department_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female, male, other and total counts and female % per employer and department."""
    return StaffAudit.load(spark, data_dir).departments()


def tenure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean female and male years at the firm per department and the signed gap."""
    return StaffAudit.load(spark, data_dir).gaps()


def level_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female share per ladder level per employer; ``level_rank`` carries the ladder's order."""
    return StaffAudit.load(spark, data_dir).levels()


def leadership_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women among leaders and their percentage per employer."""
    return StaffAudit.load(spark, data_dir).leadership()


def representation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose female share misses the representation thresholds."""
    return StaffAudit.load(spark, data_dir).representation_findings()


def tenure_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments where men stay markedly longer than women."""
    return StaffAudit.load(spark, data_dir).tenure_findings()


def leadership_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers whose leadership is under 30 percent female."""
    return StaffAudit.load(spark, data_dir).leadership_findings()


def ladder_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers whose female share falls steeply up the job ladder."""
    return StaffAudit.load(spark, data_dir).ladder_findings()


def detect_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings per employer, numbered in report order."""
    return StaffAudit.load(spark, data_dir).findings()


def finding_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department figures attached to each finding for its detail panel."""
    a = StaffAudit.load(spark, data_dir)
    return fnd.finding_details(a.findings(), a.departments(), a.gaps(), a.by)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per employer: headcount, distances from targets, finding counts."""
    a = StaffAudit.load(spark, data_dir)
    return wf.kpi_summary(a.snapshot(), a.leadership(), a.findings(), a.config.thresholds, a.by)


def status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands and bars for department and level percentages and tenure gaps."""
    a = StaffAudit.load(spark, data_dir)
    return wf.status_bands(a.departments(), a.gaps(), a.levels(), a.config.thresholds, a.by)


def org_audit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers compared by their findings: counts per severity and a rank of the worst."""
    a = StaffAudit.load(spark, data_dir)
    return fnd.org_audit_rollup(a.snapshot(), a.findings(), a.by)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the staff table carries the audit's required columns; fail naming any missing."""
    return wf.require_columns(read_table(spark, data_dir, STAFF_ROSTER))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over views named after the tables.

_STAFF = "staff AS (SELECT DISTINCT * FROM staff_roster)"

WORKFORCE_SNAPSHOT_SQL = f"""
WITH {_STAFF}
SELECT org_id, count(*) AS headcount,
       count(*) FILTER (WHERE gender = 'Female') AS female,
       count(*) FILTER (WHERE gender = 'Male') AS male,
       {q.pct("count(*) FILTER (WHERE gender = 'Female')", "count(*)")} AS female_pct,
       {q.pct("count(*) FILTER (WHERE gender = 'Male')", "count(*)")} AS male_pct
FROM staff GROUP BY org_id
"""

_DEPTS = f"""
depts AS (
  SELECT org_id, department,
         count(*) FILTER (WHERE gender = 'Female') AS female,
         count(*) FILTER (WHERE gender = 'Male') AS male,
         count(*) - count(*) FILTER (WHERE gender = 'Female') - count(*) FILTER (WHERE gender = 'Male') AS other,
         count(*) AS total,
         {q.pct("count(*) FILTER (WHERE gender = 'Female')", "count(*)")} AS female_pct
  FROM staff WHERE department IS NOT NULL GROUP BY org_id, department)
"""

DEPARTMENT_REPRESENTATION_SQL = f"WITH {_STAFF}, {_DEPTS} SELECT * FROM depts"

_GAPS = f"""
gaps AS (
  SELECT org_id, department,
         {q.r("avg(years_at_firm) FILTER (WHERE gender = 'Female')", 1)} AS tenure_f,
         {q.r("avg(years_at_firm) FILTER (WHERE gender = 'Male')", 1)} AS tenure_m,
         {q.r("avg(years_at_firm) FILTER (WHERE gender = 'Male') - avg(years_at_firm) FILTER (WHERE gender = 'Female')", 1)} AS tenure_gap
  FROM staff WHERE department IS NOT NULL GROUP BY org_id, department)
"""

TENURE_GAP_SQL = f"WITH {_STAFF}, {_GAPS} SELECT * FROM gaps"

_LEVELS = f"""
levels AS (
  SELECT s.org_id, l.level_rank, l.level_name,
         count(*) FILTER (WHERE s.gender = 'Female') AS female,
         count(*) FILTER (WHERE s.gender = 'Male') AS male,
         count(*) AS total,
         {q.pct("count(*) FILTER (WHERE s.gender = 'Female')", "count(*)")} AS female_pct
  FROM staff s JOIN job_ladder l ON s.job_level = l.level_name
  GROUP BY s.org_id, l.level_rank, l.level_name)
"""

LEVEL_REPRESENTATION_SQL = f"WITH {_STAFF}, {_LEVELS} SELECT * FROM levels"

_LEAD = f"""
lead AS (
  SELECT s.org_id,
         count(l.level_name) FILTER (WHERE s.gender = 'Female') AS women,
         count(l.level_name) AS leaders,
         coalesce({q.pct("count(l.level_name) FILTER (WHERE s.gender = 'Female')", "count(l.level_name)")}, 0.0) AS leadership_pct
  FROM staff s LEFT JOIN (SELECT level_name FROM job_ladder WHERE is_leadership) l ON s.job_level = l.level_name
  GROUP BY s.org_id)
"""

LEADERSHIP_SHARE_SQL = f"WITH {_STAFF}, {_LEAD} SELECT * FROM lead"

_REP_F = f"""
rep_f AS (
  SELECT org_id, 'representation' AS kind, department,
         CASE WHEN female_pct < {T.dept_high_pct} THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
         female_pct AS value,
         CASE WHEN female_pct < {T.dept_high_pct}
              THEN {q.template(TPL.representation_high, dept="department", value="female_pct")}
              ELSE {q.template(TPL.representation_medium, dept="department", value="female_pct")} END AS issue,
         CASE WHEN female_pct < {T.dept_high_pct}
              THEN {q.template(TPL.representation_query_high, dept="department")}
              ELSE {q.template(TPL.representation_query_medium, dept="department")} END AS search_query
  FROM depts WHERE female_pct < {T.dept_medium_pct})
"""

REPRESENTATION_FINDINGS_SQL = f"WITH {_STAFF}, {_DEPTS}, {_REP_F} SELECT * FROM rep_f"

_TEN_F = f"""
ten_f AS (
  SELECT org_id, 'tenure' AS kind, department,
         CASE WHEN tenure_gap > {T.tenure_high_gap} THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
         tenure_gap AS value,
         {q.template(TPL.tenure, dept="department", value="tenure_gap")} AS issue,
         {q.lit(TPL.tenure_query)} AS search_query
  FROM gaps WHERE tenure_gap > {T.tenure_medium_gap})
"""

TENURE_FINDINGS_SQL = f"WITH {_STAFF}, {_GAPS}, {_TEN_F} SELECT * FROM ten_f"

_LEAD_F = f"""
lead_f AS (
  SELECT org_id, 'leadership' AS kind, NULL::VARCHAR AS department, 'HIGH' AS severity,
         leadership_pct AS value,
         {q.template(TPL.leadership, value="leadership_pct", women="women", leaders="leaders")} AS issue,
         {q.lit(TPL.leadership_query)} AS search_query, women, leaders
  FROM lead WHERE leadership_pct < {T.leadership_high_pct})
"""

LEADERSHIP_FINDINGS_SQL = f"WITH {_STAFF}, {_LEAD}, {_LEAD_F} SELECT * FROM lead_f"

_LAD_F = f"""
ends AS (
  SELECT org_id, count(*) AS n_levels,
         arg_min(female_pct, level_rank) AS entry_pct, arg_max(female_pct, level_rank) AS top_pct,
         arg_min(level_name, level_rank) AS entry_level, arg_max(level_name, level_rank) AS top_level
  FROM levels GROUP BY org_id),
lad_f AS (
  SELECT org_id, 'ladder' AS kind, NULL::VARCHAR AS department, 'HIGH' AS severity,
         (entry_pct::DECIMAL(6,1) - top_pct::DECIMAL(6,1))::DOUBLE AS value,
         {q.template(TPL.ladder, value="(entry_pct::DECIMAL(6,1) - top_pct::DECIMAL(6,1))::DOUBLE", entry="entry_level", top="top_level")} AS issue,
         {q.lit(TPL.ladder_query)} AS search_query, entry_level, top_level
  FROM ends
  WHERE n_levels >= 2 AND entry_pct::DECIMAL(6,1) - top_pct::DECIMAL(6,1) > {T.ladder_high_drop}::DECIMAL(6,1))
"""

LADDER_FINDINGS_SQL = f"WITH {_STAFF}, {_LEVELS}, {_LAD_F} SELECT * FROM lad_f"

_ALL_F = f"""
{_STAFF}, {_DEPTS}, {_GAPS}, {_LEVELS}, {_LEAD}, {_REP_F}, {_TEN_F}, {_LEAD_F}, {_LAD_F},
allf AS (
  SELECT org_id, kind, department, severity, value, issue, search_query FROM rep_f
  UNION ALL SELECT org_id, kind, department, severity, value, issue, search_query FROM ten_f
  UNION ALL SELECT org_id, kind, department, severity, value, issue, search_query FROM lead_f
  UNION ALL SELECT org_id, kind, department, severity, value, issue, search_query FROM lad_f),
findings AS (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY department IS NULL, department COLLATE "C",
         CASE kind WHEN 'representation' THEN 0 WHEN 'tenure' THEN 1 WHEN 'leadership' THEN 2 ELSE 3 END)::INTEGER AS finding_no
  FROM allf)
"""

DETECT_FINDINGS_SQL = f"WITH {_ALL_F} SELECT * FROM findings"

FINDING_DETAILS_SQL = f"""
WITH {_ALL_F}
SELECT f.org_id, f.finding_no, f.department, d.female_pct, g.tenure_gap, d.female, d.total
FROM findings f
LEFT JOIN depts d ON f.org_id = d.org_id AND f.department = d.department
LEFT JOIN gaps g ON f.org_id = g.org_id AND f.department = g.department
"""

KPI_SUMMARY_SQL = f"""
WITH {_ALL_F},
snap AS (SELECT org_id, count(*) AS headcount,
                {q.pct("count(*) FILTER (WHERE gender = 'Female')", "count(*)")} AS female_pct
         FROM staff GROUP BY org_id),
cnt AS (SELECT org_id, count(*) AS findings, count(*) FILTER (WHERE severity = 'HIGH') AS high_findings
        FROM findings GROUP BY org_id)
SELECT s.org_id, s.headcount, s.female_pct,
       {q.r(f"s.female_pct - {T.parity_target_pct}", 1)} AS parity_delta,
       l.leadership_pct,
       {q.r(f"l.leadership_pct - {T.leadership_target_pct}", 1)} AS target_delta,
       coalesce(c.findings, 0) AS findings, coalesce(c.high_findings, 0) AS high_findings
FROM snap s LEFT JOIN lead l USING (org_id) LEFT JOIN cnt c USING (org_id)
"""

_BAR = "repeat('█', floor({p} / 5)::INTEGER) || repeat('░', 20 - floor({p} / 5)::INTEGER)"

STATUS_BANDS_SQL = f"""
WITH {_STAFF}, {_DEPTS}, {_GAPS}, {_LEVELS}
SELECT d.org_id, 'department' AS scope, d.department AS name, d.female_pct,
       CASE WHEN d.female_pct < {T.band_dept_red} THEN 'red' WHEN d.female_pct < {T.band_dept_yellow} THEN 'yellow' ELSE 'green' END AS band,
       CASE WHEN g.tenure_gap > {T.band_gap_red} THEN 'red' WHEN g.tenure_gap > {T.band_gap_yellow} THEN 'yellow' ELSE 'green' END AS gap_band,
       {_BAR.format(p="d.female_pct")} AS bar
FROM depts d LEFT JOIN gaps g ON d.org_id = g.org_id AND d.department = g.department
UNION ALL
SELECT org_id, 'level', level_name, female_pct,
       CASE WHEN female_pct < {T.band_level_red} THEN 'red' WHEN female_pct < {T.band_level_yellow} THEN 'yellow' ELSE 'green' END,
       NULL, {_BAR.format(p="female_pct")}
FROM levels
"""

ORG_AUDIT_ROLLUP_SQL = f"""
WITH {_ALL_F},
cnt AS (SELECT org_id, count(*) FILTER (WHERE severity = 'HIGH') AS high,
               count(*) FILTER (WHERE severity = 'MEDIUM') AS medium, count(*) AS total
        FROM findings GROUP BY org_id),
orgs AS (SELECT DISTINCT org_id FROM staff),
j AS (SELECT o.org_id, coalesce(high, 0) AS high, coalesce(medium, 0) AS medium, coalesce(total, 0) AS total
      FROM orgs o LEFT JOIN cnt c USING (org_id))
SELECT *, row_number() OVER (ORDER BY high DESC, total DESC, org_id)::INTEGER AS rank FROM j
"""

REQUIRE_COLUMNS_SQL = """
SELECT c AS column_name, c IN (SELECT column_name FROM (DESCRIBE staff_roster)) AS present
FROM (VALUES ('gender'), ('department'), ('job_level'), ('years_at_firm')) t(c)
"""
