"""Finer breakdowns of the audit: by office, by job level and by tenure band.

The same operators as the employer-level jobs, run with a finer scope or key,
so one employer's offices, levels or tenure bands cannot hide each other's gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext as q
from ..operators import enrich as en
from ..operators import profiling as pf
from ..operators import scores as sc
from ..sources.tables import JOB_LADDER, STAFF_ROSTER, read_table
from .feedback_jobs import FEEDBACK_ANALYSIS_SQL, PARSE_FEEDBACK_SQL, replies
from .hr_analytics import eligible_reviews
from .hr_jobs import CURRENT_EMPLOYEE_SNAPSHOT_SQL, HR_CTE, hr_snapshot, shared_snapshot
from .staff_audit import DEPARTMENT_REPRESENTATION_SQL, LEVEL_REPRESENTATION_SQL, StaffAudit

OFFICE_SCOPE = ("org_id", "office")


def office_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All audit findings per employer and office, numbered in report order within each office."""
    audit = StaffAudit(read_table(spark, data_dir, STAFF_ROSTER), read_table(spark, data_dir, JOB_LADDER), by=OFFICE_SCOPE)
    return audit.findings()


def pay_gap_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and job level: male and female mean salary, their gap and a flag."""
    return sc.pay_gap_by_department(hr_snapshot(spark, data_dir), key="job_level")


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: how much of the gender pay gap remains at equal department, job level and tenure."""
    return sc.adjusted_pay_gap(pf.with_level(hr_snapshot(spark, data_dir)))


def attrition_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer, tenure band and gender: employees counted, leavers and exit rate."""
    return sc.exit_rate_by_band(hr_snapshot(spark, data_dir))


def feedback_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and department: sentiment shares and mean inclusion score of analysed feedback."""
    hr = shared_snapshot(spark, data_dir, ("employee_id", "org_id", "department", "feedback_text"))
    return en.feedback_by_group(en.feedback_results(hr, replies(spark, data_dir), with_parsed=True), hr)


def feedback_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and job level: sentiment shares and mean inclusion score of analysed feedback."""
    hr = shared_snapshot(spark, data_dir, ("employee_id", "org_id", "job_level", "feedback_text"))
    return en.feedback_by_group(en.feedback_results(hr, replies(spark, data_dir), with_parsed=True), hr, by=("org_id", "job_level"))


#: Percent of women aimed at: in every department, and at single levels of the ladder.
DEPARTMENT_TARGET = 40
LEVEL_TARGETS = {"Manager": 50, "Director": 40}


def target_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women that each employer lacks to reach its representation targets.

    ``shortfall`` counts staff who would have to be women instead, ``hires``
    additional women with nobody leaving. Both compare exact counts, so a rounded percentage never decides.
    """
    audit = StaffAudit.load(spark, data_dir)
    departments = audit.departments().select("org_id", F.lit("department").alias("scope"), F.col("department").alias("name"), F.lit(DEPARTMENT_TARGET).alias("target"), "female", "total")
    target = F.when(F.lit(False), 0)
    for level, percent in LEVEL_TARGETS.items():
        target = target.when(F.col("level_name") == level, percent)
    levels = audit.levels().select("org_id", F.lit("level").alias("scope"), F.col("level_name").alias("name"), target.alias("target"), "female", "total").where("target IS NOT NULL")
    missing = F.greatest(F.col("target") * F.col("total") - F.lit(100) * F.col("female"), F.lit(0).cast("long"))
    up = lambda by: ((missing + by - 1) / by).cast("long")
    return departments.unionByName(levels).withColumns({"shortfall": up(F.lit(100)), "hires": up(F.lit(100) - F.col("target"))})


def promotion_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and cycle: men's promotion rate minus women's, overall and at equal rating and tenure.

    ``like_gap`` weighs each pair of rating and tenure that has both women and
    men by its number of women; ``compared`` counts those. Positive gaps favour men.
    """
    staff = shared_snapshot(spark, data_dir, ("employee_id", "gender", "tenure_years")).where(F.col("gender").isin("Female", "Male"))
    decided = eligible_reviews(spark, data_dir).join(staff, "employee_id")
    of = lambda gender, value: F.sum(F.when(F.col("gender") == gender, value).otherwise(0))
    counts = {"women": of("Female", 1), "men": of("Male", 1), "women_up": of("Female", F.col("eligible")), "men_up": of("Male", F.col("eligible"))}
    like = decided.groupBy("org_id", "cycle", "rating_score", "tenure_years").agg(*(c.alias(name) for name, c in counts.items()))
    both = (F.col("women") > 0) & (F.col("men") > 0)
    difference = F.try_divide("men_up", "men") - F.try_divide("women_up", "women")
    total = like.groupBy("org_id", "cycle").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.sum(F.when(both, F.col("women")).otherwise(0)).alias("compared"), F.sum(F.when(both, difference * F.col("women"))).alias("weighted"),
    )
    rates = {"women_rate": F.try_divide("women_up", "women"), "men_rate": F.try_divide("men_up", "men")}
    return total.withColumns(rates).select(
        "org_id", "cycle", "women", "men", "women_rate", "men_rate", (F.col("men_rate") - F.col("women_rate")).alias("raw_gap"), "compared", F.try_divide("weighted", "compared").alias("like_gap")
    )


PAY_GAP_BY_LEVEL_SQL = f"""WITH {HR_CTE},
a AS (SELECT org_id, job_level, avg(salary) FILTER (WHERE gender = 'Male') AS m, avg(salary) FILTER (WHERE gender = 'Female') AS f
      FROM hr WHERE job_level IS NOT NULL GROUP BY ALL)
SELECT org_id, job_level, round_even(coalesce(m, 0), 0)::BIGINT AS male_mean, round_even(coalesce(f, 0), 0)::BIGINT AS female_mean,
       round_even(abs(coalesce(m, 0) - coalesce(f, 0)), 0)::BIGINT AS gap, abs(coalesce(m, 0) - coalesce(f, 0)) > 100000 AS flagged,
       m IS NOT NULL AND f IS NOT NULL AS both_present
FROM a
"""

ATTRITION_BY_TENURE_BAND_SQL = f"""WITH {HR_CTE},
b AS (SELECT org_id, gender, exit_status,
             CASE WHEN tenure_years < 2 THEN '0-2' WHEN tenure_years < 5 THEN '2-5' WHEN tenure_years < 10 THEN '5-10' ELSE '10+' END AS tenure_band
      FROM hr WHERE exit_status IN ('Active', 'Exited') AND gender IS NOT NULL AND tenure_years IS NOT NULL)
SELECT org_id, tenure_band, gender, count(*) AS n, count(*) FILTER (WHERE exit_status = 'Exited') AS exited,
       {q.r("count(*) FILTER (WHERE exit_status = 'Exited') * 100.0 / count(*)", 1)} AS exit_rate_pct
FROM b GROUP BY ALL
"""

_CLS = "CASE WHEN lower(regexp_replace(fa.sentiment, '[^\\p{L}]', '', 'g')) IN ('positive', 'neutral', 'negative', 'mixed') " \
       "THEN lower(regexp_replace(fa.sentiment, '[^\\p{L}]', '', 'g')) ELSE 'other' END"

FEEDBACK_BY_DEPARTMENT_SQL = f"""
SELECT h.org_id, h.department, count(*) AS employees, count(*) FILTER (WHERE fa.source = 'model') AS analysed,
       {", ".join(f"count(*) FILTER (WHERE fa.source = 'model' AND {_CLS} = '{c}') * 100.0 / nullif(count(*) FILTER (WHERE fa.source = 'model'), 0) AS {c}_pct" for c in ("positive", "neutral", "negative", "mixed", "other"))},
       avg(fa.score) FILTER (WHERE fa.source = 'model' AND p.score_parsed) AS mean_score
FROM ({FEEDBACK_ANALYSIS_SQL}) fa JOIN ({CURRENT_EMPLOYEE_SNAPSHOT_SQL}) h USING (employee_id)
LEFT JOIN (SELECT employee_id, max(reply_id) AS reply_id FROM model_replies WHERE task = 'feedback' GROUP BY employee_id) l USING (employee_id)
LEFT JOIN (SELECT DISTINCT reply_id, score_parsed FROM ({PARSE_FEEDBACK_SQL})) p USING (reply_id)
WHERE h.department IS NOT NULL
GROUP BY h.org_id, h.department
"""

FEEDBACK_BY_LEVEL_SQL = (
    FEEDBACK_BY_DEPARTMENT_SQL.replace("h.department", "h.job_level")
)

TARGET_SHORTFALL_SQL = f"""
WITH t AS (SELECT org_id, 'department' AS scope, department AS name, {DEPARTMENT_TARGET} AS target, female, total FROM ({DEPARTMENT_REPRESENTATION_SQL})
           UNION ALL
           SELECT org_id, 'level', level_name, CASE level_name {" ".join(f"WHEN '{k}' THEN {v}" for k, v in LEVEL_TARGETS.items())} END, female, total
           FROM ({LEVEL_REPRESENTATION_SQL}) WHERE level_name IN ({", ".join(f"'{k}'" for k in LEVEL_TARGETS)}))
SELECT *, (SELECT min(s) FROM range(0, total + 1) r(s) WHERE 100 * (female + s) >= target * total) AS shortfall,
       (SELECT min(h) FROM range(0, 2 * total + 1) r(h) WHERE 100 * (female + h) >= target * (total + h)) AS hires
FROM t
"""

PROMOTION_GENDER_GAP_SQL = f"""WITH {HR_CTE},
j AS (SELECT r.*, h.gender, h.tenure_years FROM promotion_reviews r JOIN hr h USING (employee_id)
      WHERE r.eligible IS NOT NULL AND h.gender IN ('Female', 'Male')),
p AS (SELECT org_id, cycle, count(*) FILTER (WHERE gender = 'Female') AS w,
             avg(eligible) FILTER (WHERE gender = 'Male') - avg(eligible) FILTER (WHERE gender = 'Female') AS d
      FROM j GROUP BY org_id, cycle, rating_score, tenure_years),
l AS (SELECT org_id, cycle, coalesce(sum(w) FILTER (WHERE d IS NOT NULL), 0)::BIGINT AS compared, sum(w * d) / sum(w) FILTER (WHERE d IS NOT NULL) AS like_gap
      FROM p GROUP BY org_id, cycle)
SELECT j.org_id, j.cycle, count(*) FILTER (WHERE gender = 'Female') AS women, count(*) FILTER (WHERE gender = 'Male') AS men,
       avg(eligible) FILTER (WHERE gender = 'Female') AS women_rate, avg(eligible) FILTER (WHERE gender = 'Male') AS men_rate,
       avg(eligible) FILTER (WHERE gender = 'Male') - avg(eligible) FILTER (WHERE gender = 'Female') AS raw_gap,
       any_value(compared) AS compared, any_value(like_gap) AS like_gap
FROM j JOIN l ON j.org_id = l.org_id AND j.cycle = l.cycle GROUP BY j.org_id, j.cycle
"""
