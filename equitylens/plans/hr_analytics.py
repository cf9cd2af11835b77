"""Analytics jobs over the current employee snapshot: profiles, scores and pay gaps.

Every job reads the raw extract, keeps each employee's latest row and cleans
it (``hr_snapshot``), then aggregates. Only the columns a job uses are read
from Parquet and carried through the snapshot's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NO_FEEDBACK, STOP_WORDS
from ..functions import sqltext as q
from ..operators import profiling as pf
from ..operators import scores as sc
from ..sources.tables import PROMOTION_REVIEWS, read_table
from ..sources.csv_io import csv_scan, csv_sink
from ..storage import input_tag, output_path
from .hr_jobs import HR_CTE, hr_snapshot, shared_snapshot

NUMERIC = ("age", "salary", "tenure_years")
TEXT = ("gender", "state_of_origin", "department", "job_level", "performance_score", "exit_status")


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric and text columns of the snapshot."""
    return pf.describe_all(shared_snapshot(spark, data_dir, NUMERIC + TEXT), NUMERIC, TEXT)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per value of gender, state of origin and exit status."""
    return pf.value_counts(hr_snapshot(spark, data_dir), ["gender", "state_of_origin", "exit_status"])


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rate: percentage of employees per exit status, per employer."""
    return pf.value_shares(hr_snapshot(spark, data_dir), "exit_status", by=["org_id"])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departments present, positioned in binary order."""
    return pf.distinct_values(hr_snapshot(spark, data_dir), "department")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary by gender and by state of origin, and mean tenure by job level."""
    hr = shared_snapshot(spark, data_dir, ("gender", "state_of_origin", "job_level", "salary", "tenure_years"))
    return (
        pf.group_mean(hr, "gender", "salary", "salary_by_gender")
        .unionByName(pf.group_mean(hr, "state_of_origin", "salary", "salary_by_state"))
        .unionByName(pf.group_mean(hr, "job_level", "tenure_years", "tenure_by_level"))
    )


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary, tenure and age per gender."""
    return pf.group_profile(
        hr_snapshot(spark, data_dir), "gender", {"mean_salary": "salary", "mean_tenure": "tenure_years", "mean_age": "age"}
    )


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees by gender and performance rating."""
    return pf.crosstab_counts(hr_snapshot(spark, data_dir), "gender", "performance_score")


def crosstab_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit-status row percentages by department, state of origin and gender."""
    return pf.crosstab_pct(hr_snapshot(spark, data_dir), ["department", "state_of_origin", "gender"])


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department by gender matrix of mean salary."""
    return pf.pivot_mean(
        hr_snapshot(spark, data_dir), "department", "gender", "salary",
        {"Male": "male", "Female": "female", "Non-binary": "non_binary"},
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of salary per department and tenure per exit status."""
    hr = shared_snapshot(spark, data_dir, ("department", "salary", "exit_status", "tenure_years"))
    a = pf.box_stats(hr, "department", "salary").select(F.lit("salary_by_department").alias("grouping"), "*")
    b = pf.box_stats(hr, "exit_status", "tenure_years").select(F.lit("tenure_by_exit").alias("grouping"), "*")
    return a.unionByName(b)


def approx_salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary quartiles and exact whiskers per department, for very large tables."""
    out = pf.box_stats(hr_snapshot(spark, data_dir), "department", "salary", approx=True)
    return out.withColumnRenamed("key_value", "department")


def corr_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of salary and tenure per department."""
    return pf.corr_pair(hr_snapshot(spark, data_dir), "department", "salary", "tenure_years")


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of age, salary and tenure."""
    return pf.corr_matrix(hr_snapshot(spark, data_dir), list(NUMERIC))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent feedback words outside the stop words."""
    return pf.term_frequencies(hr_snapshot(spark, data_dir))


def ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments by mean salary ascending, with positions."""
    return pf.ranked(hr_snapshot(spark, data_dir), "department", "salary")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten employees by id."""
    return pf.preview(
        hr_snapshot(spark, data_dir), 10, ["employee_id"],
        ["employee_id", "gender", "department", "job_level", "salary", "exit_status"],
    )


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province of origin: female ratio, mean level, salary and age."""
    return pf.region_profile(hr_snapshot(spark, data_dir))


def summary_reports(hr: DataFrame) -> DataFrame:
    """The five exploratory summaries as ``(report, key_value, value)`` rows."""
    def counts(col: str, name: str) -> DataFrame:
        return hr.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(
            F.count(F.lit(1)).cast("double").alias("value")
        ).select(F.lit(name).alias("report"), "key_value", "value")

    def means(col: str, name: str) -> DataFrame:
        return hr.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(
            F.avg("salary").alias("value")
        ).select(F.lit(name).alias("report"), "key_value", "value")

    rate = pf.value_shares(hr, "exit_status").select(
        F.lit("attrition_rate").alias("report"), F.col("exit_status").alias("key_value"), F.col("pct").alias("value")
    )
    return (
        counts("gender", "gender_counts")
        .unionByName(counts("state_of_origin", "state_counts"))
        .unionByName(means("gender", "salary_by_gender"))
        .unionByName(means("state_of_origin", "salary_by_state"))
        .unionByName(rate)
    )


def eda_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five summaries, one CSV folder per report, replacing earlier output."""
    path = output_path(spark, "eda_summary", input_tag(data_dir))
    hr = shared_snapshot(spark, data_dir, ("gender", "state_of_origin", "salary", "exit_status"))
    csv_sink(summary_reports(hr), path, partition_by=["report"])
    return csv_scan(spark, path, "key_value string, value double, report string").select("report", "key_value", "value")


def gender_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: how close the male and female shares are."""
    return sc.gender_balance(hr_snapshot(spark, data_dir))


def origin_evenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: how evenly employees spread over provinces of origin."""
    return sc.origin_evenness(hr_snapshot(spark, data_dir))


def diversity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: mean of gender balance and origin evenness."""
    hr = shared_snapshot(spark, data_dir, ("org_id", "gender", "state_of_origin"))
    return sc.diversity_score(sc.gender_balance(hr), sc.origin_evenness(hr))


def equity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: score from the male-female mean salary gap."""
    return sc.equity_score(hr_snapshot(spark, data_dir))


def inclusion_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: score from the spread of tenure relative to its mean."""
    return sc.inclusion_score(hr_snapshot(spark, data_dir))


def dei_scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer scorecard, written as a report table replacing earlier output."""
    path = output_path(spark, "dei_scorecard", input_tag(data_dir))
    hr = shared_snapshot(spark, data_dir, ("org_id", "gender", "state_of_origin", "salary", "tenure_years"))
    sc.dei_scorecard(hr).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pay_gap_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer gap between gender mean salaries, with audit advice."""
    return sc.pay_gap_overall(hr_snapshot(spark, data_dir))


def pay_gap_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and department: male and female mean salary, gap and flag."""
    return sc.pay_gap_by_department(hr_snapshot(spark, data_dir))


def eligible_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROMOTION_REVIEWS).where(F.col("eligible").isNotNull())


def promotion_score_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review cycle: mean rating of the eligible over the rest."""
    return sc.promotion_score_ratio(eligible_reviews(spark, data_dir))


def reviews_with_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided reviews joined to each employee's current tenure; unmatched reviews dropped."""
    hr = hr_snapshot(spark, data_dir).select("employee_id", "tenure_years")
    return eligible_reviews(spark, data_dir).join(hr, "employee_id")


def promotion_tenure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review cycle: eligibility rate above three years of tenure minus the rate below."""
    return sc.promotion_tenure_lift(reviews_with_tenure(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments coded 0..K-1 in binary order."""
    d = pf.distinct_values(hr_snapshot(spark, data_dir), "department")
    return d.select("department", (F.col("position") - 1).cast("int").alias("code"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

W = f"WITH {HR_CTE}"

_QS = "[0.25, 0.5, 0.75]"

DESCRIBE_ALL_SQL = f"""{W},
num AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS x FROM hr" for c in NUMERIC)}),
txt AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM hr" for c in TEXT)}),
tc AS (SELECT column_name, v, count(*) AS n FROM txt WHERE v IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT column_name FROM txt)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       NULL::BIGINT AS distinct, NULL::VARCHAR AS top, NULL::BIGINT AS freq
FROM num GROUP BY column_name
UNION ALL
SELECT n.column_name, coalesce(sum(tc.n), 0), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       count(tc.v), arg_min(tc.v, (-tc.n, tc.v)), max(tc.n)
FROM names n LEFT JOIN tc ON n.column_name = tc.column_name GROUP BY n.column_name
"""

VALUE_COUNTS_SQL = f"""{W}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM hr WHERE {c} IS NOT NULL GROUP BY {c}" for c in ("gender", "state_of_origin", "exit_status"))}
"""

VALUE_SHARES_SQL = f"""{W}
SELECT org_id, exit_status, count(*) AS n, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY org_id) AS pct
FROM hr WHERE exit_status IS NOT NULL GROUP BY org_id, exit_status
"""

DISTINCT_VALUES_SQL = f"""{W}
SELECT department, row_number() OVER (ORDER BY department)::INTEGER AS position
FROM (SELECT DISTINCT department FROM hr WHERE department IS NOT NULL)
"""

GROUP_MEAN_SQL = f"""{W}
SELECT 'salary_by_gender' AS grouping, gender AS key_value, count(salary) AS n, avg(salary) AS mean FROM hr WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'salary_by_state', state_of_origin, count(salary), avg(salary) FROM hr WHERE state_of_origin IS NOT NULL GROUP BY state_of_origin
UNION ALL SELECT 'tenure_by_level', job_level, count(tenure_years), avg(tenure_years) FROM hr WHERE job_level IS NOT NULL GROUP BY job_level
"""

GROUP_PROFILE_SQL = f"""{W}
SELECT gender, count(*) AS n, avg(salary) AS mean_salary, avg(tenure_years) AS mean_tenure, avg(age) AS mean_age
FROM hr WHERE gender IS NOT NULL GROUP BY gender
"""

CROSSTAB_COUNTS_SQL = f"""{W}
SELECT gender, performance_score, count(*) AS n FROM hr
WHERE gender IS NOT NULL AND performance_score IS NOT NULL GROUP BY ALL
"""

CROSSTAB_PCT_SQL = f"""{W},
d AS ({" UNION ALL ".join(f"SELECT '{c}' AS dimension, {c} AS key_value, exit_status FROM hr" for c in ("department", "state_of_origin", "gender"))})
SELECT dimension, key_value, count(*) AS total,
       count(*) FILTER (WHERE exit_status = 'Active') * 100.0 / count(*) AS active_pct,
       count(*) FILTER (WHERE exit_status = 'Exited') * 100.0 / count(*) AS exited_pct
FROM d WHERE key_value IS NOT NULL AND exit_status IN ('Active', 'Exited') GROUP BY dimension, key_value
"""

PIVOT_MEAN_SQL = f"""{W}
SELECT department, avg(salary) FILTER (WHERE gender = 'Male') AS male, avg(salary) FILTER (WHERE gender = 'Female') AS female,
       avg(salary) FILTER (WHERE gender = 'Non-binary') AS non_binary
FROM hr WHERE department IS NOT NULL GROUP BY department
"""

_BOX = """
{name}_q AS (SELECT {key} AS key_value, count(*) AS n, quantile_cont({val}, 0.25) AS q1, quantile_cont({val}, 0.5) AS median,
                    quantile_cont({val}, 0.75) AS q3
             FROM hr WHERE {key} IS NOT NULL AND {val} IS NOT NULL GROUP BY {key}),
{name}_w AS (SELECT q.key_value, min(h.{val}) FILTER (WHERE h.{val} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
                    max(h.{val}) FILTER (WHERE h.{val} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
             FROM hr h JOIN {name}_q q ON h.{key} = q.key_value WHERE h.{val} IS NOT NULL GROUP BY q.key_value),
{name} AS (SELECT '{grouping}' AS grouping, q.key_value, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
                  (SELECT count(*) FROM hr h WHERE h.{key} = q.key_value AND h.{val} IS NOT NULL
                     AND (h.{val} < w.lower_whisker OR h.{val} > w.upper_whisker)) AS outliers
           FROM {name}_q q JOIN {name}_w w USING (key_value))
"""

BOX_STATS_SQL = f"""{W},
{_BOX.format(name="sal", key="department", val="salary", grouping="salary_by_department")},
{_BOX.format(name="ten", key="exit_status", val="tenure_years", grouping="tenure_by_exit")}
SELECT * FROM sal UNION ALL SELECT * FROM ten
"""


def _corr(x: str, y: str) -> str:
    return (
        f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
        f"THEN greatest(-1.0, least(1.0, covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})))) END"
    )


CORR_PAIR_SQL = f"""{W}
SELECT department, count(*) AS n, {_corr("salary", "tenure_years")} AS r FROM hr WHERE department IS NOT NULL GROUP BY department
"""

CORR_MATRIX_SQL = f"""{W}
{" UNION ALL ".join(f"SELECT '{a}' AS x, '{b}' AS y, {_corr(a, b)} AS r FROM hr" for a in NUMERIC for b in NUMERIC)}
"""

_STOP = ", ".join(q.lit(w) for w in STOP_WORDS)

TERM_FREQUENCIES_SQL = f"""{W},
words AS (SELECT unnest(regexp_extract_all(lower(feedback_text), '(\\p{{L}}+)', 1)) AS word FROM hr
          WHERE lower({q.strip("feedback_text")}) NOT IN ('', {q.lit(NO_FEEDBACK.lower())})),
c AS (SELECT word, count(*) AS count FROM words WHERE word NOT IN ({_STOP}) GROUP BY word),
t AS (SELECT word, count, row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank FROM c)
SELECT word, count, rank, count / max(count) OVER () AS weight FROM t WHERE rank <= 200
"""

RANKED_SQL = f"""{W}
SELECT department, count(*) AS n, avg(salary) AS mean_salary,
       row_number() OVER (ORDER BY avg(salary), department)::INTEGER AS position
FROM hr WHERE department IS NOT NULL GROUP BY department
"""

PREVIEW_SQL = f"""{W}
SELECT employee_id, gender, department, job_level, salary, exit_status FROM hr ORDER BY employee_id LIMIT 10
"""

REGION_PROFILE_SQL = f"""{W},
l AS (SELECT *, TRY_CAST(nullif(regexp_extract(job_level, '([0-9]+)', 1), '') AS DOUBLE) AS level FROM hr)
SELECT state_of_origin, count(*) AS n, count(*) FILTER (WHERE gender = 'Female') / count(*) AS female_ratio,
       avg(level) AS avg_level, avg(salary) AS avg_salary, avg(age) AS avg_age
FROM l WHERE state_of_origin IS NOT NULL AND gender IS NOT NULL AND level IS NOT NULL GROUP BY state_of_origin
"""

EDA_SUMMARY_EXPORT_SQL = f"""{W}
SELECT 'gender_counts' AS report, gender AS key_value, count(*)::DOUBLE AS value FROM hr WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'state_counts', state_of_origin, count(*) FROM hr WHERE state_of_origin IS NOT NULL GROUP BY state_of_origin
UNION ALL SELECT 'salary_by_gender', gender, avg(salary) FROM hr WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'salary_by_state', state_of_origin, avg(salary) FROM hr WHERE state_of_origin IS NOT NULL GROUP BY state_of_origin
UNION ALL SELECT 'attrition_rate', exit_status, count(*) * 100.0 / sum(count(*)) OVER () FROM hr WHERE exit_status IS NOT NULL GROUP BY exit_status
"""

_BAL = """
bal AS (SELECT org_id, (count(*) FILTER (WHERE gender = 'Male'))::DOUBLE / nullif(count(gender), 0) AS male_share,
               (count(*) FILTER (WHERE gender = 'Female'))::DOUBLE / nullif(count(gender), 0) AS female_share
        FROM hr GROUP BY org_id),
balance AS (SELECT org_id, male_share, female_share, 100 - abs(male_share - female_share) * 100 AS balance FROM bal)
"""

_EVEN = """
sc AS (SELECT org_id, state_of_origin, count(*) AS c FROM hr WHERE state_of_origin IS NOT NULL GROUP BY ALL),
sh AS (SELECT org_id, c / sum(c) OVER (PARTITION BY org_id) AS share, count(*) OVER (PARTITION BY org_id) AS k FROM sc),
even AS (SELECT org_id, any_value(k) AS states, 100 - 100 * sum(abs(share - 1.0 / k)) AS evenness FROM sh GROUP BY org_id)
"""

_DIV = f"div AS (SELECT org_id, {q.r('(balance + evenness) / 2', 2)} AS diversity FROM balance JOIN even USING (org_id))"

_EQ = f"""
eq AS (SELECT org_id, {q.r("greatest(0, 100 - abs(coalesce(m, a) - coalesce(f, a)) / nullif(a, 0) * 100)", 2)} AS equity
       FROM (SELECT org_id, avg(salary) AS a, avg(salary) FILTER (WHERE gender = 'Male') AS m,
                    avg(salary) FILTER (WHERE gender = 'Female') AS f FROM hr GROUP BY org_id))
"""

_INC = f"""
inc AS (SELECT org_id, coalesce({q.r("greatest(0, 100 - stddev_samp(tenure_years) / nullif(avg(tenure_years), 0) * 100)", 2)}, 0.0) AS inclusion
        FROM hr GROUP BY org_id)
"""

GENDER_BALANCE_SQL = f"{W}, {_BAL} SELECT * FROM balance"
ORIGIN_EVENNESS_SQL = f"{W}, {_EVEN} SELECT * FROM even"
DIVERSITY_SCORE_SQL = f"{W}, {_BAL}, {_EVEN}, {_DIV} SELECT * FROM div"
EQUITY_SCORE_SQL = f"{W}, {_EQ} SELECT * FROM eq"
INCLUSION_SCORE_SQL = f"{W}, {_INC} SELECT * FROM inc"

DEI_SCORECARD_REPORT_SQL = f"""{W}, {_BAL}, {_EVEN}, {_DIV}, {_EQ}, {_INC}
SELECT org_id, d.diversity, e.equity, i.inclusion, {q.r("(d.diversity + e.equity + i.inclusion) / 3", 2)} AS overall
FROM eq e JOIN inc i USING (org_id) LEFT JOIN div d USING (org_id)
"""

PAY_GAP_OVERALL_SQL = f"""{W},
m AS (SELECT org_id, gender, avg(salary) FILTER (WHERE gender IS NOT NULL) AS m FROM hr GROUP BY ALL),
s AS (SELECT org_id, count(gender) AS groups, max(m) - min(m) AS gap, list_sort(list(m) FILTER (WHERE m IS NOT NULL)) AS ms FROM m GROUP BY org_id)
SELECT org_id, groups, gap, CASE WHEN groups >= 2 THEN ms[2] - ms[1] END AS two_lowest_gap, coalesce(gap > 10000, false) AS advise_audit FROM s
"""

PAY_GAP_BY_DEPARTMENT_SQL = f"""{W},
a AS (SELECT org_id, department, avg(salary) FILTER (WHERE gender = 'Male') AS m, avg(salary) FILTER (WHERE gender = 'Female') AS f
      FROM hr WHERE department IS NOT NULL GROUP BY ALL)
SELECT org_id, department, round_even(coalesce(m, 0), 0)::BIGINT AS male_mean, round_even(coalesce(f, 0), 0)::BIGINT AS female_mean,
       round_even(abs(coalesce(m, 0) - coalesce(f, 0)), 0)::BIGINT AS gap, abs(coalesce(m, 0) - coalesce(f, 0)) > 100000 AS flagged,
       m IS NOT NULL AND f IS NOT NULL AS both_present
FROM a
"""

PROMOTION_SCORE_RATIO_SQL = f"""
SELECT cycle, avg(rating_score) FILTER (WHERE eligible = 1) AS mean_promoted, avg(rating_score) FILTER (WHERE eligible = 0) AS mean_other,
       {q.r("avg(rating_score) FILTER (WHERE eligible = 1) / nullif(avg(rating_score) FILTER (WHERE eligible = 0), 0)", 2)} AS ratio
FROM promotion_reviews WHERE eligible IS NOT NULL GROUP BY cycle
"""

PROMOTION_TENURE_LIFT_SQL = f"""{W},
j AS (SELECT r.cycle, r.eligible, h.tenure_years FROM promotion_reviews r JOIN hr h USING (employee_id) WHERE r.eligible IS NOT NULL)
SELECT cycle, avg(eligible) FILTER (WHERE tenure_years > 3) AS rate_long, avg(eligible) FILTER (WHERE tenure_years <= 3) AS rate_short,
       {q.r("(avg(eligible) FILTER (WHERE tenure_years > 3) - avg(eligible) FILTER (WHERE tenure_years <= 3)) * 100", 2)} AS lift
FROM j GROUP BY cycle
"""

LABEL_ENCODE_SQL = f"""{W}
SELECT department, (row_number() OVER (ORDER BY department) - 1)::INTEGER AS code
FROM (SELECT DISTINCT department FROM hr WHERE department IS NOT NULL)
"""
