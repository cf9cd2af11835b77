"""Reports on how the workforce changed, from every export of each employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning as cl
from ..operators import history as hs
from ..sources.tables import HR_RECORDS, PROMOTION_REVIEWS, read_table, table_path
from ..storage import input_version, output_path, path_exists
from .hr_jobs import CLEAN_HR_EXTRACT_SQL, raw_hr


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each employee's cleaned record with the period in which it held, stored once per version of the extract."""
    path = output_path(spark, "employee_history", input_version(spark, table_path(data_dir, HR_RECORDS)))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        hs.periods(cl.clean_hr(raw_hr(spark, data_dir)).distinct()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarterly_equity_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, employer and gender: representation, newcomers, exits and promotion rate."""
    rows = cl.parse_hr(raw_hr(spark, data_dir)).select("employee_id", "org_id", "gender", "exit_status", "exported_at")
    return hs.equity_by_quarter(rows, read_table(spark, data_dir, PROMOTION_REVIEWS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VALUES = "org_id, gender, age, state_of_origin, department, salary, job_level, performance_score, tenure_years, exit_status, feedback_text"

EMPLOYEE_HISTORY_SQL = f"""WITH c AS ({CLEAN_HR_EXTRACT_SQL}),
r AS (SELECT *, row({_VALUES}) AS v, lag(row({_VALUES})) OVER w AS before, row_number() OVER w AS n FROM c WINDOW w AS (PARTITION BY employee_id ORDER BY exported_at)),
s AS (SELECT * FROM r WHERE n = 1 OR v::VARCHAR IS DISTINCT FROM before::VARCHAR)
SELECT employee_id, (row_number() OVER w)::INTEGER AS version, {_VALUES}, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY employee_id ORDER BY exported_at)
"""

# States are looked up for every employee and quarter, without carrying anything forward.
QUARTERLY_EQUITY_DASHBOARD_SQL = f"""WITH c AS ({CLEAN_HR_EXTRACT_SQL}),
q AS (SELECT quarter, row_number() OVER (ORDER BY quarter) AS no FROM (SELECT DISTINCT date_trunc('quarter', exported_at)::DATE AS quarter FROM c)),
s AS (SELECT q.quarter, q.no, employee_id, arg_max(row(org_id, gender, exit_status), exported_at) AS v, min(exported_at) AS first_export
      FROM q JOIN c ON date_trunc('quarter', exported_at) <= q.quarter GROUP BY ALL),
t AS (SELECT quarter, no, employee_id, v[1] AS org_id, v[2] AS gender, coalesce(v[3] = 'Exited', false) AS gone,
             date_trunc('quarter', first_export)::DATE = quarter AS newcomer FROM s),
u AS (SELECT t.*, t.gone AND NOT coalesce(p.gone, false) AS left_now FROM t LEFT JOIN t p ON p.employee_id = t.employee_id AND p.no = t.no - 1),
r AS (SELECT employee_id, date_trunc('quarter', reviewed_at)::DATE AS quarter, count(*) AS n, count(*) FILTER (WHERE eligible = 1) AS yes
      FROM promotion_reviews WHERE eligible IS NOT NULL GROUP BY ALL),
g AS (SELECT quarter, org_id, gender, count(*) FILTER (WHERE NOT gone) AS headcount, count(*) FILTER (WHERE newcomer) AS first_seen,
             count(*) FILTER (WHERE left_now) AS exits, coalesce(sum(r.n), 0)::BIGINT AS reviews, coalesce(sum(r.yes), 0) AS yes
      FROM u LEFT JOIN r USING (employee_id, quarter) GROUP BY ALL)
SELECT quarter, org_id, gender, headcount, 100.0::DOUBLE * headcount / nullif(sum(headcount) OVER (PARTITION BY quarter, org_id), 0) AS share_pct, first_seen, exits,
       100.0::DOUBLE * exits / nullif(headcount + exits, 0) AS exit_pct, reviews, 100.0::DOUBLE * yes / nullif(reviews, 0) AS promoted_pct FROM g
"""
