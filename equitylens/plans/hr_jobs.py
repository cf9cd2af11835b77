"""HR extract jobs: cleaning, the current employee snapshot and derived tables.

The raw extract holds every field as text, with copies and re-exports. The
jobs clean it row by row, impute medians taken over all rows, and keep the
latest export per employee. ``hr_snapshot`` is the cleaned current table that
the analytics jobs read.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_RATING, GENDER_ALIASES, HR_NUMERIC, NO_FEEDBACK, VALID_RATINGS
from ..functions import sqltext as q
from ..functions.expressions import first_digit_run, parse_number, title_case, ws_strip
from ..operators import cleaning as cl
from ..sources.csv_io import csv_scan, csv_sink
from ..sources.current_rows import add_updates, current_rows
from ..sources.tables import HR_RECORDS, HR_RECORDS_SCHEMA, table_path
from ..storage import input_tag, input_version, list_dirs, output_path, path_exists

log = logging.getLogger("equitylens")


def raw_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract, read with its declared all-text schema."""
    return spark.read.schema(HR_RECORDS_SCHEMA).parquet(table_path(data_dir, HR_RECORDS))


def hr_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per employee: the row of its latest export."""
    return cl.clean_latest(raw_hr(spark, data_dir))


def shared_snapshot(spark: SparkSession, data_dir: str, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """The snapshot's ``cols`` from a table stored once for each version of the raw extract.

    Jobs with several branches would otherwise repeat the snapshot's shuffle in
    each. The first such job writes the snapshot, later ones read their columns of it
    until the files of the extract change.
    """
    path = output_path(spark, "hr_snapshot", input_version(spark, table_path(data_dir, HR_RECORDS)))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        hr_snapshot(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*cols)


@dataclass
class JobReport:
    table: DataFrame
    rows_in: int
    rows_out: int

    @property
    def dropped(self) -> int:
        return self.rows_in - self.rows_out


def write_report(spark: SparkSession, report: JobReport, path: str, name: str) -> None:
    """Store and log how many rows a de-duplicating job read, kept and dropped."""
    spark.createDataFrame(
        [(name, report.rows_in, report.rows_out, report.dropped)], "job string, rows_in long, rows_out long, dropped long"
    ).write.mode("overwrite").json(path)
    log.info("%s: %d rows in, %d rows out, %d duplicate rows dropped", name, report.rows_in, report.rows_out, report.dropped)


def run_dedup(spark: SparkSession, raw: DataFrame, rows: DataFrame, out_path: str, name: str) -> JobReport:
    """Write ``rows`` over ``out_path`` and report the rows dropped from ``raw`` next to it."""
    rows.write.mode("overwrite").parquet(out_path)
    table = spark.read.parquet(out_path)
    report = JobReport(table, raw.count(), table.count())
    write_report(spark, report, out_path.rstrip("/") + "_report", name)
    return report


def run_clean_hr(raw: DataFrame, out_path: str) -> JobReport:
    """Clean ``raw``, write the distinct cleaned rows over ``out_path``, report the copies dropped."""
    return run_dedup(raw.sparkSession, raw, cl.clean_hr(raw).distinct(), out_path, "clean_hr_extract")


# ---------------------------------------------------------------------------
# Column-level jobs: one row per distinct raw value and what it becomes.


def _by_raw(raw: DataFrame, col: str, raw_name: str) -> DataFrame:
    return raw.groupBy(F.col(col).alias(raw_name)).agg(F.count(F.lit(1)).alias("rows"))


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender spellings and the cleaned value each maps to, with row counts."""
    g = _by_raw(raw_hr(spark, data_dir), "gender", "raw_gender")
    return g.select("raw_gender", cl.gender_expr("raw_gender").alias("gender"), "rows")


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw province names and their stripped, title-cased form, with row counts."""
    g = _by_raw(raw_hr(spark, data_dir), "state_of_origin", "raw_state")
    return g.select("raw_state", title_case(ws_strip("raw_state")).alias("state"), "rows")


def enforce_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings and the valid rating each becomes, with row counts."""
    g = _by_raw(raw_hr(spark, data_dir), "performance_score", "raw_rating")
    return g.select("raw_rating", cl.rating_expr("raw_rating").alias("rating"), "rows")


def extract_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw job levels and their numeric level, with row counts."""
    g = _by_raw(raw_hr(spark, data_dir), "job_level", "raw_level")
    return g.select("raw_level", first_digit_run("raw_level").alias("level"), "rows")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numeric texts per column and the number each parses to, with row counts."""
    raw = raw_hr(spark, data_dir)
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in HR_NUMERIC])).alias("kv")
    ).select("kv.column_name", "kv.raw_value")
    g = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("column_name", "raw_value", parse_number("raw_value").alias("value"), "rows")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each numeric column over all rows and how many rows it fills."""
    parsed = cl.coerce_numeric(raw_hr(spark, data_dir).select(*HR_NUMERIC))
    return cl.median_table(parsed)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians for very large extracts; the fill counts stay exact."""
    parsed = cl.coerce_numeric(raw_hr(spark, data_dir).select(*HR_NUMERIC))
    return cl.median_table(parsed, approx=True)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing feedback filled with the no-feedback marker, every row kept."""
    raw = raw_hr(spark, data_dir).select("employee_id", "exported_at", "feedback_text")
    return cl.fill_constant(raw)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, stored type and NULL count of every column of the raw extract."""
    raw = raw_hr(spark, data_dir)
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns]
    )
    types = dict(spark.read.parquet(table_path(data_dir, HR_RECORDS)).dtypes)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(c).alias("nulls"))
                for c in raw.columns
            ]
        )
    ).alias("kv")
    return counts.select("_rows", stacked).select(
        "kv.column_name", "kv.data_type", F.col("_rows").alias("rows"), F.col("kv.nulls").cast("bigint").alias("nulls")
    )


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract with exact copies removed; logs how many rows went."""
    raw = raw_hr(spark, data_dir)
    path = output_path(spark, "drop_duplicates", input_tag(data_dir))
    return run_dedup(spark, raw, raw.dropDuplicates(), path, "drop_duplicates").table


def clean_hr_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, typed HR table, written over its earlier output."""
    raw = raw_hr(spark, data_dir)
    return run_clean_hr(raw, output_path(spark, "clean_hr_extract", input_tag(data_dir))).table


def current_employee_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest cleaned row per employee over all extracts that the stored table has taken in.

    Each version of the extract is taken in once. A row gives way only to one with a later export.
    """
    snapshot = hr_snapshot(spark, data_dir)
    path = output_path(spark, "current_employee", input_tag(data_dir))
    version = input_version(spark, table_path(data_dir, HR_RECORDS))
    taken = sorted(name.removeprefix("batch=") for name in list_dirs(spark, path))
    if not any(name.endswith(version) for name in taken if path_exists(spark, f"{path}/batch={name}/_SUCCESS")):
        add_updates(snapshot, path, f"{len(taken):09d}-{version}")
    return current_rows(spark, path, snapshot.schema)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees with department, job level and exit status all present."""
    return cl.drop_incomplete(hr_snapshot(spark, data_dir))


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard segment: any department, women and non-binary staff, still active."""
    return cl.filter_segment(
        hr_snapshot(spark, data_dir), department="All", gender=["Female", "Non-binary"], exit_status="Active"
    )


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit status as the 0/1 attrition target; other statuses dropped."""
    return cl.encode_target(hr_snapshot(spark, data_dir)).select("employee_id", "target")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned distinct rows with the seeded 1..5 score in place of the text rating."""
    return cl.seeded_score(cl.clean_hr(raw_hr(spark, data_dir)).distinct())


def promotion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with the seeded promotion label, likelier for high scores after two years."""
    favoured = (F.col("performance_score") >= 4) & (F.col("tenure_years") > 2)
    return cl.seeded_label(scored_rows(spark, data_dir), favoured)


def fill_performance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a seeded uniform score 1..5 per employee, written as a new table.

    The table is derived from the raw extract in one plan and written to its
    own path, never over its input.
    """
    path = output_path(spark, "scored_hr", input_tag(data_dir))
    scored_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_promotion_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with a seeded 0/1 promotion label, written as the promotion table."""
    path = output_path(spark, "promotion_table", input_tag(data_dir))
    promotion_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw extract as CSV and read it back with the declared schema."""
    path = output_path(spark, "hr_records_csv", input_tag(data_dir))
    csv_sink(raw_hr(spark, data_dir), path)
    return csv_scan(spark, path, HR_RECORDS_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _gender_sql(c: str) -> str:
    cases = " ".join(f"WHEN {q.lit(k)} THEN {q.lit(v)}" for k, v in GENDER_ALIASES.items())
    return f"coalesce(CASE lower({q.strip(c)}) {cases} END, {c})"


def _title_sql(c: str) -> str:
    runs = f"regexp_extract_all({q.strip(c)}, '(\\p{{L}}+|\\P{{L}}+)')"
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform({runs}, lambda x: upper(x[1]) || lower(x[2:])), '') END"


def _num_sql(c: str) -> str:
    s = q.strip(c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END"


def _rating_sql(c: str) -> str:
    allowed = ", ".join(q.lit(v) for v in VALID_RATINGS)
    return f"CASE WHEN {c} IN ({allowed}) THEN {c} ELSE {q.lit(DEFAULT_RATING)} END"


def _level_sql(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({c}, '([0-9]+)', 1), '') AS DOUBLE)"


PARSED_CTE = f"""
parsed AS (
  SELECT employee_id, org_id, {_gender_sql('gender')} AS gender, {_num_sql('age')} AS age,
         {_title_sql('state_of_origin')} AS state_of_origin, department, {_num_sql('salary')} AS salary,
         job_level, {_rating_sql('performance_score')} AS performance_score, {_num_sql('tenure_years')} AS tenure_years,
         exit_status, coalesce(feedback_text, {q.lit(NO_FEEDBACK)}) AS feedback_text, exported_at
  FROM hr_records),
medians AS (SELECT median(age) AS m_age, median(salary) AS m_salary, median(tenure_years) AS m_tenure FROM parsed),
cleaned AS (
  SELECT employee_id, org_id, gender, coalesce(age, m_age) AS age, state_of_origin, department,
         coalesce(salary, m_salary) AS salary, job_level, performance_score,
         coalesce(tenure_years, m_tenure) AS tenure_years, exit_status, feedback_text, exported_at
  FROM parsed, medians)
"""

# The current snapshot, as a CTE named ``hr`` that other reference SQL builds on.
HR_CTE = f"""
{PARSED_CTE},
hr AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY exported_at DESC) AS rn FROM cleaned) WHERE rn = 1)
"""

NORMALIZE_GENDER_SQL = f"SELECT gender AS raw_gender, {_gender_sql('gender')} AS gender, count(*) AS rows FROM hr_records GROUP BY gender"

NORMALIZE_TITLE_SQL = f"SELECT state_of_origin AS raw_state, {_title_sql('state_of_origin')} AS state, count(*) AS rows FROM hr_records GROUP BY state_of_origin"

ENFORCE_DOMAIN_SQL = f"SELECT performance_score AS raw_rating, {_rating_sql('performance_score')} AS rating, count(*) AS rows FROM hr_records GROUP BY performance_score"

EXTRACT_LEVEL_SQL = f"SELECT job_level AS raw_level, {_level_sql('job_level')} AS level, count(*) AS rows FROM hr_records GROUP BY job_level"

COERCE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {_num_sql(c)} AS value, count(*) AS rows FROM hr_records GROUP BY {c}"
    for c in HR_NUMERIC
)

IMPUTE_MEDIAN_SQL = f"WITH {PARSED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, median({c}) AS median, count(*) FILTER (WHERE {c} IS NULL) AS filled FROM parsed"
    for c in HR_NUMERIC
)

FILL_CONSTANT_SQL = f"SELECT employee_id, exported_at, coalesce(feedback_text, {q.lit(NO_FEEDBACK)}) AS feedback_text FROM hr_records"

_HR_COLUMNS = [f.name for f in HR_RECORDS_SCHEMA.fields]
_HR_TYPES = {"employee_id": "string", "org_id": "bigint", "exported_at": "timestamp"}

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_HR_TYPES.get(c, 'string')}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM hr_records"
    for c in _HR_COLUMNS
)

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM hr_records"

CLEAN_HR_EXTRACT_SQL = f"WITH {PARSED_CTE} SELECT DISTINCT * FROM cleaned"

CURRENT_EMPLOYEE_SNAPSHOT_SQL = f"WITH {HR_CTE} SELECT * FROM hr"

DROP_INCOMPLETE_SQL = f"WITH {HR_CTE} SELECT * FROM hr WHERE department IS NOT NULL AND job_level IS NOT NULL AND exit_status IS NOT NULL"

FILTER_SEGMENT_SQL = f"WITH {HR_CTE} SELECT * FROM hr WHERE gender IN ('Female', 'Non-binary') AND exit_status = 'Active'"

ENCODE_TARGET_SQL = f"""WITH {HR_CTE}
SELECT employee_id, CASE exit_status WHEN 'Exited' THEN 1 ELSE 0 END::INTEGER AS target
FROM hr WHERE exit_status IN ('Exited', 'Active')"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM hr_records"
