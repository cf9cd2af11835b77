"""Feedback and action-plan jobs over employee comments and language-model replies.

Replies are stored rows (``model_replies``), so parsing is repeatable and
never calls the model again. When a user configures a model, the jobs send one
prompt per distinct comment or per employer through ``enrich.llm_map``, store
the raw replies first, and parse the stored rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ERROR_SCORE, ERROR_SENTIMENT, ERROR_SUMMARY, HR_NUMERIC, NO_FEEDBACK, TRIAGE_SCORE, TRIAGE_SENTIMENT, TRIAGE_SUMMARY
from ..functions import sqltext as q
from ..operators import enrich as en
from ..operators import profiling as pf
from ..operators import themes as th
from ..sources.tables import HR_RECORDS, MODEL_REPLIES, read_table, table_path
from ..storage import input_tag, input_version, materialize, output_path, path_exists
from .hr_jobs import HR_CTE, hr_snapshot, shared_snapshot


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_REPLIES)


def triage_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which employee comments need the model; empty ones get a fixed neutral result."""
    return en.triage_feedback(hr_snapshot(spark, data_dir))


def parse_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment, summary and inclusion score parsed from each successful feedback reply."""
    return en.parse_feedback(replies(spark, data_dir))


def parse_numbered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three numbered items of each action-plan reply."""
    return en.parse_numbered_items(replies(spark, data_dir))


def _next_ids(stored: DataFrame, key: str) -> Column:
    """Ids above every stored one, so that new replies win over those they repeat."""
    last = stored.agg(F.coalesce(F.max("reply_id"), F.lit(0))).scalar()
    return last + F.lit(1) + F.pmod(F.xxhash64(key), F.lit(1 << 40))


def action_plan(spark: SparkSession, data_dir: str, backend: en.Backend | None = None) -> DataFrame:
    """Per employer, the three actions of its latest plan reply; none after a failed call.

    With a ``backend`` the job first sends one prompt per employer (the
    action context) and stores the replies; without one it reads the stored
    replies, so an audit without a configured model still completes.
    """
    stored = replies(spark, data_dir)
    if backend is not None:
        from .retrieval_jobs import action_context

        prompts = action_context(spark, data_dir)
        answered = en.llm_map(prompts, "prompt", backend)
        new = prompts.join(answered, "prompt").select(
            _next_ids(stored, "org_id").alias("reply_id"), "org_id", F.lit(None).cast("string").alias("employee_id"),
            F.lit("action_plan").alias("task"), "reply", "error", F.current_timestamp().alias("received_at"),
        )
        path = output_path(spark, "action_plan_replies", input_tag(data_dir))
        new.write.mode("overwrite").parquet(path)
        stored = stored.unionByName(spark.read.parquet(path))
    return en.action_plan(stored)


def feedback_analysis(spark: SparkSession, data_dir: str, backend: en.Backend | None = None, rate_per_second: float | None = None) -> DataFrame:
    """Feedback table per employee from triage, the model's latest reply, or pending.

    With a ``backend``, each distinct non-empty comment is sent once at the
    configured rate and the raw replies are stored before parsing; otherwise
    the stored ``model_replies`` are the model's answers. The result is
    written as the feedback table.
    """
    hr = hr_snapshot(spark, data_dir)
    stored = replies(spark, data_dir)
    tag = input_tag(data_dir)
    if backend is not None:
        todo = hr.where(~en.is_empty_comment("feedback_text")).select("employee_id", "org_id", en.feedback_prompt().alias("prompt"))
        answered = en.llm_map(todo, "prompt", backend, rate_per_second)
        raw_path = output_path(spark, "feedback_replies", tag)
        answered.write.mode("overwrite").parquet(raw_path)
        fresh = todo.join(spark.read.parquet(raw_path), "prompt").select(
            _next_ids(stored, "employee_id").alias("reply_id"),
            "org_id", "employee_id", F.lit("feedback").alias("task"), "reply", "error",
            F.current_timestamp().alias("received_at"),
        )
        stored = stored.unionByName(fresh)
    path = output_path(spark, "feedback_table", tag)
    en.feedback_results(hr, stored).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feedback_catch_up(spark: SparkSession, data_dir: str, model: en.Backend, model_name: str, rate_per_second: float | None = None, partitions: int | None = None) -> DataFrame:
    """Complete the feedback analysis: results for every comment that has no usable reply yet.

    ``model`` gets each such comment once. Its replies are stored under ``model_name``, so a job that was stopped
    or is run again sends only comments that are still unanswered. The feedback table with these
    results filled in is written as ``completed_feedback``; this returns the filled rows.
    """
    hr = shared_snapshot(spark, data_dir, ("employee_id", "feedback_text"))
    results = en.feedback_results(hr, replies(spark, data_dir), with_parsed=True)
    log = output_path(spark, "answered_prompts", model_name)
    filled = materialize(en.catch_up(results, hr, model, log=log, rate_per_second=rate_per_second, partitions=partitions), "feedback_caught_up")
    table = results.select(*filled.columns).where("source NOT IN ('pending', 'error')").unionByName(filled)
    table.write.mode("overwrite").parquet(output_path(spark, "completed_feedback", input_tag(data_dir)))
    return filled


def exit_feedback_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer, the first fifteen comments of leavers joined into one prompt body."""
    return en.exit_feedback_digest(hr_snapshot(spark, data_dir))


EXEC_SUMMARY_TEMPLATE = "Write an executive summary of this workforce from its summary statistics:\n"
BIAS_TEMPLATE = "Explain any pay or progression bias visible in this profile by gender:\n"
QUESTION_TEMPLATE = "Using these employee records, answer the user's question:\n"


def table_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small result tables rendered into prompts for a summary, a bias explanation and a question.

    Each table is already small (one row per column, per gender, or ten
    rows), so it is rendered row by row and joined in a fixed order.
    """
    hr = shared_snapshot(
        spark, data_dir, ("employee_id", "gender", "age", "salary", "tenure_years", "department", "job_level", "exit_status")
    )
    stats = pf.describe_all(hr, ("age", "salary", "tenure_years"), ("gender", "department", "exit_status"))
    prof = pf.group_profile(hr, "gender", {"mean_salary": "salary", "mean_tenure": "tenure_years", "mean_age": "age"})
    first = pf.preview(hr, 10, ["employee_id"], ["employee_id", "gender", "department", "job_level", "salary", "exit_status"])

    def prompt(table: DataFrame, purpose: str, template: str, order: str) -> DataFrame:
        cols = table.columns
        rows = table.select(F.col(order).alias("_o"), en.render_rows(table, cols).alias("_line"))
        return rows.agg(
            F.count(F.lit(1)).cast("int").alias("n_rows"), en.ordered_join(F.col("_line"), F.col("_o"), "\n").alias("_body")
        ).select(F.lit(purpose).alias("purpose"), F.concat(F.lit(template), F.col("_body")).alias("prompt"), "n_rows")

    return (
        prompt(stats, "executive_summary", EXEC_SUMMARY_TEMPLATE, "column_name")
        .unionByName(prompt(prof, "bias_explanation", BIAS_TEMPLATE, "gender"))
        .unionByName(prompt(first, "question", QUESTION_TEMPLATE, "employee_id"))
    )


BRIEFING_QUESTIONS = {
    "summary": "Write five summary points and two recommended actions for the management from these workforce statistics:",
    "promotion": "Do these mean salaries and years of service per gender suggest a bias in promotions? Say which patterns point to it:",
    "leavers": "Read what leavers wrote. Name their top three concerns, describe the tone and suggest what HR should do:",
}


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The theme of each employee's comment, named by its typical words.

    The fitted themes, their names and what each employer's leavers and women raise most
    (``feedback_theme_shares``) are stored once per version of the extract.
    """
    return spark.read.parquet(f"{_stored_themes(spark, data_dir)}/employees").select("employee_id", "theme", "keywords")


def feedback_theme_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and theme: comments, and the shares of them that leavers and women wrote."""
    return spark.read.parquet(f"{_stored_themes(spark, data_dir)}/shares")


def themes_of_new_comments(spark: SparkSession, data_dir: str, hr: DataFrame) -> DataFrame:
    """``hr`` rows whose comment says something, with the theme it has among those fitted on the stored extract."""
    path = _stored_themes(spark, data_dir)
    if not path_exists(spark, f"{path}/model"):
        raise ValueError("the extract has no comments to learn themes from")
    return th.apply_themes(th.with_words(hr), PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/names")).drop("words")


def _stored_themes(spark: SparkSession, data_dir: str) -> str:
    path = output_path(spark, "feedback_themes", input_version(spark, table_path(data_dir, HR_RECORDS)))
    if not path_exists(spark, f"{path}/shares/_SUCCESS"):
        hr = shared_snapshot(spark, data_dir, ("employee_id", "org_id", "gender", "exit_status", "feedback_text"))
        comments = th.with_words(hr).drop("feedback_text")
        model = th.fit_themes(comments)
        if model is None:
            themed = comments.select("*", F.lit(0).alias("theme"), F.array().cast("array<string>").alias("keywords"))
        else:
            model.write().overwrite().save(f"{path}/model")
            clustered = materialize(model.transform(comments).drop("counts", "weighted"), "clustered_comments")
            th.name_themes(clustered).write.mode("overwrite").parquet(f"{path}/names")
            themed = clustered.join(F.broadcast(spark.read.parquet(f"{path}/names")), "cluster")
        themed.select(*hr.drop("feedback_text").columns, "theme", "keywords").write.mode("overwrite").parquet(f"{path}/employees")
        th.theme_shares(spark.read.parquet(f"{path}/employees")).write.mode("overwrite").parquet(f"{path}/shares")
    return path


def briefing_material(hr: DataFrame) -> DataFrame:
    """The lines that each report is written from: (org_id, report, order, text, rows), rows being those they stand for."""
    stats = pf.describe_all(hr, HR_NUMERIC, ("gender", "state_of_origin", "department", "job_level", "performance_score", "exit_status"), by=["org_id"])
    staff = hr.groupBy("org_id").agg(F.count("*").alias("rows"))
    # A number of rows is carried by the first line of its report alone, so that they add up.
    first = F.row_number().over(Window.partitionBy("org_id").orderBy("order")) == 1
    summary = stats.select("org_id", F.col("column_name").alias("order"), en.render_rows(stats, stats.columns[1:]).alias("text")).join(staff, "org_id")
    summary = summary.withColumn("rows", F.when(first, F.col("rows")).otherwise(0))
    means = pf.group_profile(hr, ["org_id", "gender"], {"mean_salary": "salary", "mean_tenure_years": "tenure_years"})
    promotion = means.select("org_id", F.col("gender").alias("order"), en.render_rows(means, means.columns[1:]).alias("text"), F.col("n").alias("rows"))
    leavers = hr.where((F.col("exit_status") == "Exited") & ~en.is_empty_comment("feedback_text"))
    comments = leavers.select("org_id", F.col("employee_id").alias("order"), F.col("feedback_text").alias("text"), F.lit(1).alias("rows"))
    parts = [d.select("org_id", F.lit(name).alias("report"), "order", "text", F.col("rows").cast("long").alias("rows")) for name, d in (("summary", summary), ("promotion", promotion), ("leavers", comments))]
    return reduce(DataFrame.unionByName, parts)


def employer_briefings(spark: SparkSession, data_dir: str, model: Callable[[str, int], str], model_name: str, limit: int = 12_000, rate_per_second: float | None = None, partitions: int | None = None) -> DataFrame:
    """Reports that a language model writes for each employer: on its statistics, on men's and women's means, on leavers' comments.

    ``model`` gets each prompt with the employer's id. Its replies are stored under ``model_name``, so that the
    job can be stopped and run again without sending an answered prompt twice. A prompt holds up to ``limit`` characters of material.
    """
    columns = ("employee_id", "org_id", *HR_NUMERIC, "gender", "state_of_origin", "department", "job_level", "performance_score", "exit_status", "feedback_text")
    material = materialize(briefing_material(shared_snapshot(spark, data_dir, columns)), "briefing_material")
    log = output_path(spark, "answered_prompts", model_name)
    replies = en.ask_about(material, ["org_id", "report"], BRIEFING_QUESTIONS, model, limit, log=log, rate_per_second=rate_per_second, partitions=partitions)
    rows = material.groupBy("org_id", "report").agg(F.sum("rows").alias("source_rows"))
    return rows.join(replies, ["org_id", "report"]).select("org_id", "report", "source_rows", "status", "reply")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_EMPTY = f"(feedback_text IS NULL OR lower({q.strip('feedback_text')}) IN ('', {q.lit(NO_FEEDBACK.lower())}))"

TRIAGE_FEEDBACK_SQL = f"""WITH {HR_CTE}
SELECT employee_id, NOT {_EMPTY} AS needs_model,
       CASE WHEN {_EMPTY} THEN {q.lit(TRIAGE_SENTIMENT)} END AS sentiment,
       CASE WHEN {_EMPTY} THEN {q.lit(TRIAGE_SUMMARY)} END AS summary,
       CASE WHEN {_EMPTY} THEN {TRIAGE_SCORE} END::INTEGER AS score
FROM hr
"""


def _after(l: str) -> str:
    return q.strip(f"string_split({l}, ':')[-1]")


_PARSED = f"""
fl AS (SELECT reply_id, employee_id, list_transform(string_split(reply, chr(10)), lambda l: regexp_replace(l, '\\r$', '')) AS lines
       FROM model_replies WHERE task = 'feedback' AND reply IS NOT NULL),
fk AS (SELECT reply_id, employee_id,
              list_filter(lines, lambda l: contains(lower(l), 'sentiment'))[-1] AS s_line,
              list_filter(lines, lambda l: NOT contains(lower(l), 'sentiment') AND contains(lower(l), 'summary'))[-1] AS m_line,
              list_filter(lines, lambda l: NOT contains(lower(l), 'sentiment') AND NOT contains(lower(l), 'summary') AND contains(lower(l), 'rating'))[-1] AS r_line
       FROM fl),
fv AS (SELECT reply_id, employee_id, coalesce({_after('s_line')}, 'Neutral') AS sentiment, coalesce({_after('m_line')}, '') AS summary,
              TRY_CAST(nullif(regexp_extract({_after('r_line')}, '([0-9]+)', 1), '') AS INTEGER) AS v FROM fk),
fparsed AS (SELECT reply_id, employee_id, sentiment, summary,
                  CASE WHEN v BETWEEN 0 AND 100 THEN v ELSE 50 END::INTEGER AS score,
                  coalesce(v BETWEEN 0 AND 100, false) AS score_parsed FROM fv)
"""

PARSE_FEEDBACK_SQL = f"WITH {_PARSED} SELECT * FROM fparsed"

_ITEMS = f"""
il AS (SELECT reply_id, org_id, unnest(string_split(reply, chr(10))) AS raw,
              unnest(generate_series(1, len(string_split(reply, chr(10))))) AS pos
       FROM {{src}}),
ist AS (SELECT *, {q.strip('raw')} AS line FROM il),
isf AS (SELECT *, (length(line) > 0 AND regexp_matches(line, '^[0-9]') AND contains(line[1:3], '.')) AS st FROM ist),
ig AS (SELECT *, sum(st::INTEGER) OVER (PARTITION BY reply_id ORDER BY pos) AS item_no FROM isf),
items AS (SELECT reply_id, any_value(org_id) AS org_id, item_no::INTEGER AS item_no,
                 string_agg(CASE WHEN st THEN {q.strip("substr(line, strpos(line, '.') + 1)")} ELSE line END, ' ' ORDER BY pos) AS item
          FROM ig WHERE item_no BETWEEN 1 AND 3 GROUP BY reply_id, item_no)
"""

PARSE_NUMBERED_ITEMS_SQL = "WITH " + _ITEMS.replace(
    "{src}", "model_replies WHERE task = 'action_plan' AND reply IS NOT NULL"
) + " SELECT reply_id, org_id, item_no, item FROM items"

ACTION_PLAN_SQL = """WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY reply_id DESC) AS rn
                 FROM model_replies WHERE task = 'action_plan') WHERE rn = 1 AND error IS NULL AND reply IS NOT NULL),
""" + _ITEMS.replace("{src}", "latest") + " SELECT org_id, item_no, item, reply_id FROM items"

FEEDBACK_ANALYSIS_SQL = f"""WITH {HR_CTE}, {_PARSED},
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY reply_id DESC) AS rn
                      FROM model_replies WHERE task = 'feedback') WHERE rn = 1)
SELECT h.employee_id,
       CASE WHEN {_EMPTY} THEN 'triage' WHEN lr.error IS NOT NULL THEN 'error' WHEN lr.reply_id IS NOT NULL THEN 'model' ELSE 'pending' END AS source,
       CASE WHEN {_EMPTY} THEN {q.lit(TRIAGE_SENTIMENT)} WHEN lr.error IS NOT NULL THEN {q.lit(ERROR_SENTIMENT)} ELSE p.sentiment END AS sentiment,
       CASE WHEN {_EMPTY} THEN {q.lit(TRIAGE_SUMMARY)} WHEN lr.error IS NOT NULL THEN {q.lit(ERROR_SUMMARY)} ELSE p.summary END AS summary,
       (CASE WHEN {_EMPTY} THEN {TRIAGE_SCORE} WHEN lr.error IS NOT NULL THEN {ERROR_SCORE} ELSE p.score END)::INTEGER AS score
FROM hr h LEFT JOIN lr USING (employee_id) LEFT JOIN fparsed p ON p.reply_id = lr.reply_id
"""

EXIT_FEEDBACK_DIGEST_SQL = f"""WITH {HR_CTE},
l AS (SELECT org_id, employee_id, feedback_text, row_number() OVER (PARTITION BY org_id ORDER BY employee_id) AS rn
      FROM hr WHERE exit_status = 'Exited' AND NOT {_EMPTY})
SELECT org_id, count(*)::INTEGER AS n_comments, string_agg(feedback_text, chr(10) ORDER BY employee_id) AS comments
FROM l WHERE rn <= 15 GROUP BY org_id
"""
