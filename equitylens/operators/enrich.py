"""Language-model enrichment: triage, model calls, and parsers for the replies.

The model is a callable the user supplies (``prompt -> reply``); nothing here
talks to a hosted service by itself. Calls run in Arrow batches on the
executors, once per distinct prompt, with errors caught per row. Reply parsing
is pure Spark expressions over the stored replies, so it can be re-run, tested
and streamed without calling the model again.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    ERROR_SCORE,
    ERROR_SENTIMENT,
    ERROR_SUMMARY,
    NO_FEEDBACK,
    TRIAGE_SCORE,
    TRIAGE_SENTIMENT,
    TRIAGE_SUMMARY,
)
from ..functions import shared_files
from ..functions.expressions import ws_strip
from ..storage import materialize

#: Stands between a question and the replies to its parts.
COMBINE = "\n\nThe material was too long for one request. Combine these answers to its parts into one:\n\n"

Backend = Callable[[str], str]

FEEDBACK_SYSTEM_PROMPT = (
    "You analyse employee feedback for inclusion. Answer with three lines: "
    "Sentiment: <Positive, Neutral or Negative>, Summary: <one sentence>, Rating: <inclusion score 0-100>."
)


def is_empty_comment(c: str | Column = "feedback_text", marker: str = NO_FEEDBACK) -> Column:
    """Blank, white-space-only, NULL or the no-feedback marker in any case."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.lower(ws_strip(col))
    return col.isNull() | (s == "") | (s == F.lit(marker.lower()))


def triage_feedback(hr: DataFrame, col: str = "feedback_text") -> DataFrame:
    """Which comments need the model; empty ones get the fixed neutral result."""
    empty = is_empty_comment(col)
    return hr.select(
        "employee_id",
        (~empty).alias("needs_model"),
        F.when(empty, F.lit(TRIAGE_SENTIMENT)).alias("sentiment"),
        F.when(empty, F.lit(TRIAGE_SUMMARY)).alias("summary"),
        F.when(empty, F.lit(TRIAGE_SCORE)).cast("int").alias("score"),
    )


def _lines(c: Column) -> Column:
    """Lines of a reply split at newlines, a trailing carriage return dropped."""
    return F.transform(F.split(c, "\n"), lambda l: F.regexp_replace(l, r"\r\z", ""))


def _after_last_colon(line: Column) -> Column:
    return ws_strip(F.substring_index(line, ":", -1))


def parse_feedback_columns(reply: Column) -> dict[str, Column]:
    """Sentiment, summary, score and whether the score was read, from a labelled reply.

    A line goes to the first of sentiment, summary, rating it mentions
    (ignoring case); the last line of each kind wins, and its text is what
    follows its last colon. The score is the first run of digits of the rating
    text when it is 0..100, else 50.
    """
    lines = _lines(reply)

    def has(l, word):
        return F.lower(l).contains(word)

    sent = F.filter(lines, lambda l: has(l, "sentiment"))
    summ = F.filter(lines, lambda l: ~has(l, "sentiment") & has(l, "summary"))
    rate = F.filter(lines, lambda l: ~has(l, "sentiment") & ~has(l, "summary") & has(l, "rating"))
    def last(arr):
        return F.try_element_at(arr, F.lit(-1))

    rating_text = _after_last_colon(last(rate))
    digits = F.regexp_extract(rating_text, r"([0-9]+)", 1)
    value = F.when(digits != "", digits.try_cast("int"))
    ok = F.coalesce(value.between(0, 100), F.lit(False))
    return {
        "sentiment": F.coalesce(_after_last_colon(last(sent)), F.lit("Neutral")),
        "summary": F.coalesce(_after_last_colon(last(summ)), F.lit("")),
        "score": F.when(ok, value).otherwise(F.lit(50)).cast("int"),
        "score_parsed": ok,
    }


def parse_feedback(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """One parsed row per feedback reply with text."""
    ok = replies.where((F.col("task") == "feedback") & F.col(reply_col).isNotNull())
    cols = parse_feedback_columns(F.col(reply_col))
    return ok.select("reply_id", "employee_id", *[v.alias(k) for k, v in cols.items()])


def numbered_items(reply: Column, n: int = 3) -> Column:
    """The first ``n`` numbered items of a reply, as an array of strings.

    A stripped line starts an item when its first character is a digit and a
    dot occurs in its first three characters; the item is what follows the
    first dot. Any other line is appended to the current item after a space;
    lines before the first item are dropped.
    """
    lines = F.transform(F.split(reply, "\n"), lambda l: ws_strip(l))

    def step(acc, l):
        starts = (F.length(l) > 0) & F.substring(l, 1, 1).rlike("^[0-9]$") & (F.instr(F.substring(l, 1, 3), ".") > 0)
        item = ws_strip(F.substring(l, F.instr(l, ".") + 1, 1 << 30))
        appended = F.concat(
            F.slice(acc, 1, F.size(acc) - 1), F.array(F.concat(F.element_at(acc, F.size(acc)), F.lit(" "), l))
        )
        return F.when(starts, F.concat(acc, F.array(item))).when(F.size(acc) == 0, acc).otherwise(appended)

    items = F.aggregate(lines, F.array().cast("array<string>"), step)
    return F.slice(items, 1, n)


def parse_numbered_items(replies: DataFrame, reply_col: str = "reply", n: int = 3) -> DataFrame:
    """One row per action-plan reply and item, ``item_no`` from 1."""
    ok = replies.where((F.col("task") == "action_plan") & F.col(reply_col).isNotNull())
    return ok.select("reply_id", "org_id", F.posexplode(numbered_items(F.col(reply_col), n)).alias("pos", "item")).select(
        "reply_id", "org_id", (F.col("pos") + 1).cast("int").alias("item_no"), "item"
    )


def latest_reply(replies: DataFrame, task: str, key: Sequence[str]) -> DataFrame:
    """The reply with the greatest ``reply_id`` per key for one task (retries have larger ids)."""
    w = Window.partitionBy(*key).orderBy(F.col("reply_id").desc())
    return (
        replies.where(F.col("task") == task)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def action_plan(replies: DataFrame, n: int = 3) -> DataFrame:
    """Per employer, the first ``n`` items of its latest action-plan reply; a failed reply gives none."""
    latest = latest_reply(replies, "action_plan", ["org_id"]).where(F.col("error").isNull())
    items = parse_numbered_items(latest, n=n)
    return items.select("org_id", "item_no", "item", "reply_id")


def feedback_results(hr: DataFrame, replies: DataFrame, with_parsed: bool = False) -> DataFrame:
    """Sentiment, summary and score per employee, from triage or from the employee's latest reply.

    ``with_parsed`` adds whether the score was read from the reply or is the default, and the reply's id.
    """
    empty = is_empty_comment("feedback_text")
    staff = hr.select("employee_id", empty.alias("_empty"))
    latest = latest_reply(replies, "feedback", ["employee_id"])
    parsed = parse_feedback_columns(F.col("reply"))
    joined = staff.join(latest.select("employee_id", "reply_id", "reply", "error"), "employee_id", "left")
    has_reply = F.col("reply_id").isNotNull()
    source = (
        F.when(F.col("_empty"), "triage")
        .when(F.col("error").isNotNull(), "error")
        .when(has_reply, "model")
        .otherwise("pending")
    )

    def pick(triage, error, model):
        # A reply without text and without an error has no parsed values.
        return (
            F.when(F.col("_empty"), triage)
            .when(F.col("error").isNotNull(), error)
            .when(F.col("reply").isNotNull(), model)
        )

    return joined.select(
        "employee_id",
        source.alias("source"),
        pick(F.lit(TRIAGE_SENTIMENT), F.lit(ERROR_SENTIMENT), parsed["sentiment"]).alias("sentiment"),
        pick(F.lit(TRIAGE_SUMMARY), F.lit(ERROR_SUMMARY), parsed["summary"]).alias("summary"),
        pick(F.lit(TRIAGE_SCORE), F.lit(ERROR_SCORE), parsed["score"]).cast("int").alias("score"),
        *([parsed["score_parsed"].alias("score_parsed"), F.col("reply_id")] if with_parsed else []),
    )


def catch_up(results: DataFrame, hr: DataFrame, backend: Backend, **calls) -> DataFrame:
    """New results for the employees whose comment is pending or whose call failed.

    ``results`` comes from ``feedback_results`` with ``with_parsed``. A comment that the model has already judged for
    anyone is 'known' and takes the values of the latest such reply. Every other comment is sent once, whoever shares
    it, and becomes 'sent' or 'failed'. Replies and errors are stored before they are parsed.
    ``calls`` are options of ``llm_map``; with a log, a further run sends only what is still unanswered.
    """
    values = ("sentiment", "summary", "score")
    rows = materialize(results.join(hr.select("employee_id", "feedback_text"), "employee_id"), "feedback_results")
    known = rows.where("source = 'model'").groupBy("feedback_text").agg(F.max_by(F.struct(*values), "reply_id").alias("v")).select("feedback_text", F.lit("known").alias("source"), "v.*")
    open_rows = rows.where("source IN ('pending', 'error')").select("employee_id", "feedback_text")
    comments = open_rows.select("feedback_text").distinct()
    unknown = comments.join(known, "feedback_text", "left_anti")
    raw = materialize(llm_map(unknown, "feedback_text", backend, **calls), "feedback_replies")
    parsed, failed = parse_feedback_columns(F.col("reply")), F.col("error").isNotNull()
    errors = {"sentiment": ERROR_SENTIMENT, "summary": ERROR_SUMMARY, "score": ERROR_SCORE}
    new = raw.select("feedback_text", F.when(failed, "failed").otherwise("sent").alias("source"), *(F.when(failed, F.lit(errors[v])).otherwise(parsed[v]).alias(v) for v in values))
    answers = known.join(comments, "feedback_text", "left_semi").unionByName(new)
    return open_rows.join(answers, "feedback_text").select("employee_id", "source", "sentiment", "summary", F.col("score").cast("int").alias("score"))


def llm_map(
    df: DataFrame,
    prompt_col: str,
    backend: Callable[..., str],
    rate_per_second: float | None = None,
    partitions: int | None = None,
    log: str | None = None,
    with_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``backend`` once per distinct prompt; add ``reply`` and ``error`` per prompt.

    Distinct prompts are spread over ``partitions`` tasks, each pacing its own
    calls so the job as a whole stays near ``rate_per_second``. A failing call
    sets ``error`` and leaves ``reply`` NULL; the job goes on. The values of ``with_cols`` go to
    the backend after the prompt and are part of the result.

    ``log`` names a folder of shared storage that belongs to one model. Each reply is stored there as soon as it
    is given, and looked up before a call, so neither a retried task nor a restarted or later job sends an answered
    prompt again. Failed calls are not stored. Without a log, a retried task calls the model again.
    """
    keys = [prompt_col, *with_cols]
    prompts = df.select(*keys).where(F.col(prompt_col).isNotNull()).distinct()
    if partitions:
        prompts = prompts.repartition(partitions, prompt_col)
    per_task = None
    if rate_per_second:
        per_task = rate_per_second / max(1, partitions or prompts.rdd.getNumPartitions())
    cloudpickle.register_pickle_by_value(shared_files)
    file_system, read_file, write_file = shared_files.file_system, shared_files.read_file, shared_files.write_file

    def call(batches: Iterator) -> Iterator:
        files, folder = file_system(log) if log else (None, None)

        def answer(values: list) -> str:
            """The stored reply, or a new one, which is stored before it is used."""
            if files is None:
                return str(backend(*values))
            name = hashlib.sha256(json.dumps(values, default=str).encode()).hexdigest()
            path = f"{folder}/{name[:3]}/{name}.json"
            stored = read_file(files, path)
            if stored is not None:
                return json.loads(stored)["reply"]
            started = time.monotonic()
            reply = str(backend(*values))
            write_file(files, path, json.dumps({"prompt": values, "reply": reply}, default=str).encode())
            pause(started)
            return reply

        def pause(started: float) -> None:
            if per_task:
                time.sleep(max(0.0, 1.0 / per_task - (time.monotonic() - started)))

        for pdf in batches:
            replies, errors = [], []
            for values in pdf[keys].itertuples(index=False, name=None):
                started = time.monotonic()
                try:
                    replies.append(answer([x.item() if hasattr(x, "item") else x for x in values]))
                    errors.append(None)
                    if files is None:
                        pause(started)
                except Exception as exc:  # a failed call is data, not a failed job
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                    pause(started)
            yield pdf[keys].assign(reply=replies, error=errors)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in prompts.schema) + ", reply string, error string"
    return prompts.mapInPandas(call, schema)


def in_bodies(texts: DataFrame, by: Sequence[str], order: str, text: str, limit: int) -> DataFrame:
    """The texts of each scope in order, one per line, in as few bodies of at most ``limit`` characters as halves allow.

    Returns (by, part, body) with parts numbered in order. Texts longer than half a body are cut, never dropped. Each text's place
    is the length of what stands before it in its scope. Texts are sorted in ranges and the
    ranges' lengths added up, so a scope of any size is spread over tasks.
    """
    half = limit // 2
    pieces = F.ceil(F.greatest(F.char_length(text), F.lit(1)) / (half - 1)).cast("int")
    cut = texts.select(*by, F.col(order).alias("_o"), F.col(text).alias("_t"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("_i"))
    cut = cut.withColumn("_t", F.substring("_t", F.col("_i") * (half - 1) + 1, F.lit(half - 1))).withColumn("_size", F.char_length("_t") + 1)
    # The number tells equal keys apart, so that every text has a place of its own.
    cut = cut.withColumn("_id", F.monotonically_increasing_id())
    line = ["_o", "_i", "_id"]
    stored = materialize(cut.repartitionByRange(*by, *line).withColumn("_range", F.spark_partition_id()), "ordered_texts")
    earlier = lambda *scope: Window.partitionBy(*by, *scope).rowsBetween(Window.unboundedPreceding, -1)
    held = stored.groupBy(*by, "_range").agg(F.sum("_size").alias("_held"))
    offsets = held.select(*by, "_range", F.coalesce(F.sum("_held").over(earlier().orderBy("_range")), F.lit(0)).alias("_offset"))
    at = F.col("_offset") + F.coalesce(F.sum("_size").over(earlier("_range").orderBy(*line)), F.lit(0))
    placed = stored.join(offsets, [*by, "_range"]).withColumn("part", F.floor(at / half))
    return placed.groupBy(*by, "part").agg(ordered_join(F.col("_t"), F.struct(*line), "\n").alias("body"))


def ask_about(texts: DataFrame, by: Sequence[str], questions: dict[str, str], backend: Callable[..., str], limit: int = 12_000, order: str = "order", text: str = "text", **calls) -> DataFrame:
    """One final reply per scope to a question about all of its texts: (by, status, reply).

    ``questions`` maps the values of the last ``by`` column to what is asked; the others go to the model with
    each prompt. Texts too long for one prompt go out in several, and the
    replies are combined by further prompts until one is left. A failed call makes its own scope an 'error'
    and touches no other. So does a model whose replies are too long to combine. ``calls`` are options of ``llm_map``.
    """
    kind, rest = by[-1], list(by[:-1])
    ask = F.create_map(*(F.lit(x) for pair in questions.items() for x in pair))[F.col(kind)]
    bodies, done, before = in_bodies(texts, by, order, text, limit), [], None
    while True:
        prompt = F.concat(ask, F.lit("\n\n" if before is None else COMBINE), F.col("body"))
        prompts = materialize(bodies.select(*by, "part", prompt.alias("prompt")), "prompts")
        answers = materialize(llm_map(prompts, "prompt", backend, with_cols=rest, **calls), "replies")
        told = prompts.join(answers, ["prompt", *rest])
        counts = told.groupBy(*by).agg(F.count("*").alias("parts"), F.count("error").alias("failed"), F.any_value("reply").alias("reply"))
        if before is not None:  # replies that don't get fewer would be combined for ever
            counts = counts.join(before, list(by)).withColumn("failed", F.when((F.col("parts") > 1) & (F.col("parts") >= F.col("last")), 1).otherwise(F.col("failed")))
        counts = materialize(counts.select(*by, "parts", "failed", "reply"), "reply_counts")
        ended = counts.where("parts = 1 OR failed > 0")
        done.append(ended.select(*by, F.when(F.col("failed") > 0, "error").otherwise("ok").alias("status"), F.when(F.col("failed") == 0, F.col("reply")).alias("reply")))
        before = counts.where("parts > 1 AND failed = 0").select(*by, F.col("parts").alias("last"))
        if before.isEmpty():
            return reduce(DataFrame.unionByName, done)
        bodies = in_bodies(told.join(before, list(by), "left_semi"), by, "part", "reply", limit)


def feedback_prompt(c: str | Column = "feedback_text") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(FEEDBACK_SYSTEM_PROMPT + "\n\nFeedback: "), col)


def ordered_join(items: Column, order: Column, sep: str) -> Column:
    """Aggregate: the ``items`` of a group joined with ``sep`` in ``order``."""
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), items.alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)


def exit_feedback_digest(hr: DataFrame, n: int = 15, by: Sequence[str] = ("org_id",)) -> DataFrame:
    """Per scope, the first ``n`` non-empty comments of leavers by employee id, one per line."""
    leavers = hr.where((F.col("exit_status") == "Exited") & ~is_empty_comment("feedback_text"))
    w = Window.partitionBy(*by).orderBy("employee_id")
    top = leavers.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_comments"),
        ordered_join(F.col("feedback_text"), F.col("employee_id"), "\n").alias("comments"),
    )


def render_rows(table: DataFrame, cols: Sequence[str]) -> Column:
    """One table row as ``col=value`` pairs, NULL shown as NULL."""
    return F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL"))) for c in cols])


SENTIMENT_CLASSES = ("positive", "neutral", "negative", "mixed", "other")


def feedback_by_group(results: DataFrame, hr: DataFrame, by: Sequence[str] = ("org_id", "department")) -> DataFrame:
    """Per group: employees, model-analysed comments, sentiment shares and mean inclusion score.

    A model sentiment is classed by its letters alone, lower-cased, so markup
    such as ``**Positive**`` counts as positive; anything else is "other".
    Shares are over the model-analysed comments, the mean over those whose
    reply holds a readable score. ``results`` comes with ``score_parsed``.
    """
    letters = F.lower(F.regexp_replace(F.col("sentiment"), r"[^\p{L}]", ""))
    cls = F.when(letters.isin(*SENTIMENT_CLASSES[:-1]), letters).otherwise(F.lit("other"))
    j = results.join(hr.select("employee_id", *by), "employee_id")
    for b in by:
        j = j.where(F.col(b).isNotNull())
    model = F.col("source") == "model"
    analysed = F.count_if(model)
    return j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("employees"),
        analysed.alias("analysed"),
        *[
            (F.count_if(model & (cls == c)) * F.lit(100.0) / F.nullif(analysed, F.lit(0))).alias(f"{c}_pct")
            for c in SENTIMENT_CLASSES
        ],
        F.avg(F.when(model & F.col("score_parsed"), F.col("score"))).alias("mean_score"),
    )
