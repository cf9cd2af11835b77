"""Prompts sent to a model: stored answers, material in several prompts, failures that stay with their own report."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from equitylens.operators import enrich as en
from equitylens.plans import feedback_jobs, hr_jobs

SCHEMA = "org_id long, report string, order string, text string"


def counting_model(folder: str):
    """A stand-in model for the tests that leaves a file for each call."""

    def model(prompt: str, *args) -> str:
        import uuid

        with open(os.path.join(folder, uuid.uuid4().hex), "w") as file:
            file.write(prompt)
        if "boom" in prompt:
            raise TimeoutError("no answer")
        return "seen " + " ".join(sorted(w for w in prompt.split() if w.startswith("#")))

    return model


def calls(folder: str) -> list[str]:
    return [open(os.path.join(folder, name)).read() for name in os.listdir(folder)]


def test_answered_prompts_are_never_sent_again(spark):
    seen, log = tempfile.mkdtemp(prefix="calls-"), tempfile.mkdtemp(prefix="log-")
    df = spark.createDataFrame([("#a", 1), ("#a", 1), ("#a", 2), ("boom", 1), (None, 1)], "prompt string, org_id long")
    run = lambda rows: sorted(map(tuple, en.llm_map(rows, "prompt", counting_model(seen), log=log, with_cols=["org_id"]).collect()))
    first = run(df)
    assert first == [("#a", 1, "seen #a", None), ("#a", 2, "seen #a", None), ("boom", 1, None, "TimeoutError: no answer")]
    assert len(calls(seen)) == 3
    assert run(df.union(spark.createDataFrame([("#new é", 1)], df.schema))) == sorted([*first, ("#new é", 1, "seen #new", None)])
    assert sorted(calls(seen)) == ["#a", "#a", "#new é", "boom", "boom"]


def test_a_task_that_dies_half_way_does_not_ask_again(spark):
    seen, log = tempfile.mkdtemp(prefix="calls-"), tempfile.mkdtemp(prefix="log-")
    df = spark.createDataFrame([(f"#{i}",) for i in range(20)], "prompt string").coalesce(1)
    model = counting_model(seen)

    def dies(prompt: str) -> str:
        if len(os.listdir(seen)) == 12:
            raise KeyboardInterrupt
        return model(prompt)

    try:
        en.llm_map(df, "prompt", dies, log=log).collect()
    except Exception:
        pass
    assert len(calls(seen)) == 12
    assert en.llm_map(df, "prompt", model, log=log).where("reply IS NOT NULL").count() == 20
    assert len(calls(seen)) == 20 == len(set(calls(seen)))


def test_bodies_hold_everything_in_order(spark):
    """Texts made up for the test: short, empty, repeated keys, and one longer than a body."""
    texts = {1: [(f"k{i:03}", f"text {i}" * (i % 7)) for i in range(300)] + [("k999", "long " * 100)], 2: [("a", "x"), ("a", "y")], 3: [("a", "")]}
    rows = [(org, "r", k, t) for org, items in texts.items() for k, t in items]
    out = en.in_bodies(spark.createDataFrame(rows, SCHEMA).repartition(5), ["org_id", "report"], "order", "text", 100).collect()
    assert all(len(r.body) <= 100 for r in out)
    for org, items in texts.items():
        bodies = [r.body for r in sorted((r for r in out if r.org_id == org), key=lambda r: r.part)]
        joined = "".join(bodies).replace("\n", "")
        assert joined == "".join(t for _, t in items) or org == 2 and sorted(joined) == ["x", "y"]


def test_every_comment_reaches_the_model(spark):
    seen = tempfile.mkdtemp(prefix="calls-")
    rows = [(1, "leavers", f"{i:04}", f"#{i}") for i in range(500)] + [(2, "leavers", "1", "#only"), (3, "leavers", "1", "boom"), (3, "summary", "1", "#fine")]
    out = en.ask_about(spark.createDataFrame(rows, SCHEMA), ["org_id", "report"], {"leavers": "What?", "summary": "Sum up."}, counting_model(seen), limit=2500)
    got = {(r.org_id, r.report): (r.status, r.reply) for r in out.collect()}
    assert got[2, "leavers"] == ("ok", "seen #only") and got[3, "summary"] == ("ok", "seen #fine") and got[3, "leavers"] == ("error", None)
    first = [c for c in calls(seen) if en.COMBINE not in c]
    assert {w for c in first for w in c.split() if w.startswith("#")} >= {f"#{i}" for i in range(500)}
    assert len(got) == 4 and all(len(c) < 2500 + 200 for c in calls(seen))


def test_briefings_of_employers(spark, sf0001):
    def model(prompt: str, org_id: int) -> str:
        if org_id % 2 == 0:
            raise TimeoutError("no answer")
        return "Noted."

    out = {(r.org_id, r.report): r for r in feedback_jobs.employer_briefings(spark, sf0001, model, "test", limit=3000).collect()}
    hr = hr_jobs.hr_snapshot(spark, sf0001)
    left = (F.col("exit_status") == "Exited") & ~en.is_empty_comment("feedback_text")
    expected = {}
    for r in hr.groupBy("org_id").agg(F.count("*").alias("summary"), F.count("gender").alias("promotion"), F.count_if(left).alias("leavers")).collect():
        expected |= {(r.org_id, k): r[k] for k in ("summary", "promotion", "leavers") if r[k]}
    assert {k: r.source_rows for k, r in out.items()} == expected
    assert all((r.status, r.reply) == (("error", None) if org % 2 == 0 else ("ok", "Noted.")) for (org, _), r in out.items())


def test_catching_up_sends_each_open_comment_once(spark):
    """Comments and replies made up for the test."""
    seen, log = tempfile.mkdtemp(prefix="calls-"), tempfile.mkdtemp(prefix="log-")
    texts = {"a": "fine", "b": "fine", "c": "fine", "d": "new #1", "e": "new #1", "f": "boom", "g": "", "h": "Fine", "i": None, "j": "no reply yet"}
    replies = [
        (1, "a", "Sentiment: Good\nSummary: old\nRating: 10", None), (2, "b", "Sentiment: Mixed\nSummary: late\nRating: 20", None),
        (3, "c", None, "Timeout"), (4, "j", None, "Timeout"), (5, "j", None, "Timeout"),
    ]
    hr = spark.createDataFrame(list(texts.items()), "employee_id string, feedback_text string")
    stored = spark.createDataFrame(replies, "reply_id long, employee_id string, reply string, error string").withColumn("task", F.lit("feedback"))
    results = en.feedback_results(hr, stored, with_parsed=True)
    run = lambda: {r.employee_id: tuple(r)[1:] for r in en.catch_up(results, hr, counting_model(seen), log=log).collect()}
    first = run()
    assert first.keys() == set("cdefhj") and first["c"] == ("known", "Mixed", "late", 20)
    assert first["f"] == ("failed", "Error", "Could not analyze.", 0)
    assert {first[e][0] for e in "dehj"} == {"sent"} and first["d"] == first["e"]
    assert sorted(calls(seen)) == ["Fine", "boom", "new #1", "no reply yet"]
    assert run() == first and sorted(calls(seen)) == ["Fine", "boom", "boom", "new #1", "no reply yet"]
