"""Laws of the jobs without reference SQL: brute force, round trips and held-out checks."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitylens.functions.chunking import chunk_text
from equitylens.functions.sizing import ordered_positions
from equitylens.operators import cleaning as cl
from equitylens.plans import audit_report, hr_analytics, hr_jobs, ml_jobs
from equitylens.sources.current_rows import add_updates, current_rows
from equitylens.sources.csv_io import csv_scan, csv_sink, load_csv
from equitylens.sources.tables import HR_RECORDS_SCHEMA
from equitylens.streaming import jobs as st


def test_chunks_fit_and_cover_the_text():
    rnd = random.Random(7)
    words = ["policy", "inclusion", "leave", "pay", "equity", "mentoring"]
    texts = [
        "",
        "x" * 499,
        "x" * 500,
        "y" * 501,
        " ".join(rnd.choice(words) for _ in range(400)),
        "\n\n".join(". ".join(" ".join(rnd.choice(words) for _ in range(12)) for _ in range(5)) for _ in range(20)),
        "Line one\r\nLine two with space\n" * 60,
    ]
    for text in texts:
        chunks = chunk_text(text)
        assert all(0 < len(c) <= 500 for c in chunks)
        want = re.sub(r"\s", "", text)
        pos = 0
        for c in chunks:
            cs = re.sub(r"\s", "", c)
            # The latest occurrence starting within what is covered so far.
            i = want.rfind(cs, 0, pos + len(cs))
            assert 0 <= i <= pos
            pos = max(pos, i + len(cs))
        assert pos == len(want)
    assert chunk_text("") == [] and chunk_text(None) == []


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with awkward text.
    rows = [
        ("E1", 1, None, "", "  Port-d'argent ", 'say "hi", ok', "line1\nline2\r\n", "\t", "é😀", "NA", "null", " ", dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
        ("E1", 1, None, "", "  Port-d'argent ", 'say "hi", ok', "line1\nline2\r\n", "\t", "é😀", "NA", "null", " ", dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
        ("\\N", 2, "\\\\N", "\\", "N", " \\N", '"', '""', ",", "a\\N", "", None, dt.datetime(2025, 1, 2)),
    ]
    df = spark.createDataFrame(rows, HR_RECORDS_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_sink(df, path)
    back = csv_scan(spark, path, HR_RECORDS_SCHEMA)
    assert back.count() == 3 and back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_approx_median_within_bounds(spark, sf001):
    approx = {r.column_name: r for r in hr_jobs.approx_impute_median(spark, sf001).collect()}
    exact = {r.column_name: r for r in hr_jobs.impute_median(spark, sf001).collect()}
    parsed = cl.coerce_numeric(hr_jobs.raw_hr(spark, sf001))
    for c, r in approx.items():
        assert r.filled == exact[c].filled
        vals = parsed.where(F.col(c).isNotNull())
        n = vals.count()
        below = vals.where(F.col(c) < r.median).count()
        above = vals.where(F.col(c) > r.median).count()
        assert vals.where(F.col(c) == r.median).count() > 0
        assert below <= n / 2 + 0.001 * n and above <= n / 2 + 0.001 * n


def test_approx_box_stats_ranks(spark, sf001):
    hr = hr_jobs.hr_snapshot(spark, sf001)
    for r in hr_analytics.approx_salary_box_stats(spark, sf001).collect():
        vals = sorted(x[0] for x in hr.where(F.col("department") == r.department).select("salary").collect())
        n = len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_split_and_draws_depend_only_on_key(spark, sf001):
    a = ml_jobs.train_test_split(spark, sf001)
    b = ml_jobs.train_test_split(spark, sf001).repartition(3).sortWithinPartitions(F.rand(1))
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.19 <= share <= 0.21
    keys = spark.range(200_000).select(F.concat(F.lit("E"), F.col("id").cast("string")).alias("employee_id"))
    scores = cl.seeded_score(keys).groupBy("performance_score").count().collect()
    assert sorted(r.performance_score for r in scores) == [1, 2, 3, 4, 5]
    assert all(0.19 <= r["count"] / 200_000 <= 0.21 for r in scores)


def test_shapley_values_sum_to_prediction(spark, sf001):
    rows = ml_jobs.shapley_values(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(r.base + r.phi_rating + r.phi_tenure - r.prediction) < 1e-9


def test_region_clusters_are_a_fixed_point(spark, sf001):
    z = ml_jobs.standardize(spark, sf001).collect()
    clusters = {r.state_of_origin: r.cluster for r in ml_jobs.region_clustering(spark, sf001).collect()}
    cols = ["z_female_ratio", "z_level", "z_salary", "z_age"]
    pts = {r.state_of_origin: np.array([r[c] for c in cols]) for r in z}
    means = {c: np.mean([pts[s] for s in pts if clusters[s] == c], axis=0) for c in set(clusters.values())}
    assert len(means) == min(3, len(pts))
    for s, p in pts.items():
        own = np.linalg.norm(p - means[clusters[s]])
        assert all(own <= np.linalg.norm(p - m) + 1e-9 for m in means.values())
    firsts = sorted((min(s for s in clusters if clusters[s] == c), c) for c in means)
    assert [c for _, c in firsts] == list(range(len(means)))


def _write_parts(spark, rows, folder, name):
    spark.createDataFrame(rows, HR_RECORDS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_streaming_snapshot_keeps_latest_across_restarts_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "in")

    # Extract rows made up for the test.
    def row(emp, day, salary):
        return (emp, 1, "Male", "30", "X", "Sales", salary, "L3", "Meets Expectations", "3", "Active", None, dt.datetime(2025, 1, day))

    _write_parts(spark, [row("E1", 5, "100"), row("E2", 1, "200")], src, "p1")
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    st.stream_current_snapshot(spark, f"{src}/*/*.parquet", table, ckpt)
    # A late row (older export) and a newer row arrive after a restart.
    _write_parts(spark, [row("E1", 2, "50"), row("E2", 9, "250"), row("E3", 1, "300")], src, "p2")
    st.stream_current_snapshot(spark, f"{src}/*/*.parquet", table, ckpt)
    st.stream_current_snapshot(spark, f"{src}/*/*.parquet", table, ckpt)
    got = {r.employee_id: r.salary for r in st.current_rows(spark, table).collect()}
    assert got == {"E1": "100", "E2": "250", "E3": "300"}


def test_streaming_feedback_parse_has_no_duplicates_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-fb-")
    src = os.path.join(root, "in")
    schema = "reply_id long, org_id long, employee_id string, task string, reply string, error string, received_at timestamp"
    t = dt.datetime(2025, 1, 1)
    # Made-up model replies.
    spark.createDataFrame([(1, 1, "E1", "feedback", "Sentiment: Positive\nRating: 70", None, t)], schema).write.parquet(os.path.join(src, "a"))
    st.stream_feedback_parse(spark, f"{src}/*/*.parquet", os.path.join(root, "out"), os.path.join(root, "ck"))
    spark.createDataFrame([(2, 1, "E2", "feedback", None, "timeout", t), (3, 1, "E3", "feedback", "Summary: ok", None, t)], schema).write.parquet(os.path.join(src, "b"))
    st.stream_feedback_parse(spark, f"{src}/*/*.parquet", os.path.join(root, "out"), os.path.join(root, "ck"))
    st.stream_feedback_parse(spark, f"{src}/*/*.parquet", os.path.join(root, "out"), os.path.join(root, "ck"))
    got = sorted((r.reply_id, r.sentiment, r.score) for r in st.parsed_rows(spark, os.path.join(root, "out")).collect())
    assert got == [(1, "Positive", 70), (3, "Neutral", 50)]


def test_llm_map_calls_once_per_distinct_prompt_and_survives_errors(spark):
    df = spark.createDataFrame([("a",), ("a",), ("boom",), (None,)], "prompt string")

    def backend(prompt):
        # A stand-in model for the test.
        if prompt == "boom":
            raise RuntimeError("rate limit")
        return f"Sentiment: Positive\nRating: {len(prompt)}"

    got = {r.prompt: (r.reply, r.error) for r in en_llm(df, backend)}
    assert got["a"] == ("Sentiment: Positive\nRating: 1", None)
    assert got["boom"][0] is None and "rate limit" in got["boom"][1]
    assert len(got) == 2


def en_llm(df, backend):
    from equitylens.operators.enrich import llm_map

    return llm_map(df, "prompt", backend).collect()


def test_current_table_upsert_is_idempotent(spark, sf001):
    a = hr_jobs.current_employee_snapshot(spark, sf001)
    rows_a = a.collect()
    b = hr_jobs.current_employee_snapshot(spark, sf001)
    assert sorted(rows_a) == sorted(b.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    hr = hr_jobs.hr_snapshot(spark, sf001)
    from equitylens.operators import scores as sc

    a = sc.dei_scorecard(hr).collect()
    b = sc.dei_scorecard(hr.repartition(13, "gender")).collect()
    assert sorted(a) == sorted(b)


def test_promotion_label_shares(spark):
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = hr_jobs.promotion_rows(spark, data)
    favoured = (F.col("performance_score") >= 4) & (F.col("tenure_years") > 2)
    for r in rows.groupBy(F.coalesce(favoured, F.lit(False)).alias("fav")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("promotion_eligible").alias("share")
    ).collect():
        if r.n >= 10_000:
            assert abs(r.share - (0.7 if r.fav else 0.3)) <= 0.02


def test_ranks_of_many_keys_have_no_gaps(spark):
    df = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.uuid().alias("unused"))
    out = ordered_positions(df, [F.col("k").asc()]).select("k", "position")
    r = out.agg(F.countDistinct("position").alias("n"), F.min("position").alias("a"), F.max("position").alias("b")).first()
    assert tuple(r) == (1_000_000, 1, 1_000_000)
    assert out.select("position", F.row_number().over(Window.orderBy("k")).alias("p")).where("position <> p").isEmpty()


def test_promotion_forest_has_different_trees(spark, sf001):
    model, _ = ml_jobs.train_promotion(spark, sf001)
    trees = {t.toDebugString.split("\n", 1)[1] for t in model.stages[-1].trees}
    assert len(model.stages[-1].trees) == 100 and len(trees) > 1


def test_missing_value_tokens_of_other_tools(spark):
    path = tempfile.mkdtemp(prefix="csv-tokens-")
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8") as f:
        f.write('name,n\nNA,1\n" NA",n/a\n"null",3\n"a, ""b""\nc",\n"",5\nNa,6\n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    rows = [tuple(r) for r in load_csv(spark, path, schema).collect()]
    assert rows == [(None, 1), (" NA", None), (None, 3), ('a, "b"\nc', None), (None, 5), ("Na", 6)]


def test_audit_with_a_model_that_answers_and_one_that_fails(spark, sf0001):
    def answer(prompt: str) -> str:
        return "1. Hire\n2. Train\n3. Promote" if "Handbook passages" in prompt else ""

    def fail(prompt: str) -> str:
        raise TimeoutError("no answer")

    lines = audit_report.policy_audit(spark, sf0001, answer)
    assert dict(lines.dtypes)["org_id"] == "bigint"
    texts = [r.text for r in lines.collect()]
    assert any(t.endswith("Hire") for t in texts) and any(t.startswith("Finding 1, passage 1: ") for t in texts)
    assert audit_report.policy_audit(spark, sf0001, fail).where("section = 'actions'").isEmpty()


def test_current_rows_take_each_set_of_updates_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="current-"), "t")
    rows = lambda *r: spark.createDataFrame(r, "k string, o int, v string")
    schema = rows(("a", 1, "x")).schema
    read = lambda: {r.k: r.v for r in current_rows(spark, path, schema, "k", "o").collect()}
    assert read() == {}
    add_updates(rows(*((f"k{i}", 1, "a") for i in range(50)), ("k1", 0, "older")), path, "000", "k", "o")
    for _ in range(2):
        add_updates(rows(("k1", 2, "b"), ("k2", 0, "late"), ("k3", 1, "equally late"), ("new", 1, "c")), path, "001", "k", "o")
        found = read()
        assert len(found) == 51 and (found["k1"], found["k2"], found["k3"], found["new"]) == ("b", "a", "a", "c")
    add_updates(rows(), path, "002", "k", "o")
    assert read() == found
