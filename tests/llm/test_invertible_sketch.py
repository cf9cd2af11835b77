from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from equitylens.llm import invertible_sketch

SCHEMA = "doc_id long, text string, next string, row int"


def paragraphs(text: str) -> set[str]:
    return {line[i : i + 100] for line in text.split("\n") for i in range(0, len(line), 100)}


def dice(a: str, b: str) -> float:
    x, y = paragraphs(a), paragraphs(b)
    return 1.0 if not x and not y else 2 * len(x & y) / (len(x) + len(y))


def test_matches_plain_python(spark):
    """Texts made up for the test: of no to hundreds of lines, and some that repeat."""
    draw = random.Random(8)
    line = lambda: " ".join("".join(draw.choices("abcdé", k=5)) for _ in range(draw.randrange(1, 40)))
    rows = [(i * 3, "\n".join(line() for _ in range(draw.choice([0, 1, 1, 3, 8, 20]))), "x", 1) for i in range(80)]
    rows += [(1000, "\n".join(line() for _ in range(600)), "x", 1), (1001, None, "x", 1), (1002, "same\nsame\n\nother", "x", 1), (None, "without id", None, None)]
    near = rows[-4][1][:-40] + line()
    rows.append((999, near, "x", 1))
    for buckets in (7, 1):
        out = {r.doc_id: r for r in invertible_sketch.fingerprint_versions(spark.createDataFrame(rows, SCHEMA), buckets=buckets).collect()}
        order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
        assert len(out) == len(rows)
        off = []
        for r, after in zip(order, order[1:] + order[:1]):
            text, following, found = r[1] or "", after[1] or "", out[r[0]]
            cut = len(text) // 3
            edited = text[: len(text) - cut] + following[:cut]
            assert found.n_chars == len(text) and found.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            gaps = [abs(found.near_edited - dice(text, edited)), abs(found.near_next - dice(text, following))]
            off += [gap for gap in gaps if gap > 1e-9]
        # A few sketches can't be peeled; what they hold then counts as different.
        assert len(off) < 0.03 * 2 * len(rows) and all(gap < 0.5 for gap in off)
    assert out[1000].near_next > 0.9


def test_repeated_rows_and_an_empty_table(spark):
    out = invertible_sketch.fingerprint_versions(spark.createDataFrame([(1, "a\nb", "x", 1), (1, "a\nb", "x", 1)], SCHEMA)).collect()
    assert [r.near_next for r in out] == [1.0, 1.0] and len({r.fingerprint for r in out}) == 1
    assert invertible_sketch.fingerprint_versions(spark.createDataFrame([], SCHEMA)).collect() == []


def test_likeness_follows_from_the_strings_alone(spark):
    """Texts made up for the test, of very different lengths, and one that is another with a line changed."""
    draw = random.Random(3)
    texts = ["\n".join(str(draw.random()) for _ in range(n)) for n in (0, 1, 3, 9, 17, 40, 150, 700)]
    texts += [texts[-1].replace(texts[-1].split("\n")[99], "changed"), texts[-2]]
    out = invertible_sketch.fingerprint_versions(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA))
    read = lambda c: invertible_sketch.from_text(F.col(c))
    both = out.withColumn("again", invertible_sketch.likeness(read("fingerprint"), read("edited_fingerprint"))).collect()
    assert all(r.again == r.near_edited for r in both)
    prints = {r.doc_id: r.fingerprint for r in both}
    assert prints[9] == prints[6] and len({prints[i] for i in range(9)}) == 9
    sizes = [prints[i].count(",") + 1 for i in range(8)]
    assert sizes == [24, 24, 24, 48, 96, 192, 768, 3072]
    pairs = [(prints[i], prints[j], dice(texts[i], texts[j])) for i in range(10) for j in range(10)]
    df = spark.createDataFrame(pairs, "a string, b string, dice double").withColumn("near", invertible_sketch.likeness(read("a"), read("b")))
    found = df.collect()
    assert all(r.near <= r.dice + 1e-9 for r in found) and sum(abs(r.near - r.dice) < 1e-9 for r in found) > 90
    assert all(abs(r.near - r.dice) < 0.01 for r in found if r.dice > 0.9)


def test_peeling_fails_on_small_sketches_and_recovers_from_larger_ones(spark):
    ranges = spark.range(1).select(*(F.transform(F.sequence(F.lit(a), F.lit(b)), lambda x: F.xxhash64(x)).alias(n) for n, a, b in (("a", 1, 40), ("b", 31, 70))))
    small = invertible_sketch.peel(invertible_sketch.subtract(*(invertible_sketch.sketch(F.col(c), 2) for c in "ab")), 2)
    large = invertible_sketch.peel(invertible_sketch.subtract(*(invertible_sketch.sketch(F.col(c), 64) for c in "ab")), 64)
    r = ranges.select("a", "b", small.alias("small"), large.alias("found")).first()
    assert r.small is None and set(r.found) == set(r.a) ^ set(r.b) and len(r.found) == 60
