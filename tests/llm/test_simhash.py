from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from equitylens.llm import simhash
from equitylens.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string, place int"


def plain_fingerprint(text: str | None, shingle: int) -> int:
    words = [w for w in (text or "").encode().lower().replace(b"\t", b" ").replace(b"\n", b" ").split(b" ") if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in fps}
    for _ in fps:
        for i, j in itertools.combinations(fps, 2):
            if (fps[i] ^ fps[j]).bit_count() <= radius:
                group[i] = group[j] = min(group[i], group[j])
    return group


def made_up_documents() -> list[tuple]:
    """Texts invented for the test: edited copies of one text, odd ones and long ones."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=300)
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(i % 5):
            text[draw.randrange(300)] = draw.choice(words)
        rows.append((100 - i, " ".join(text), "x", i))
    rows += [(200 + i, " ".join(draw.choices(words, k=40)), None, None) for i in range(20)]
    rows += [(300, None, "x", 1), (301, "", "x", 1), (302, " \n\t", "x", 1), (303, "Short É", "x", 1), (304, "short É", "x", 1), (305, "a " * 30000, "x", 1)]
    return rows


@pytest.mark.parametrize("compared", [4096, 3])
def test_groups_match_all_pairs(spark, compared):
    rows = made_up_documents()
    out = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), compared=compared).collect()}
    fps = {i: plain_fingerprint(t, 4) for i, t, *_ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in out.items()} == fps
    assert {i: r.component_id for i, r in out.items()} == plain_groups(fps, 4)


def test_hash_equals_the_engines_own(spark):
    from pyspark.sql import functions as F

    one = spark.createDataFrame([("two words",)], "t string").select(F.xxhash64("t")).first()[0]
    assert simhash.fingerprint("Two  words", 4) == one


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_every_close_pair_meets_under_a_mask(radius):
    masks = simhash.covering_masks(radius)
    draw = random.Random(radius)
    for _ in range(2000):
        flipped = sum(1 << b for b in draw.sample(range(64), radius))
        assert any(m & flipped == 0 for m in masks)


def test_one_row_of_each_group_stays(spark):
    rows = [(2, "one two three four five", "a", 1), (2, "one two three four five", "a", 1), (1, "ONE two three four five", "b", 2), (None, "one two three four five", "c", 3), (None, "alone here", "d", 4), (None, None, "e", 5), (7, "", "f", 6)]
    out = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "fp", "place"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([rows[2], rows[4], rows[6]], key=str)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert simhash.keep_one_of_each(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(300)] + [(5000, 5000), (None, 3)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({out[i] for i in range(301)}) == 1
    assert len({out[i] for i in range(1000, 1301)}) == 1
    assert out[0] != out[1000] and out[5000] == 5000


def test_exploded_buckets_do_not_pass_through_the_driver(spark):
    fps = spark.createDataFrame([(i,) for i in range(50)], "fp long")
    assert "BroadcastHashJoin" not in simhash._shared_buckets(fps, 4)._jdf.queryExecution().executedPlan().toString()
