from __future__ import annotations

import random

from equitylens.llm import phrase_parsing

SCHEMA = "doc_id long, text string, id string, place int"


def plain_cut(rows: list[tuple]) -> list[tuple]:
    """Every string of every text against all texts of smaller ids."""
    data = [(float("inf") if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    first: dict[bytes, float] = {}
    for i, b in data:
        for k in range(len(b) - 49):
            first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], i))
    out = []
    for i, b in data:
        gone = set()
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone.update(range(k, k + 50))
        out.append((bytes(x for k, x in enumerate(b) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone)))
    return out


def test_matches_brute_force(spark):
    """Texts made up for the test from shared passages, edits, repeats and odd bytes."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdeé ", k=draw.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(draw.randrange(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [draw.choice([word(), draw.choice(passages)]) for _ in range(draw.randrange(1, 9))]
        text = " ".join(parts)
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + word() + text[at + draw.randrange(4) :]
        texts.append(text)
    texts += ["a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 200, "b" + "a" * 60, "", None, "日本語" * 40, "x日本語" * 30 + "日本語" * 40]
    ids = [*range(len(texts))]
    draw.shuffle(ids)
    rows = [(i, t, "x", 1) for i, t in zip(ids, texts)] + [(None, texts[0], "x", 1), (None, texts[0], "x", 1), (ids[3], texts[3], "x", 1), (ids[3], texts[4], "y", 1)]
    out = phrase_parsing.drop_earlier_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    mine = sorted((str(r.doc_id), r.text or "", bytes(r.kept_bytes), r.kept_removed, r.kept_spans) for r in out)
    assert mine == sorted((str(r[0]), r[1] or "", *x) for r, x in zip(rows, plain_cut(rows)))


def test_a_long_text_and_an_empty_table(spark):
    draw = random.Random(7)
    long = "".join(draw.choices("abcdefgh", k=600_000))
    out = phrase_parsing.drop_earlier_strings(spark.createDataFrame([(1, long[1000:], "x", 1), (2, long, "x", 1)], SCHEMA)).collect()
    assert {r.doc_id: r.kept_removed for r in out} == {1: 0, 2: 599_000}
    assert phrase_parsing.drop_earlier_strings(spark.createDataFrame([], SCHEMA)).collect() == []
