from __future__ import annotations

import random

import numpy as np

from equitylens.llm import sentence_spans
from equitylens.llm.rolling import prefix_sums, slice_hashes

SCHEMA = "doc_id long, text string, start int, `end` string, spans int"


def made_up_text(draw: random.Random, n: int) -> str:
    """Words invented for the test, with sentences of one to thirty words."""
    out = []
    while len(out) < n:
        length = draw.randrange(1, 30)
        out += [f"v{draw.randrange(10**6)}" for _ in range(length - 1)] + [f"v{draw.randrange(10**6)}."]
    return " ".join(out[:n])


def test_slice_hashes_depend_on_content_alone():
    symbols = np.array(list(b"abcabcabxabcabc"), np.uint64)
    h = slice_hashes(prefix_sums(symbols), np.array([0, 3, 9, 5, 0]), np.array([6, 9, 15, 11, 5]))
    assert h[0] == h[2] and len({*h.tolist()}) == 4


def test_a_passage_within_other_texts_goes_from_all_but_the_first(spark):
    draw = random.Random(2)
    passages = [made_up_text(draw, 60) for _ in range(40)]
    rows = []
    for i, passage in enumerate(passages):
        for k in range(3):
            before, after = made_up_text(draw, draw.randrange(90)), made_up_text(draw, draw.randrange(90))
            rows.append((10 * i + k, f"{before} {passage}{draw.choice([' ', chr(10), '  '])}{after}", i, "x", k))
    out = sentence_spans.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "start", "end", "spans"]
    texts = {r.doc_id: r.text for r in out.collect()}
    for doc_id, text, i, _, k in rows:
        words, own = set(texts[doc_id].split()), set(passages[i].split())
        if k == 0:
            assert texts[doc_id] == text
        else:
            assert len(words & own) < 35 and set(text.split()) - own <= words


def test_short_sentences_in_common_stay(spark):
    draw = random.Random(6)
    shared = [made_up_text(draw, 12) for _ in range(100)]
    rows = [(i, " ".join(f"{made_up_text(draw, 15)} {x}" for x in shared), i, "x", 1) for i in range(20)]
    out = sentence_spans.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == {i: text for i, text, *_ in rows}


def test_a_passage_at_the_end_goes_to_its_last_word(spark):
    draw = random.Random(8)
    rows = []
    for i in range(0, 80, 2):
        passage = made_up_text(draw, 60)
        rows += [(i + k, f"{made_up_text(draw, 30)} {passage}", i, "x", k) for k in range(2)]
    out = {r.doc_id: r.text for r in sentence_spans.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(text.split()[-1] not in out[i] for i, text, _, _, k in rows if k)


def test_odd_rows(spark):
    draw = random.Random(4)
    text, other = made_up_text(draw, 80), made_up_text(draw, 50)
    long = " ".join(made_up_text(draw, 20000).split())
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, "one two"), (6, f"{other}\n{other}"), (7, long), (8, " \n "), (None, "no. id. " + other[::-1])]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    out = sentence_spans.drop_repeated_passages(docs, removed_col="gone").collect()
    kept = sorted(((r.doc_id, r.text, r.gone) for r in out), key=str)
    assert kept.count((1, text, 0)) == 2
    by = {i: (t, n) for i, t, n in kept if i is not None}
    assert len(by[2][0]) < len(text) / 4 and by[3] == (None, 0) and by[4] == ("", 0) and by[5] == ("one two", 0) and by[7] == (long, 0) and by[8] == (" \n ", 0)
    assert other in by[6][0] and len(by[6][0]) < 1.4 * len(other)
    assert sentence_spans.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
