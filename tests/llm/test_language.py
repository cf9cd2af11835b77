from __future__ import annotations

import itertools
import random

import numpy as np

from equitylens.llm import language

SCHEMA = "doc_id long, text string, lang string, lang_pred string, result int"
SYLLABLES = {"aa": ["ta", "ko", "mi", "ru"], "bb": ["sch", "ung", "ei", "pf"], "cc": ["é", "eau", "que", "oi"]}


def made_up_text(draw: random.Random, lang: str, n: int) -> str:
    """Words invented for the test from the syllables of one made-up language."""
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 5))) for _ in range(n))


def test_forward_backward_matches_all_labellings():
    draw = np.random.default_rng(1)
    scores, move = draw.normal(size=(2, 4, 3)), draw.normal(size=(3, 3))
    mask = np.array([[1, 1, 1, 1], [1, 1, 0, 0]], bool)
    scores[1, 2:] = 0
    posterior, pairs = language.forward_backward(scores, mask, move, pairs=True)
    together = np.zeros((3, 3))
    for row, n in ((0, 4), (1, 2)):
        weights = {y: np.exp(sum(scores[row, t, y[t]] for t in range(n)) + sum(move[y[t], y[t + 1]] for t in range(n - 1))) for y in itertools.product(range(3), repeat=n)}
        total = sum(weights.values())
        for t in range(n):
            for k in range(3):
                assert np.isclose(posterior[row, t, k], sum(w for y, w in weights.items() if y[t] == k) / total)
        for y, w in weights.items():
            for t in range(n - 1):
                together[y[t], y[t + 1]] += w / total
    assert np.allclose(pairs, together)
    assert (posterior[1, 2:] == 0).all()


def test_held_out_texts_and_switches(spark):
    draw = random.Random(1)
    rows = [(i, made_up_text(draw, lang, 60), lang, "x", 1) for i in range(40) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.learn_languages(docs)
    new = [(1, made_up_text(draw, lang, 30), lang) for lang in SYLLABLES for _ in range(10)]
    mixed = made_up_text(draw, "aa", 20) + ". " + made_up_text(draw, "bb", 30)
    odd = [(2, None, None), (3, "", None), (4, "12 % ²", None), (5, mixed, "bb"), (6, made_up_text(draw, "cc", 30000), "cc"), (6, "x" * 100000, None)]
    out = language.identify_languages(spark.createDataFrame([(*r, "kept", 7) for r in new + odd], SCHEMA), model, prefix="found").collect()
    assert len(out) == len(new + odd) and all(r.lang_pred == "kept" and r.result == 7 and 0 <= r.found_score <= 1 for r in out)
    assert sum(r.found_pred == r.lang for r in out if r.doc_id == 1) >= 29
    by = {r.doc_id: r for r in out if r.doc_id != 6 or r.lang}
    assert [by[i].found_pred for i in (2, 3, 4, 5, 6)] == ["und", "und", "und", "bb", "cc"]
    assert [r.lang for r in by[5].found_runs] == ["aa", "bb"] and abs(by[5].found_runs[0].words - 20) <= 2


def test_filter_keeps_all_with_letters(spark):
    draw = random.Random(2)
    rows = [(i, made_up_text(draw, lang, 20), lang, "x", 1) for i in range(5) for lang in SYLLABLES] + [(9, "1 2 3", "aa", "x", 1), (10, None, None, "x", 1), (None, "ta ko", None, None, None)]
    out = language.keep_identified(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "result"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows[:15] + [(None, "ta ko", "aa", None, None)], key=str)
    many = [(i, made_up_text(draw, lang, 40), lang, "x", 1) for i in range(40) for lang in SYLLABLES]
    wrong = [(100, made_up_text(draw, "aa", 60), "bb", "x", 1), (101, made_up_text(draw, "aa", 30) + " " + made_up_text(draw, "bb", 30), "bb", "x", 1)]
    labels = {r.doc_id: r.lang for r in language.keep_identified(spark.createDataFrame(many + wrong, SCHEMA)).where("doc_id >= 100").collect()}
    assert labels == {100: "aa", 101: "bb"}
    unlabelled = spark.createDataFrame([(1, "ta", None, "x", 1), (2, "3", None, "x", 1)], SCHEMA)
    assert [r.doc_id for r in language.keep_identified(unlabelled).collect()] == [1]
    assert language.keep_identified(spark.createDataFrame([], SCHEMA)).collect() == []
