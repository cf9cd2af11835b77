"""Themes of employee comments: laws on the whole extract, and small comments made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from equitylens.config import STOP_WORDS
from equitylens.operators import themes as th
from equitylens.plans import feedback_jobs
from equitylens.plans.hr_jobs import hr_snapshot

MADE_UP = "employee_id string, org_id long, gender string, exit_status string, feedback_text string"


def words_of(text: str | None) -> list[str]:
    if text is None or text.strip().lower() in ("", "no feedback provided."):
        return []
    return sorted(w for w in re.findall(r"[^\W\d_]+", text.lower()) if w not in STOP_WORDS)


@pytest.fixture(scope="module")
def themed(spark, sf001):
    """(words, theme, keywords, employer, leaver, woman) of each employee."""
    theme = {r["employee_id"]: r for r in feedback_jobs.feedback_themes(spark, sf001).collect()}
    staff = {r["employee_id"]: r for r in hr_snapshot(spark, sf001).collect()}
    said = {e: words_of(r["feedback_text"]) for e, r in staff.items()}
    assert set(theme) == {e for e, w in said.items() if w}
    return [(said[e], t["theme"], t["keywords"], staff[e]["org_id"], staff[e]["exit_status"] == "Exited", staff[e]["gender"] == "Female") for e, t in theme.items()]


def test_themes_are_ten_and_numbered_by_size(themed):
    sizes = Counter(t for _, t, *_ in themed)
    assert sorted(sizes) == list(range(10))
    assert [sizes[t] for t in range(10)] == sorted(sizes.values(), reverse=True)
    assert 2 * max(sizes.values()) <= len(themed)


def test_equal_words_share_a_theme(themed):
    of = defaultdict(set)
    for words, theme, *_ in themed:
        of[tuple(words)].add(theme)
    assert all(len(t) == 1 for t in of.values())


def test_keywords_are_typical(themed):
    sizes, inside, everywhere, names = Counter(), Counter(), Counter(), defaultdict(set)
    for words, theme, keywords, *_ in themed:
        sizes[theme] += 1
        names[theme].add(tuple(keywords))
        for w in set(words):
            inside[theme, w] += 1
            everywhere[w] += 1
    for theme, found in names.items():
        (keywords,) = found
        assert 1 <= len(keywords) == len(set(keywords)) <= 5
        lead = [inside[theme, w] / sizes[theme] - (everywhere[w] - inside[theme, w]) / (len(themed) - sizes[theme]) for w in keywords]
        assert min(lead) > 0 and lead == sorted(lead, reverse=True)


def test_comments_of_a_theme_share_words(themed):
    share = {True: [0, 0], False: [0, 0]}
    for (a, s, *_), (b, t, *_) in combinations(themed[:2000], 2):
        share[s == t][0] += not set(a).isdisjoint(b)
        share[s == t][1] += 1
    assert share[True][0] / share[True][1] > share[False][0] / share[False][1]


def test_shares_of_leavers_and_women(spark, sf001, themed):
    want = defaultdict(lambda: [0, 0, 0])
    for _, theme, _, org, left, woman in themed:
        want[org, theme] = [x + y for x, y in zip(want[org, theme], (1, left, woman))]
    got = {(r["org_id"], r["theme"]): r for r in feedback_jobs.feedback_theme_shares(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (n, left, women) in want.items():
        assert (got[key]["comments"], got[key]["leaver_share"], got[key]["female_share"]) == (n, left / n, women / n)


def test_new_comments_get_the_stored_themes(spark, sf001):
    hr = hr_snapshot(spark, sf001)
    again = {r["employee_id"]: r["theme"] for r in feedback_jobs.themes_of_new_comments(spark, sf001, hr).collect()}
    assert again == {r["employee_id"]: r["theme"] for r in feedback_jobs.feedback_themes(spark, sf001).collect()}


def test_few_comments(spark):
    rows = [("a", 1, "Female", "Exited", "Pay, PAY is low!"), ("b", 1, None, None, "low pay... pay"), ("c", 1, "Male", "Active", "the and of"), ("d", 1, "Male", "Active", None), ("e", 1, "Male", "Active", "12 !?")]
    comments = th.with_words(spark.createDataFrame(rows, MADE_UP))
    clustered = th.fit_themes(comments).transform(comments)
    assert {r["employee_id"]: (r["words"], r["cluster"]) for r in clustered.collect()} == {"a": (["low", "pay", "pay"], 0), "b": (["low", "pay", "pay"], 0)}
    assert [tuple(r) for r in th.name_themes(clustered).collect()] == [(0, 0, ["low", "pay"])]
    assert th.fit_themes(comments.limit(0)) is None


def test_separate_matters_are_told_apart(spark):
    said = ["parental leave ends early", "leave for parents: parental leave", "salary below market", "market salary, please", "noisy office", "office noisy again"]
    comments = th.with_words(spark.createDataFrame([(str(i), 1, None, None, s) for i, s in enumerate(said)], MADE_UP))
    cluster = {int(r["employee_id"]): r["cluster"] for r in th.fit_themes(comments, k=3).transform(comments).collect()}
    assert cluster[0] == cluster[1] and cluster[2] == cluster[3] and cluster[4] == cluster[5] and len(set(cluster.values())) == 3
