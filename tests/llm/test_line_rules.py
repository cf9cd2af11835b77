from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from equitylens.llm import line_rules

SCHEMA = "doc_id long, text string, source string, words string, row int, cut int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    many = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def made_up_documents() -> list[tuple]:
    """Pages invented for the test: most carry a site line, one article has many near copies."""
    draw = random.Random(5)
    line = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    rows = []
    for i in range(60):
        notice = "Read  OUR notice about all of the cookies on this\tsite" if i % 2 else "Read our notice about all of the cookies on this site "
        rows.append((i, f"{line(40)}\n{notice}\n{line(30)}", "a", None, i, 1))
    rows += [(100 + i, f"\n\nRead our notice about all of the cookies on this site\nshort {i}", "a", "x", 1, 1) for i in range(3)]
    article = [line(25) for _ in range(8)]
    for i in range(50):
        copy = list(article)
        copy[i % 8] = f"w{i} " + copy[i % 8]
        rows.append((200 + i, "\n".join(copy), "a", "x", 1, 1))
    rows.append((299, "\n".join(article), "a", "x", 1, 1))
    rows += [(300, None, "a", "x", 1, 1), (301, "", None, "x", 1, 1), (302, "# * $ <>|&% é é\x0b\x0c\r\n", None, "x", 1, 1), (303, "x y z " * 20000, "b", "x", 1, 1), (304, "a b c d e f g h i j k l\n" * 3, "b", "x", 1, 1), (305, line(50) + " same five words in here and same five words in here", None, "x", 1, 1)]
    rows += [rows[0], rows[0]]
    return rows


def test_counts_and_verdicts(spark):
    rows = made_up_documents()
    out = defaultdict(list)
    for r in line_rules.line_rules(spark.createDataFrame(rows, SCHEMA)).collect():
        out[r.doc_id].append(r)
    assert len(out[0]) == 3 and sum(map(len, out.values())) == len(rows)
    for doc_id, text, *_ in rows:
        r = out[doc_id][0]
        n, chars, symbols, dup, repeated = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, dup, repeated), doc_id
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)
    assert all(out[i][0].kept and out[i][0].n_removed_words == 11 for i in range(60))
    assert not any(out[i][0].kept for i in (100, 101, 102, 300, 301, 302, 303, 304))
    assert all(out[i][0].kept for i in [*range(200, 250), 299, 305])


def test_kept_rows_lose_the_lines_of_the_site(spark):
    rows = made_up_documents()
    out = line_rules.keep_good(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "source", "words", "row", "cut"]
    texts = {r.doc_id: r.text for r in out.collect()}
    assert set(texts) == {*range(60), *range(200, 250), 299, 305}
    assert texts[0] == "\n".join(rows[0][1].split("\n")[::2])
    assert texts[299] == next(t for i, t, *_ in rows if i == 299)


def test_near_copies_do_not_hide_the_lines_of_a_site(spark):
    """Pages made up for the test: 600 near copies of one article, and a footer on 45 of 400 others."""
    draw = random.Random(7)
    line = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    article, footer = line(40), line(12)
    rows = [(i, f"{article}\n{line(3)}", "a", None, i, 1) for i in range(600)]
    rows += [(1000 + i, f"{line(30)}\n{footer}" if i < 45 else line(30), "a", None, i, 1) for i in range(400)]
    out = {r.doc_id: r.n_removed_words for r in line_rules.line_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {i: 12 if 1000 <= i < 1045 else 0 for i in out} and len(out) == 1000


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_rules.line_rules(empty).collect() == []
    assert line_rules.keep_good(empty).collect() == []
