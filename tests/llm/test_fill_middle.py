from __future__ import annotations

import hashlib
import io
import random
import re

import pytest
import zstandard

from equitylens.llm import fill_middle

SCHEMA = "doc_id long, text string, form string, output int"


def plain(doc_id, text):
    """(n, form, prefix, middle, output) by slicing the whole list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    name = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(name[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [1, 7, 1 << 16])
def test_matches_plain_python(spark, monkeypatch, frame):
    """Texts made up for the test: letter runs across frames, marks, and signs beyond one byte."""
    monkeypatch.setattr(fill_middle, "FRAME_CHARS", frame)
    draw = random.Random(frame)
    texts = ["", "a", "<", "abc" * 20, "<P>", "a<S>b", "< P>", "é", "\n\n", "😀x" * 30] + ["".join(draw.choices("abcdefgZ  \n.é😀<", k=draw.randrange(200))) for _ in range(150)]
    for doc_id, text in enumerate(texts):
        n, form, prefix, middle, output = plain(doc_id, text)
        data, ends, units = fill_middle.store(text)
        assert (units[-1] if units else 0) == n
        if form != "plain":
            name = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
            cuts = tuple(sorted(int(name[i : i + 8], 16) % (n + 1) for i in (0, 8)))
            data, ends, *chars = fill_middle.rearrange(fill_middle.Frames(data, ends), units, form, cuts)
            assert chars == [prefix, middle]
        frames = fill_middle.Frames(data, ends)
        assert "".join(fill_middle.restored(frames, "plain")) == output
        assert "".join(fill_middle.restored(frames, form)) == text


def test_on_a_table(spark):
    rows = [(i, f"word{i} and some more, {i}" * (i % 9), "x", 1) for i in range(200)]
    rows += [(500, None, "x", 1), (None, "no id at all", None, None), (501, "long words é\n" * 60_000, "x", 1), (502, "z" * 200_000, "x", 1), (503, "a <M> b", "x", 1), rows[5], rows[5]]
    out = fill_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    text_of = lambda data: zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read().decode()
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, text_of(r.output)) for r in out), key=repr)
    assert got == sorted(((i, *plain(i, t or "")) for i, t, *_ in rows), key=repr)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
