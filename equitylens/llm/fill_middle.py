"""Texts rearranged for fill-in-the-middle training, by way of compressed frames.

A text is stored as zstandard frames of bounded size, each readable on its own, with the
number of units up to the end of each frame. A cut opens only the frame it
falls into; all others move to their new place as they are. What is read in full is read frame by frame.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize
from .common import documents

#: A unit is a run of letters or any other single character.
LETTERS, UNIT = re.compile(r"[A-Za-z]+"), re.compile(r"[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = re.compile("(<[PSM]>)")
FRAME_CHARS = 1 << 16


class Frames:
    """A text in frames: ``data`` is their bytes one after another, ``ends`` where each ends."""

    def __init__(self, data: bytes = b"", ends: Sequence[int] = ()):
        self.data, self.ends = data, [0, *ends]
        self._open: tuple[int, str] = (-1, "")

    def __len__(self) -> int:
        return len(self.ends) - 1

    def packed(self, i: int) -> bytes:
        return self.data[self.ends[i] : self.ends[i + 1]]

    def text(self, i: int) -> str:
        if self._open[0] != i:
            self._open = i, zstandard.ZstdDecompressor().decompress(self.packed(i)).decode()
        return self._open[1]


class Writer:
    """Collects texts and finished frames; texts in a row share a frame."""

    def __init__(self):
        self._pack, self._done, self._waiting = zstandard.ZstdCompressor().compress, [], []

    def text(self, text: str) -> None:
        if text:
            self._waiting.append(text)

    def frame(self, packed: bytes) -> None:
        self._flush()
        self._done.append(packed)

    def _flush(self) -> None:
        if self._waiting:
            self._done.append(self._pack("".join(self._waiting).encode()))
            self._waiting = []

    def close(self) -> tuple[bytes, list[int]]:
        self._flush()
        ends, at = [], 0
        for packed in self._done:
            at += len(packed)
            ends.append(at)
        return b"".join(self._done), ends


def store(text: str) -> tuple[bytes, list[int], list[int]]:
    """(bytes, ends, units begun up to the end of each frame) of a text."""
    out, units, begun = Writer(), [], 0
    for at in range(0, len(text), FRAME_CHARS):
        part = text[at : at + FRAME_CHARS]
        goes_on = at > 0 and LETTERS.match(text[at - 1]) and LETTERS.match(part)
        begun += len(LETTERS.sub("a", part)) - bool(goes_on)
        units.append(begun)
        out.frame(out._pack(part.encode()))
    return *out.close(), units


def place(frames: Frames, units: Sequence[int], unit: int) -> tuple[int, int]:
    """The frame and the character in it where a unit begins; past the last one, the end of the text."""
    i = bisect_right(units, unit)
    if i == len(units):
        return i, 0
    begin = [m.start() for m in UNIT.finditer(frames.text(i))]
    before = units[i - 1] if i else 0
    return i, begin[unit - before + len(begin) - (units[i] - before)]


def copy(frames: Frames, start: tuple[int, int], end: tuple[int, int], out: Writer) -> None:
    """Append a range of the text; only frames cut by its ends are opened."""
    (i, a), (j, b) = start, end
    if i == j:
        out.text(frames.text(i)[a:b] if a < b else "")
        return
    if a:
        out.text(frames.text(i)[a:])
        i += 1
    for k in range(i, j):
        out.frame(frames.packed(k)) if len(frames) > 1 else out.text(frames.text(k))
    if b:
        out.text(frames.text(j)[:b])


def rearrange(frames: Frames, units: Sequence[int], form: str, cuts: tuple[int, int]) -> tuple[bytes, list[int], int, int]:
    """The frames of the output, and the characters of its prefix and middle."""
    start, end = (0, 0), (len(frames), 0)
    a, b = (place(frames, units, unit) for unit in cuts)
    parts = {PREFIX: (start, a), SUFFIX: (b, end), MIDDLE: (a, b)}
    out = Writer()
    for mark in (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE):
        out.text(mark)
        copy(frames, *parts[mark], out)
    chars = [len(frames) and _chars(frames, x) for x in (a, b)]
    return *out.close(), chars[0], chars[1] - chars[0]


def _chars(frames: Frames, at: tuple[int, int]) -> int:
    """Characters before a place; all frames but the last hold equally many."""
    i, a = at
    return i * FRAME_CHARS + a if i < len(frames) else (i - 1) * FRAME_CHARS + len(frames.text(i - 1))


def restored(frames: Frames, form: str) -> Iterator[str]:
    """The pieces of the source text in order, read from an output and its form alone."""
    if form == "plain":
        yield from map(frames.text, range(len(frames)))
        return
    parts: dict[str, list[tuple[int, int, int]]] = {PREFIX: [], SUFFIX: [], MIDDLE: []}
    mark = ""
    for i in range(len(frames)):
        at = 0
        for piece in MARKS.split(frames.text(i)):
            if piece in parts:
                mark = piece
            elif piece:
                parts[mark].append((i, at, at + len(piece)))
            at += len(piece)
    for i, a, b in parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]:
        yield frames.text(i)[a:b]


def digest(pieces: Iterator[str]) -> str:
    out = hashlib.sha256()
    for piece in pieces:
        out.update(piece.encode())
    return out.hexdigest()


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_pct: int = 10, spm_pct: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text cut into prefix, middle and suffix and written in another order.

    Returns ``id_col``, n (units), form, prefix_chars, middle_chars (null if plain) and the
    output: its zstandard frames one after another (``output``) and where each ends (``output_ends``).
    Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), each part after its mark, and
    ``plain``, the text as it is. The SHA-256 of ``seed`` and the id decides on the form and on the units where the
    text is cut. Texts that are empty or hold a mark are plain.

    Null texts count as empty. Repeated rows stay and get equal outputs. A null id counts as an empty one. An empty
    table gives an empty table; other columns are ignored.
    """

    @F.pandas_udf("data binary, ends array<long>, units array<long>")
    def framed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([store(text) for text in texts], columns=["data", "ends", "units"])

    @F.pandas_udf("data binary, ends array<long>, prefix_chars long, middle_chars long")
    def arranged(data: pd.Series, ends: pd.Series, units: pd.Series, form: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        out = [(d, e, None, None) if f == "plain" else rearrange(Frames(d, e), u.tolist(), f, (a, b)) for d, e, u, f, a, b in zip(data, ends, units, form, first, last)]
        return pd.DataFrame(out, columns=["data", "ends", "prefix_chars", "middle_chars"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    text = F.coalesce(F.col(text_col), F.lit(""))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.transform(F.sequence(F.lit(1), F.lit(25), F.lit(8)), lambda at: F.conv(F.substring(name, at, F.lit(8)), 16, 10).cast("long"))
    stored = docs.select(F.col(id_col).alias("id"), text.rlike(MARKS.pattern).alias("marked"), draws.alias("h"), framed(text).alias("t"))
    d = materialize(stored, "text_frames").withColumn("n", F.coalesce(F.try_element_at("t.units", F.lit(-1)), F.lit(0)))
    form = F.when((F.col("n") == 0) | F.col("marked") | (F.col("h")[2] % 100 >= 100 - plain_pct), "plain").when(F.col("h")[3] % 100 < spm_pct, "spm").otherwise("psm")
    cuts = [F.col("h")[i] % (F.col("n") + 1) for i in (0, 1)]
    d = d.select("id", "n", "t", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("last"))
    d = d.withColumn("o", arranged("t.data", "t.ends", "t.units", "form", "first", "last"))
    return d.select(F.col("id").alias(id_col), "n", "form", "o.prefix_chars", "o.middle_chars", F.col("o.data").alias("output"), F.col("o.ends").alias("output_ends"))


def documents_filled_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in fill-in-the-middle form, with digests of the output and of the text rebuilt from it."""

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(data: pd.Series, ends: pd.Series, form: pd.Series) -> pd.DataFrame:
        read = [(Frames(d, e), f) for d, e, f in zip(data, ends, form)]
        return pd.DataFrame({"output_sha256": [digest(restored(x, "plain")) for x, _ in read], "restored_sha256": [digest(restored(x, f)) for x, f in read]})

    out = fill_in_middle(documents(spark, data_dir))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digests("output", "output_ends", "form").alias("d")).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "d.*")
