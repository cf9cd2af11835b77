"""Removal of passages that other documents hold too, by hashes of sliding sentence runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize
from .common import documents, free_name, text_blocks
from .rolling import chosen, prefix_sums, slice_hashes

#: A run holds so many sentences.
SENTENCES = 3
#: A run holds at least this many words, so that a phrase or a short sentence in common is no passage.
WORDS = 20
#: A sentence holds at most this many words; longer ones are cut.
LONGEST = 10
_SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint32)
_STOPS = np.array([ord(x) for x in ".!?…。！？"], np.uint32)


def sentence_runs(text: str, sentences: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and past-the-last character of the shortest runs that start or end at each sentence.

    A run holds ``sentences`` sentences, and more where these have under twenty words.
    Sentences end at full stops, exclamation and question marks and line ends.
    Very short ones are joined to a neighbour and those of over ten words are
    cut, at words that only the ten words around them decide on. So a passage
    that stands in the middle of another sentence falls into the same parts,
    and a run of them fits into any passage of over fifty words. White space counts as one blank.
    """
    none = np.zeros(0, np.int64)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = np.isin(chars, _SPACES)
    kept = np.flatnonzero(~blank | ~np.concatenate(([True], blank[:-1])))
    flat, gap = np.where(blank, np.uint32(32), chars)[kept], blank[kept]
    if len(flat) and gap[0]:
        kept, flat, gap = kept[1:], flat[1:], gap[1:]
    if not len(flat):
        return none.astype(np.uint64), none, none
    ends = np.append(np.flatnonzero(gap), [] if gap[-1] else [len(flat)]).astype(np.int64)
    starts = np.append(0, ends[:-1] + 1)
    sums = prefix_sums(flat)
    lines = np.append(0, np.cumsum(chars == 10))
    past = np.append(kept[starts[1:]], len(chars))
    stops = np.isin(flat[ends - 1], _STOPS) | (lines[past] > lines[kept[ends - 1]])
    worth = slice_hashes(sums, starts, ends) >> np.uint64(1)
    last = chosen(np.where(stops, worth, worth | np.uint64(1 << 63)), LONGEST)
    last[-1] = True
    cuts = np.append(0, np.flatnonzero(last) + 1)  # words before each sentence
    first, final = _shortest_runs(cuts, sentences)
    return slice_hashes(sums, starts[first], ends[final]), kept[starts[first]], past[final]


def _shortest_runs(cuts: np.ndarray, sentences: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of the shortest runs from each cut on and up to each cut, in text order.

    Both kinds are needed to cover a repeated passage from its first to its last cut.
    """
    at = np.arange(len(cuts))
    to = np.maximum(at + sentences, np.searchsorted(cuts, cuts + WORDS))
    since = np.minimum(at - sentences, np.searchsorted(cuts, cuts - WORDS, "right") - 1)
    pairs = np.concatenate([(at * len(cuts) + to)[to < len(cuts)], (since * len(cuts) + at)[since >= 0]])
    first, final = np.divmod(np.unique(pairs), len(cuts))
    return cuts[first], cuts[final] - 1


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which runs repeat an earlier one of the same text."""
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    return again


def _stored_runs(docs: DataFrame, id_col: str, text_col: str, sentences: int) -> DataFrame:
    """A stored row for each text: (row, id, key, hash and place of its runs, inside). A run that repeats within the text is listed once."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in text_blocks(batch["text"].tolist()):
                part = batch.iloc[block]
                found = [sentence_runs(text or "", sentences)[0] for text in part["text"]]
                again = [_repeats(h) for h in found]
                places = [np.flatnonzero(~r).astype(np.int32) for r in again]
                hashes = [h[p].view(np.int64) for h, p in zip(found, places)]
                yield pd.DataFrame({"id": part["id"], "key": part["key"], "hash": hashes, "place": places, "inside": [bool(r.any()) for r in again]})

    d = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", F.xxhash64("id", "text").alias("key"), "text")
    kind = d.schema["id"].dataType.simpleString()
    stored = d.mapInPandas(runs, f"id {kind}, key long, hash array<long>, place array<int>, inside boolean")
    return materialize(stored.withColumn("row", F.monotonically_increasing_id()), "sentence_runs")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: int = SENTENCES) -> DataFrame:
    """(key, places) for each text that repeats runs of others or of itself.

    Every run of every document is grouped by its hash; the smallest id keeps
    it. ``places`` numbers the runs that a smaller id holds too; ``key`` is the hash of id and text.
    """
    stored = _stored_runs(docs, id_col, text_col, sentences)
    runs = stored.select("row", "id", F.explode(F.arrays_zip("hash", "place")).alias("r")).select("row", "id", "r.*")
    shared = runs.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").select("hash", "first")
    later = runs.join(shared, "hash").where(F.col("id").isNull() | (F.col("id") > F.col("first")))
    places = later.groupBy("row").agg(F.collect_set("place").alias("places"))
    texts = stored.select("row", "key", "inside").join(places, "row", "left").where("inside OR places IS NOT NULL")
    return texts.groupBy("key").agg(F.first("places").alias("places"))


def _without(sentences: int):
    """The texts without their listed runs and inner repeats, and how many separate stretches went."""

    def cut(texts: pd.Series, listed: pd.Series, touched: pd.Series) -> pd.DataFrame:
        kept, gone = [], []
        for text, places, some in zip(texts, listed, touched):
            at, n, parts = 0, 0, []
            if some and text:
                hashes, starts, ends = sentence_runs(text, sentences)
                out = _repeats(hashes)
                out[[] if places is None else np.asarray(places, np.int64)] = True
                for a, b in zip(starts[out].tolist(), ends[out].tolist()):
                    if a > at or not n:
                        parts.append(text[at:a])
                        n += 1
                    at = max(at, b)
            kept.append("".join([*parts, text[at:]]) if n else text)
            gone.append(n)
        return pd.DataFrame({"text": kept, "spans": gone})

    return cut


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: int = SENTENCES, removed_col: str | None = None) -> DataFrame:
    """``docs`` without the sentences that lie in a run which a smaller id, or the same text before, holds too.

    All rows and columns stay; a text that only repeats others becomes empty.
    ``removed_col`` names an extra column with the number of separate stretches removed. Null texts stay
    null. Rows with equal ids count as one document and don't take from each other; rows
    without an id come after all others. An empty table gives an empty table.
    """
    found = repeated_runs(docs, id_col, text_col, sentences)
    key, wanted, places, cut = (free_name(docs, x) for x in ("row_key", "wanted_key", "run_places", "cut_text"))
    found = found.select(F.col("key").alias(wanted), F.col("places").alias(places))
    joined = docs.withColumn(key, F.xxhash64(id_col, text_col)).join(found, F.col(key) == F.col(wanted), "left")
    without = F.pandas_udf(_without(sentences), "text string, spans int")
    joined = joined.withColumn(cut, without(F.col(text_col), F.col(places), F.col(wanted).isNotNull()))
    removed = [F.col(cut)["spans"].alias(removed_col)] if removed_col else []
    return joined.select(*(F.col(cut)["text"].alias(c) if c == text_col else F.col(c) for c in docs.columns), *removed)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that a document with a smaller id holds too."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.char_length("text").alias("n_chars_before"))
    return drop_repeated_passages(docs, removed_col="n_removed_spans").withColumn("n_chars", F.char_length("text"))
