"""Removal of byte strings that earlier documents hold, by parsing texts into overlapping phrases.

A rolling hash cuts every text where it triggers, so equal stretches of any two
texts fall into the same phrases. Consecutive phrases overlap by one byte less
than the strings sought: every string starts in exactly one phrase. The
dictionary of distinct phrases then stands for the corpus, however often it repeats
itself; only phrases that share a trigger but differ need their suffixes compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize
from .common import documents, free_name, text_blocks
from .rolling import prefix_sums, slice_hashes, sliding, window_hashes

#: Strings of so many bytes are removed when an earlier document holds them.
LENGTH = 50
#: Bytes under the rolling hash.
ROLLING = 24


def parse_phrases(text: str | None, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(prefix sums, triggers, first strings, past the last strings) of a text's phrases.

    The trigger of a string is the smallest rolling hash within it. A phrase is
    a run of neighbouring strings with one trigger, named by the positions where its strings start.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    sums = prefix_sums(data)
    if len(data) < length:
        return sums, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    trigger = sliding(np.minimum, window_hashes(sums, ROLLING), length - ROLLING + 1)
    first = np.append(0, np.flatnonzero(np.diff(trigger)) + 1)
    return sums, trigger[first], first, np.append(first[1:], len(trigger))


#: Characters of text whose phrases are packed together.
BLOCK = 8_000_000
_PACKED = "bucket int, trigger binary, content binary, place binary, doc binary, ids binary, keys binary"
_JUDGED = "key long, covered array<int>, open array<int>"


def _by_key(keys: np.ndarray, places: np.ndarray, covered: np.ndarray) -> pd.DataFrame:
    """A row for each key with the places of its covered phrases and of those still open."""
    order = np.lexsort((places, keys))
    keys, places, covered = keys[order], places[order], covered[order]
    cuts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    ends = np.append(cuts[1:], len(keys))
    parts = [(places[a:b], covered[a:b]) for a, b in zip(cuts, ends)]
    return pd.DataFrame({"key": keys[cuts], "covered": pd.Series([p[c] for p, c in parts], dtype=object), "open": pd.Series([p[~c] for p, c in parts], dtype=object)})


def _first_of(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the smallest and the largest id in its group."""
    order = np.lexsort((ids, groups))
    starts = np.append(True, np.diff(groups[order]) != 0)
    number = np.cumsum(starts) - 1
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(order)) - 1
    low, high = np.empty_like(ids), np.empty_like(ids)
    low[order], high[order] = ids[order][first][number], ids[order][last][number]
    return low, high


def _packed_phrases(length: int, buckets: int):
    """The phrases of a block of texts, dealt into buckets by trigger and packed into arrays.

    Of a phrase that several texts of the block hold, only the smallest id's is
    passed on. The others are covered already: they go out under negative buckets.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for block in text_blocks(texts, BLOCK):
                ids, keys = (batch[c].to_numpy(np.int64)[block] for c in ("id", "key"))
                triggers, contents, sizes = [], [], []
                for text in texts[block]:
                    sums, trigger, first, past = parse_phrases(text, length)
                    triggers.append(trigger)
                    contents.append(slice_hashes(sums, first, past + length - 1))
                    sizes.append(len(trigger))
                trigger, content = np.concatenate(triggers), np.concatenate(contents)
                doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                place = (np.arange(len(doc)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)).astype(np.int32)
                if not len(doc):
                    continue
                covered = ids[doc] > _first_of(content, ids[doc])[0]
                rows = [(-1 - zlib.crc32(keys.tobytes()) % buckets, b"", b"", place[covered].tobytes(), doc[covered].tobytes(), ids.tobytes(), keys.tobytes())]
                bucket = np.where(covered, buckets, (trigger >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for k in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[k] : cuts[k + 1]]
                    used, doc_of = np.unique(doc[own], return_inverse=True)
                    rows.append((int(k), trigger[own].tobytes(), content[own].tobytes(), place[own].tobytes(), doc_of.astype(np.int32).tobytes(), ids[used].tobytes(), keys[used].tobytes()))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PACKED.split(", ")])

    return packed


def _joined(packed: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind)


def _judge_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
    """Compare all phrases that share a trigger.

    A phrase that a smaller id holds too is covered. One that shares its trigger
    with different phrases of other documents stays open: parts of it may recur. All others are settled.
    """
    places = _joined(bucket["place"], np.int32)
    ids, keys = (np.concatenate([np.frombuffer(x, np.int64)[np.frombuffer(d, np.int32)] for x, d in zip(bucket[c], bucket["doc"])]) for c in ("ids", "keys"))
    if bucket["bucket"].iloc[0] < 0:
        return _by_key(keys, places, np.ones(len(keys), bool))
    trigger, content = _joined(bucket["trigger"], np.uint64), _joined(bucket["content"], np.uint64)
    covered = ids > _first_of(content, ids)[0]
    low, high = _first_of(trigger, ids)
    least, most = _first_of(trigger, content)
    told = covered | ((low < high) & (least != most))
    return _by_key(keys[told], places[told], covered[told])


def _strings(length: int):
    """Start and hash of every string in the listed phrases."""

    def hashed(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        starts, hashes = [], []
        for text, listed in zip(texts, places):
            sums, _, first, past = parse_phrases(text, length)
            listed = np.sort(np.asarray(listed, np.int64))
            sizes = past[listed] - first[listed]
            at = np.repeat(first[listed] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            starts.append(at.astype(np.int32))
            hashes.append(slice_hashes(sums, at, at + length).view(np.int64))
        return pd.DataFrame({"start": starts, "string": hashes})

    return F.pandas_udf(hashed, "start array<int>, string array<long>")


def _kept_bytes(length: int):
    """What is left of a text without its covered phrases and strings, and how many runs went."""

    def cut(texts: pd.Series, phrases: pd.Series, strings: pd.Series) -> pd.DataFrame:
        kept, removed, spans = [], [], []
        for text, places, starts in zip(texts, phrases, strings):
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if places is not None and len(places):
                _, _, first, past = parse_phrases(text, length)
                places = np.asarray(places, np.int64)
                np.add.at(change, first[places], 1)
                np.add.at(change, past[places] + length - 1, -1)
            if starts is not None and len(starts):
                starts = np.asarray(starts, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        return pd.DataFrame({"kept": kept, "removed": removed, "spans": spans})

    return F.pandas_udf(cut, "kept binary, removed long, spans long")


def drop_earlier_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", prefix: str = "kept", buckets: int | None = None) -> DataFrame:
    """``docs`` with the bytes of each text that lie in no string which also starts in a smaller id.

    Adds ``<prefix>_bytes`` (binary), ``<prefix>_removed`` (bytes removed) and
    ``<prefix>_spans`` (separate runs removed). Strings have ``length`` UTF-8 bytes, may overlap, never
    cross documents, and are judged on the input. Rows with equal ids don't take from
    each other; rows without an id come after all others. A null text counts as empty. All rows and columns stay.
    Phrases are compared in ``buckets`` tasks, as many as the session's shuffle partitions if not given.
    """
    key_of = F.xxhash64(id_col, text_col)
    last = F.lit((1 << 63) - 1)
    texts = docs.select(key_of.alias("key"), F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).alias("text"))
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = texts.mapInPandas(_packed_phrases(length, buckets), _PACKED).groupBy("bucket").applyInPandas(_judge_bucket, _JUDGED)
    judged = materialize(judged.groupBy("key").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("covered", "open"))), "judged_phrases")

    # Suffixes of the differing phrases, to the length sought.
    opened = judged.where(F.size("open") > 0).select("key", "open")
    strings = texts.join(opened, "key").dropDuplicates(["key"]).select("key", "id", _strings(length)("text", "open").alias("s"))
    strings = materialize(strings.select("key", "id", "s.*"), "phrase_suffixes").select("key", "id", F.explode(F.arrays_zip("start", "string")).alias("s")).select("key", "id", "s.*")
    seen = strings.groupBy("string").agg(F.min("id").alias("min_id"), F.max("id").alias("max_id")).where("min_id < max_id").select("string", "min_id")
    seen = materialize(seen, "repeated_suffixes")  # before the join, so that the shuffles of both never fill the disks together
    found = strings.join(seen, "string").where("id > min_id").groupBy("key").agg(F.collect_set("start").alias("starts"))

    cuts = materialize(judged.select("key", "covered").join(found, "key", "full"), "covered_bytes")
    key, wanted, covered, starts, result = (free_name(docs, x) for x in ("row_key", "wanted_key", "covered_phrases", "covered_strings", "cut_result"))
    cuts = cuts.select(F.col("key").alias(wanted), F.col("covered").alias(covered), F.col("starts").alias(starts))
    joined = docs.withColumn(key, key_of).join(cuts, F.col(key) == F.col(wanted), "left")
    joined = joined.withColumn(result, _kept_bytes(length)(F.col(text_col), F.col(covered), F.col(starts)))
    return joined.select(*docs.columns, F.col(result)["kept"].alias(f"{prefix}_bytes"), F.col(result)["removed"].alias(f"{prefix}_removed"), F.col(result)["spans"].alias(f"{prefix}_spans"))


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents without the 50-byte strings that a smaller id holds."""
    cut = drop_earlier_strings(documents(spark, data_dir).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), F.col("kept_removed").alias("n_removed"), F.col("kept_spans").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
