"""Byte-level BPE by replaying every merge once over all distinct words of a block of text."""

from __future__ import annotations

import functools
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents
from .tokens import SPLIT_PATTERN, ranks, tokenizer_dir

#: Characters of text whose distinct words are merged together.
BLOCK = 4_000_000
#: Bytes whose first pairs are looked up at once.
LISTED_AT_ONCE = 1 << 18
#: Texts decoded before they are handed back.
DECODED_AT_ONCE = 500


@dataclass
class Vocabulary:
    """Tokens by rank, and the rank that each mergeable pair of tokens has."""

    tokens: list[bytes]
    data: np.ndarray
    starts: np.ndarray
    of_byte: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or -1."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """Read a rank file. Any two tokens whose bytes together are a token can merge into it."""
    known = ranks(path)
    tokens = [b""] * (max(known.values()) + 1)
    for token, rank in known.items():
        tokens[rank] = token
    found = {}
    for token, rank in known.items():
        for cut in range(1, len(token)):
            left, right = known.get(token[:cut]), known.get(token[cut:])
            if left is not None and right is not None:
                found[left << 32 | right] = rank
    pairs = np.array(sorted(found), np.int64)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    data = np.frombuffer(b"".join(tokens), np.uint8)
    return Vocabulary(tokens, data, np.append(0, np.cumsum(sizes)), np.array([known[bytes([b])] for b in range(256)], np.int32), pairs, np.array([found[p] for p in pairs.tolist()], np.int32))


def replay_merges(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and where each word's begin.

    The symbols of all words stand in one array. An index lists under every
    merge rank the positions where its pair stands. Ranks are taken in order;
    each merge is applied at all of its positions at once, and only the pairs with
    the two neighbours of a merged symbol are looked up and listed anew.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ids = vocab.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    n = len(ids)
    place = np.int32 if n < 1 << 31 else np.int64
    word = np.repeat(np.arange(len(words), dtype=place), sizes)
    after, before = np.arange(1, n + 1, dtype=place), np.arange(-1, n - 1, dtype=place)
    edge = np.flatnonzero(np.diff(word)) + 1
    after[edge - 1], before[edge] = n, -1
    if n:
        after[-1] = n
    ids = np.append(ids, np.int32(-1))  # what stands past the end of a word
    index: dict[int, list[np.ndarray]] = defaultdict(list)
    queue: list[int] = []

    def list_pairs(at: np.ndarray) -> None:
        at = at[after[at] < n]
        rank = vocab.ranks_of(ids[at], ids[after[at]])
        at, rank = at[rank >= 0], rank[rank >= 0]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank)) + 1
        for r, part in zip(rank[np.append(0, cuts)].tolist(), np.split(at, cuts) if len(cuts) else [at]):
            if not index[r]:
                heapq.heappush(queue, r)
            index[r].append(part)

    for first in range(0, n, LISTED_AT_ONCE):
        list_pairs(np.arange(first, min(n, first + LISTED_AT_ONCE), dtype=place))
    while queue:
        rank = heapq.heappop(queue)
        at = np.unique(np.concatenate(index.pop(rank)))
        at = at[ids[at] >= 0]
        at = at[after[at] < n]
        at = at[vocab.ranks_of(ids[at], ids[after[at]]) == rank]
        if not len(at):
            continue
        # In a run of overlapping pairs, as in "aaaa", every second one merges.
        chained = np.append(False, after[at[:-1]] == at[1:])
        first = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
        at = at[(np.arange(len(at)) - first) % 2 == 0]
        gone = after[at]
        ids[at], ids[gone] = rank, -1
        after[at] = after[gone]
        inner = after[at] < n
        before[after[at[inner]]] = at[inner]
        left = before[at]
        list_pairs(np.unique(np.concatenate([at, left[left >= 0]])))
    kept = ids[:n] >= 0
    return ids[:n][kept], np.append(0, np.cumsum(np.bincount(word[kept], minlength=len(words))))


def _gathered(data: np.ndarray, starts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``data`` that belong to ``items``, one after the other, and where each begins."""
    sizes = starts[items + 1] - starts[items]
    begin = np.append(0, np.cumsum(sizes))
    return data[np.repeat(starts[items] - begin[:-1], sizes) + np.arange(begin[-1])], begin


def _blocks(batch: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a batch, taken out of it in blocks of about ``BLOCK`` characters."""
    texts, held = [], 0
    for text in batch:
        texts.append(text.as_py())
        held += len(texts[-1] or "")
        if held >= BLOCK:
            yield texts
            texts, held = [], 0
    if texts:
        yield texts


def encode_texts(texts: Column, path: str) -> Column:
    """Each text's ids as little-endian unsigned 32-bit numbers; null and empty texts have none.

    A block of texts is split by the vocabulary's pattern, its distinct words
    are merged together by ``replay_merges``, and every text looks its words up.
    Only one block is held at a time: its ids are handed back before the next one is read.
    """
    split = regex.compile(SPLIT_PATTERN)

    def encode(block: list[str | None], vocab: Vocabulary) -> pa.Array:
        place: dict[str, int] = defaultdict(lambda: len(place))
        words = [np.fromiter(map(place.__getitem__, split.findall(text)), np.int32) if text else np.zeros(0, np.int32) for text in block]
        block.clear()
        distinct = [w.encode("utf-8", "surrogatepass") for w in place]
        place.clear()
        ids, starts = replay_merges(distinct, vocab)
        ids = ids.astype("<u4")
        return pa.array([_gathered(ids, starts, w)[0].tobytes() for w in words], pa.binary())

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(path)
        for batch in batches:
            for block in _blocks(batch):
                yield encode(block, vocab)

    return F.arrow_udf(encoded, "binary")(texts)


def decode_ids(ids: Column, path: str) -> Column:
    """The bytes that encoded ids stand for."""

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(path)
        for batch in batches:
            for first in range(0, len(batch), DECODED_AT_ONCE):
                part = (np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in batch[first : first + DECODED_AT_ONCE])
                yield pa.array([_gathered(vocab.data, vocab.starts, x)[0].tobytes() for x in part], pa.binary())

    return F.arrow_udf(decoded, "binary")(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the text that they decode to."""
    path = os.path.join(tokenizer_dir(), "byte_bpe_multi_50k.tiktoken")
    ids = documents(spark, data_dir).select("doc_id", encode_texts(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"))
