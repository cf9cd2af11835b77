from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from equitylens.llm import merge_replay, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.ranks(PATH), special_tokens={})
    draw = random.Random(1)
    signs = "a b aaaaaaaa  \n\t é日本 ́\x1c\x85​'\x00'll 12 ½²Ⅷ "
    texts = ["".join(draw.choices(signs, k=draw.randrange(80))) for _ in range(300)]
    texts += ["a" * 5001, "ab" * 3000, "The same words, the same words. " * 2000, "<|endoftext|>", "", None, " "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "x", None)], "doc_id long, text string, ids string")
    ids = docs.select("doc_id", "text", merge_replay.encode_texts(F.col("text"), PATH).alias("found"))
    rows = ids.withColumn("back", merge_replay.decode_ids(F.col("found"), PATH)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert np.frombuffer(r.found, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(merge_replay.encode_texts(F.col("text"), PATH)).collect() == []


def test_first_pairs_are_looked_up_in_bounded_parts(monkeypatch):
    vocab, draw, looked_up = merge_replay.vocabulary(PATH), random.Random(5), []
    words = ["".join(draw.choices("abcdefghijklmnop", k=8)).encode() for _ in range(1000)]
    whole = merge_replay.replay_merges(words, vocab)
    find = merge_replay.Vocabulary.ranks_of
    monkeypatch.setattr(merge_replay.Vocabulary, "ranks_of", lambda self, left, right: looked_up.append(len(left)) or find(self, left, right))
    monkeypatch.setattr(merge_replay, "LISTED_AT_ONCE", 1000)
    parts = merge_replay.replay_merges(words, vocab)
    assert max(looked_up) <= 1000 and all(np.array_equal(a, b) for a, b in zip(whole, parts))


def test_texts_leave_a_batch_in_bounded_blocks(monkeypatch):
    monkeypatch.setattr(merge_replay, "BLOCK", 100)
    texts = ["a" * 30, None, "b" * 250, "", *["c" * 40] * 7, None]
    blocks = list(merge_replay._blocks(pa.array(texts)))
    assert [t for block in blocks for t in block] == texts
    assert len(blocks) == 4 and all(sum(len(t or "") for t in block[:-1]) < 100 for block in blocks)
