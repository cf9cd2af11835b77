from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from equitylens.llm import packing

SCHEMA = "doc_id long, text string, length string, block int"


def test_plan_gives_every_rank_one_place_without_gaps():
    draw = random.Random(1)
    for capacity in (7, 64, 2048):
        for _ in range(30):
            counts = Counter(min(capacity, 1 + int(draw.expovariate(3 / capacity))) for _ in range(draw.randrange(1, 3000)))
            used, ranks = defaultdict(list), Counter()
            for length, first, past, sequence, each, offset in packing.plan_slots(counts, capacity):
                assert ranks[length] == first
                ranks[length] = past
                for k in range(past - first):
                    used[sequence + k // each].append((offset + k % each * length, length))
            assert ranks == counts
            for places in used.values():
                at = 0
                for offset, length in sorted(places):
                    assert offset == at
                    at += length
                assert at <= capacity
            least = -(-sum(k * n for k, n in counts.items()) // capacity)
            assert len(used) <= 1.25 * least + 1


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    rows = [(i, "word " * (i * 40) + f"é{i}", "x", 1) for i in range(70)]
    rows += [(100, None, "x", 1), (101, "", None, 1), (102, "a <|endoftext|> b", "x", 1), (103, "end", "x", 1), (103, "end", "x", 1), (None, "no id", "x", 1)]
    out = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=64, with_ids=True).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, places = defaultdict(list), defaultdict(list)
    for r in out:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert len(by_doc[103]) == 2
    for doc_id, text, *_ in rows:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)[: 1 if doc_id == 103 else None]
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == 64 for r in pieces[1:])
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:i]) for i in range(len(pieces))]
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []
