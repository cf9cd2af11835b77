"""Best-fit packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .common import documents
from .tokens import encoder, tokenizer_dir

CAPACITY = 2048
#: The id that ends every document.
END = 0
#: Rows whose ids are held at once while pieces are made.
ROWS_AT_ONCE = 500


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths instead of over the pieces.

    Sequences with equal room are handled as one group, so the work depends on
    the number of distinct lengths alone. Each row of the plan says where a run
    of pieces of one length goes: (length, first rank, past the last rank, first
    sequence, pieces in each sequence, offset of the first).
    """
    room: list[int] = []  # distinct sizes of free room, ascending
    groups: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, sequences)
    plan, opened = [], 0

    def leave(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in groups:
                bisect.insort(room, free)
                groups[free] = []
            groups[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(room, length)
            if at < len(room):
                free = room[at]
                first, n = groups[free].pop()
                if not groups[free]:
                    del groups[free], room[at]
            else:
                free, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = free // length
            full = min(n, left // each)
            for sequences, pieces in ((full, each), (1, left - full * each) if full < n else (0, 0)):
                if sequences and pieces:
                    plan.append((length, rank, rank + sequences * pieces, first, pieces, capacity - free))
                    leave(free - pieces * length, first, sequences)
                    rank, left, first, n = rank + sequences * pieces, left - sequences * pieces, first + sequences, n - sequences
            leave(free, first, n)
    return plan


def token_pieces(docs: DataFrame, folder: str, vocabulary: str, capacity: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Tokenize and cut the texts: (id, piece, start, length, ids_crc32[, ids], block, nth).

    ``nth`` counts the pieces of one length within one task's ``block``, which is all
    that a task has to remember.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen, block = encoder(folder, vocabulary), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = []
                for doc_id, text in zip(batch["id"].iloc[at : at + ROWS_AT_ONCE], batch["text"].iloc[at : at + ROWS_AT_ONCE]):
                    ids = np.array([*encode(text or ""), END], "<u4")
                    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        data = ids[a:b].tobytes()
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(data), *([data] if with_ids else []), block, seen[b - a]))
                        seen[b - a] += 1
                yield pd.DataFrame(rows, columns=names).astype({"id": object})

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []), "block", "nth"]
    kinds = [kind, "int", "long", "long", "long", *(["binary"] if with_ids else []), "int", "long"]
    return chosen.mapInPandas(cut, ", ".join(map(" ".join, zip(names, kinds))))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None, vocabulary: str = "byte_bpe_50k", with_ids: bool = False) -> DataFrame:
    """Place every document in as few sequences of at most ``capacity`` tokens as best fit finds.

    A document is its text's ids and one end id. Longer ones are cut into
    pieces of ``capacity`` ids of which the first may be shorter. Only the histogram of
    lengths (at most ``capacity`` rows) reaches the driver, where slots are
    planned; pieces then join the plan on their rank within their length.

    Returns for each piece: ``id_col``, piece, start, length, ids_crc32,
    sequence_id and offset, and with ``with_ids`` the ids as little-endian
    unsigned 32-bit numbers. Null and empty texts are one end id. Repeated rows
    are each placed. An empty table gives an empty table; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer_dir(folder), vocabulary, capacity, id_col, text_col, with_ids), "token_pieces")
    sizes = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")
    sizes = materialize(sizes.select("length", "block", "n", before.alias("before")), "length_histogram")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    columns = "slot_length long, first_rank long, past_rank long, first_sequence long, each long, first_offset long"
    plan = spark.createDataFrame(plan_slots(counts, capacity), columns)
    ranked = pieces.join(sizes.drop("n"), ["length", "block"]).withColumn("rank", F.col("before") + F.col("nth"))
    here = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("past_rank"))
    placed = ranked.join(F.broadcast(plan), here).withColumn("k", F.col("rank") - F.col("first_rank"))
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(F.col("k") / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + F.col("k") % F.col("each") * F.col("length")).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2,048 tokens."""
    return pack_documents(documents(spark, data_dir))
