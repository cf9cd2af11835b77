"""The stored handbook index: refreshed editions, results that outlive them, and encoders that don't mix."""

from __future__ import annotations

import os
import tempfile

import pytest
from equitylens.operators import passage_index as pi
from equitylens.sources.text_files import text_scan, text_sink

SCHEMA = "doc_id long, org_id long, text string"
LONG = "Equal pay matters. " * 60


def rows(spark, path):
    return sorted(map(tuple, pi.read_index(spark, path).select("doc_id", "org_id", "chunk_no", "text", "embedding").collect()))


def test_text_files_keep_every_byte(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="texts-"), "files")
    texts = {1: "a\r\nb c", 2: "", 3: "é😀\n", 40: "x" * 100_000}
    df = spark.createDataFrame([*((i, 1, t) for i, t in texts.items()), (5, 1, None)], SCHEMA)
    assert text_sink(df, folder) == 4 and text_sink(df, f"file:{folder}") == 4
    assert {r.doc_id: r.text for r in text_scan(spark, folder).collect()} == texts
    with pytest.raises(FileNotFoundError, match="missing"):
        text_scan(spark, folder + "/missing")
