"""The jobs over whole data folders, compared with plain Python on a small folder made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from equitylens.llm import fill_middle, integer_clusters, invertible_sketch, language, line_rules, main_text, merge_replay, packing, phrase_parsing, quality_model, sentence_spans, simhash, tokens

SYLLABLES = {"aa": ["ta", "ko", "mi", "ru"], "bb": ["sch", "ung", "ei", "pf"], "cc": ["é", "eau", "que", "oi"]}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): invented words in three invented languages, copies and odd texts."""
    draw = random.Random(5)

    def prose(lang: str, n: int) -> str:
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 6))) for _ in range(n)]
        return "".join(w + draw.choice([" ", " ", " ", " ", " ", ". ", ".\n"]) for w in words).strip()

    shared = prose("aa", 70)
    texts = [(prose(lang, draw.randrange(20, 150)), lang) for _ in range(30) for lang in SYLLABLES]
    texts += [(texts[3][0], "aa"), (texts[4][0] + " end", "bb"), (texts[5][0], "cc")]
    texts += [(f"{prose('aa', 30)}.\n{shared}.\n{prose('aa', 30)}", "aa") for _ in range(4)]
    texts += [(None, None), ("", None), (" \n\t ", "aa"), ("12 % 7", None), ("#* same line\n#* same line\n\n|x|", "bb"), ("ta ko mi ru ta " * 40, "aa"), ("a <P> b", "cc"), (prose("bb", 6000), "bb")]
    return [(i, t, lang, f"site{i % 2}", None if t is None else len(t)) for i, (t, lang) in enumerate(texts)]


DOCS = made_up_documents()
TEXTS = {i: t or "" for i, t, *_ in DOCS}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(6)
    vectors = [(i, [draw.gauss(i % 9, 1) for _ in range(64)]) for i in range(150)] + [(200, [1.0] * 63), (201, None), (202, [float("nan")] * 64), (203, [None] + [0.0] * 63)]
    pages = [(i, f"https://h{i % 3}.example/{i}", f"<nav><a href='/'>Home</a></nav><article><p>Note &amp;  {i}.</p><p>More</p></article><footer>Imprint</footer>") for i in range(40)]
    tables = {
        "documents": (DOCS, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(lang != "bb"), 0) for i, _, lang, *_ in DOCS if lang], "doc_id long, quality int, toxic int"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
        "pages": (pages + [(90, None, None), (91, "https://h1.example/e", "")], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) == len(DOCS)
    return found


def test_languages_and_their_held_out_texts(spark, folder):
    found = by_id(language.document_languages(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in found.items())
    assert all((found[i].lang_pred == "und") == (not any(c.isalpha() for c in t)) for i, t in TEXTS.items())
    judged = [(found[i].lang_pred, lang) for i, _, lang, *_ in DOCS[:90] if found[i].held_out]
    assert judged and sum(a == b for a, b in judged) >= 0.95 * len(judged)


def test_quality_and_its_held_out_texts(spark, folder):
    found = by_id(quality_model.document_quality(spark, folder))
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    judged = [(found[i].predicted, int(lang != "bb")) for i, _, lang, *_ in DOCS[:90] if found[i].held_out]
    assert judged and sum(a == b for a, b in judged) >= 0.9 * len(judged)


def test_ids_and_decoded_texts(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.ranks(path), special_tokens={})
    for i, r in by_id(merge_replay.encoded_documents(spark, folder)).items():
        ids = library.encode_ordinary(TEXTS[i])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(TEXTS[i]))


def test_packed_ids(spark, folder):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == TEXTS.keys()
    total = 0
    for i, text in TEXTS.items():
        ids = [*whole.encode(text, add_special_tokens=False).ids, 0]
        total += len(ids)
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 2048))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for found in places.values():
        found.sort()
        assert [at for at, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))] and sum(n for _, n in found) <= 2048
    assert len(places) <= -(-total // 2048) + 1


def test_bytes_without_earlier_strings(spark, folder):
    found, seen = by_id(phrase_parsing.documents_without_earlier_strings(spark, folder)), set()
    for i, text in sorted(TEXTS.items()):
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), int(gone.sum()), spans, sha(kept))


def test_fingerprints_of_shingles_and_their_groups(spark, folder):
    prints = {}
    for i, text in TEXTS.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        after = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if after == group:
            break
        group = after
    assert {i: (r.fingerprint, r.component_id) for i, r in by_id(simhash.simhash_groups(spark, folder)).items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_counts_of_the_quality_rules(spark, folder):
    for i, r in by_id(line_rules.document_quality_rules(spark, folder)).items():
        words, lines = WORD.findall(TEXTS[i]), [x for x in TEXTS[i].split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", TEXTS[i])))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_fingerprints_of_edited_texts(spark, folder):
    rows = invertible_sketch.document_fingerprints(spark, folder)
    read = [invertible_sketch.from_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")]
    found = by_id(rows.withColumn("again", invertible_sketch.likeness(*read)))
    order = sorted(TEXTS, reverse=True)
    prints = defaultdict(set)
    for i, after in zip(order, order[1:] + order[:1]):
        text, r = TEXTS[i], found[i]
        cut = len(text) // 3
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(text[: len(text) - cut] + TEXTS[after][:cut]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 and abs(r.again - r.near_edited) < 1e-9
        prints[text].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_texts_without_repeated_passages(spark, folder):
    found = by_id(sentence_spans.documents_without_repeats(spark, folder))
    assert [found[i].text for i in (0, 1, 2)] == [TEXTS[i] for i in (0, 1, 2)]
    assert found[90].text.strip() == "" and found[92].text.strip() == ""
    first, *others = (len(found[i].text) / len(TEXTS[i]) for i in range(93, 97))
    assert first == 1 and all(0.3 < x < 0.65 for x in others)


def test_filled_in_middle_restores_every_text(spark, folder):
    found = by_id(fill_middle.documents_filled_in_middle(spark, folder))
    for i, text in TEXTS.items():
        r = found[i]
        assert (r.n, r.restored_sha256) == (len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text)), sha(text))
        if r.form == "plain":
            assert (r.prefix_chars, r.middle_chars, r.output_sha256) == (None, None, sha(text))
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            assert r.output_sha256 == sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}" if r.form == "psm" else f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")


def test_clusters_of_embeddings(spark, folder):
    rows = integer_clusters.embedding_clusters(spark, folder).collect()
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 200").collect()}
    ids = sorted(stored)
    x = np.array([np.floor(1024 * np.array(stored[i], float)) for i in ids]).astype(np.int64)
    centres = x[[ids.index(i) for i in sorted(ids, key=lambda i: sha(f"3:{i}"))[:8]]]
    for turn in range(11):
        apart = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if turn < 10:
            centres = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(8)])
    least = apart.min(axis=1)
    names = [sha(",".join(map(str, c))) for c in centres.tolist()]
    assert sorted(map(tuple, rows)) == [(i, c, d, least[own == c].sum(), least.sum(), names[c]) for i, c, d in zip(ids, own, least)]


def test_main_texts_of_pages(spark, folder):
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.page_texts(spark, folder).collect()}
    want = {i: f"Note & {i}.\nMore" for i in range(40)} | {90: "", 91: ""}
    assert found == {i: (t, len(t)) for i, t in want.items()}


def test_pipeline_keeps_each_text_once(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert {0, 1, 2, 93, 94, 95, 96} <= packed
    assert len(packed & {3, 90}) == len(packed & {5, 92}) == 1
    assert not packed & {i for i, t in TEXTS.items() if len(WORD.findall(t)) < 10}
