"""Languages of the words of code-switched text by a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, free_name, text_blocks
from .rolling import prefix_sums, slice_hashes

#: The language of a text without letters.
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Buckets of hashed features; one more, always zero, stands for none.
FEATURES = 1 << 18
GRAMS = (2, 3, 4)
#: Texts that teach each language, and words that are labelled at once.
SAMPLED, WORDS_AT_ONCE = 1500, 150_000


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-case words, one after the other, and where each word's begin.

    Words are marked as <word>. Their two- to four-letter n-grams include the
    affixes, which hold a mark; the whole word is the lexicon feature.
    """
    chars = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    sums, at, past = prefix_sums(chars), np.arange(len(chars)), np.repeat(ends, sizes)
    grid = np.full((len(chars), len(GRAMS)), FEATURES, np.int64)
    for column, k in enumerate(GRAMS):
        whole = at[at + k <= past]
        grid[whole, column] = slice_hashes(sums, whole, whole + k) % np.uint64(FEATURES)
    grid[ends - 1, 0] = slice_hashes(sums, ends - sizes, ends) % np.uint64(FEATURES)
    return grid.ravel(), (ends - sizes) * len(GRAMS)


@dataclass
class LanguageModel:
    """Weights of a trained field: features by languages, and transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of each word in each language; every distinct word is scored once."""
        place = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids, starts = word_features(list(place))
        scores = np.add.reduceat(self.weights[ids], starts)
        return scores[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]


def forward_backward(scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Posterior of each word's label and, if asked for, expected counts of neighbouring labels.

    ``scores`` is (texts, words, labels), left-aligned; ``mask`` is 1 where a text has a word.
    """
    texts, length, labels = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = forward[:, t - 1] @ move * emit[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
        step /= step.sum(axis=1, keepdims=True)
        backward[:, t] = np.where(mask[:, t + 1, None], step, 1.0)
    posterior = forward * backward
    posterior /= posterior.sum(axis=2, keepdims=True)
    posterior *= mask[:, :, None]
    if not pairs:
        return posterior, None
    joint = forward[:, :-1, :, None] * move * (emit[:, 1:] * backward[:, 1:])[:, :, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return posterior, (joint * mask[:, 1:, None, None]).sum(axis=(0, 1))


def train(texts: list[str], languages: list[str], length: int = 40, epochs: int = 6, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit the field to made-up code-switched lines, cut from texts whose language is known.

    Each line joins one to three stretches of different texts, so the words
    that change language are labelled and transitions can be learned.
    The likelihood's gradient comes from forward-backward; steps are scaled by AdaGrad.
    """
    names = sorted(set(languages))
    number: dict[str, int] = {}  # texts are held as numbers of their words
    words = [(np.array([number.setdefault(w, len(number)) for w in WORD.findall(t.lower())], np.int32), names.index(x)) for t, x in zip(texts, languages)]
    words, listed = [x for x in words if len(x[0])], list(number)
    del number
    draw = np.random.default_rng(seed)
    model = LanguageModel(names, np.zeros((FEATURES + 1, len(names))), np.zeros((len(names), len(names))))
    if not words:
        return model
    by_language = [[w for w, label in words if label == k] for k in range(len(names))]
    taught = [k for k, found in enumerate(by_language) if found]
    squares, moves = np.full(model.weights.shape, 1e-2), np.full((len(names),) * 2, 1e-2)
    for _ in range(epochs * max(1, len(words) // 64)):
        lines, gold = [], np.zeros((64, length), np.int64)
        for row in range(64):
            line: list[str] = []
            cuts = [0, *sorted(draw.integers(1, length, draw.integers(0, 3))), length]
            for a, b in zip(cuts, cuts[1:]):
                label = taught[draw.integers(len(taught))]
                source = by_language[label][draw.integers(len(by_language[label]))]
                at = int(draw.integers(max(1, len(source) - (b - a) + 1)))
                part = source[at : at + b - a]
                gold[row, len(line) : len(line) + len(part)] = label
                line += [listed[w] for w in part]
            lines.append(line)
        mask = np.arange(length) < np.array([len(x) for x in lines])[:, None]
        flat = [w for line in lines for w in line]
        ids, starts = word_features(flat)
        scores = np.zeros((64, length, len(names)))
        scores[mask] = np.add.reduceat(model.weights[ids], starts)
        posterior, pairs = forward_backward(scores, mask, model.transitions, pairs=True)
        truth = np.eye(len(names))[gold] * mask[:, :, None]
        seen = np.einsum("rti,rtj->ij", truth[:, :-1], truth[:, 1:])
        touched, place = np.unique(ids, return_inverse=True)
        slope = np.zeros((len(touched), len(names)))
        np.add.at(slope, place, np.repeat((truth - posterior)[mask], np.diff([*starts, len(ids)]), axis=0))
        slope = slope / 64 - 1e-5 * model.weights[touched]
        squares[touched] += slope**2
        model.weights[touched] += rate * slope / np.sqrt(squares[touched])
        model.weights[FEATURES] = 0
        change = (seen - pairs) / 64
        moves += change**2
        model.transitions += rate * change / np.sqrt(moves)
    model.weights = model.weights.astype(np.float32)
    return model


def label_texts(model: LanguageModel, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """(position, posterior of each word) of every text with letters; texts of like length share their steps."""
    words = [WORD.findall(t.lower()) if t else [] for t in texts]
    order = sorted((i for i, w in enumerate(words) if any(c.isalpha() for x in w for c in x)), key=lambda i: -len(words[i]))
    at = 0
    while at < len(order):
        longest = len(words[order[at]])
        group = order[at : at + max(1, WORDS_AT_ONCE // longest)]
        at += len(group)
        mask = np.arange(longest) < np.array([len(words[i]) for i in group])[:, None]
        scores = np.zeros((*mask.shape, len(model.languages)))
        scores[mask] = model.word_scores([w for i in group for w in words[i]])
        posterior, _ = forward_backward(scores, mask, model.transitions)
        for row, i in enumerate(group):
            yield i, posterior[row, : len(words[i])]


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = SAMPLED) -> LanguageModel | None:
    """Train on at most ``most`` distinct texts of each language, taken by the hash of the text.

    Rows without a text or a language teach nothing; without any the result is None.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    known = known.withColumn("h", F.xxhash64("text"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("h").alias("n"))
    share = F.pmod("h", F.lit(1 << 30)) / F.lit(1 << 30)
    # One row for each language, so that texts are thinned out before any of them is moved.
    some = known.join(F.broadcast(sizes), "lang").where(share < 2 * most / F.col("n")).dropDuplicates(["lang", "h"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    rows = sorted((r["lang"], r["h"], r["text"]) for r in some.withColumn("k", place).where(F.col("k") <= most).collect())
    return train([r[2] for r in rows], [r[0] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", prefix: str = "lang", with_runs: bool = True) -> DataFrame:
    """``docs`` with the language of each text: ``<prefix>_pred``, ``<prefix>_score`` and ``<prefix>_runs``.

    The field labels every word; the language with the largest posterior over
    all words is predicted, and the score is its mean. The runs are stretches
    of words of one language, in order. Null texts, texts without letters and all texts without
    a model are ``und`` with score 0 and no runs; without ``with_runs`` no text has any. All rows and columns stay.
    """

    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.tolist()
            rows: list[tuple] = [(UNDETERMINED, 0.0, [])] * len(texts)
            for block in text_blocks(texts) if model else ():
                for i, posterior in label_texts(model, texts[block]):
                    mean, labels = posterior.mean(axis=0), posterior.argmax(axis=1)
                    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)] if with_runs else []
                    runs = [(model.languages[labels[a]], b - a) for a, b in zip(cuts, cuts[1:])]
                    best = int(mean.argmax())
                    rows[block.start + i] = (model.languages[best], min(1.0, float(mean[best])), runs)
            yield pd.DataFrame(rows, columns=["pred", "score", "runs"])

    found = F.pandas_udf(labelled, "pred string, score double, runs array<struct<lang: string, words: int>>")
    return _with_parts(docs, found(F.col(text_col)), {f"{prefix}_{x}": x for x in ("pred", "score", "runs")})


def _with_parts(docs: DataFrame, result: Column, parts: dict[str, str]) -> DataFrame:
    whole = free_name(docs, "result")
    return docs.withColumn(whole, result).select(*docs.columns, *(F.col(whole)[part].alias(name) for name, part in parts.items()))


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sure: float = 0.9) -> DataFrame:
    """The rows of ``docs`` whose text has a language; a missing one is filled in and a wrong one corrected.

    The field learns from the rows' own labels. Where it gives another language a score of ``sure`` or more, that
    one takes the label's place; texts that mix languages keep theirs. Null texts, empty ones and those
    without letters go. Repeated rows stay. If no row has a label, nothing is filled in. All other columns are returned as they are.
    """
    model = learn_languages(docs, text_col, lang_col)
    if model is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    prefix = free_name(docs, "found")
    found = F.col(f"{prefix}_pred")
    kept = identify_languages(docs, model, text_col, prefix, with_runs=False).where(found != UNDETERMINED)
    label = F.when(F.col(f"{prefix}_score") >= sure, found).otherwise(F.coalesce(lang_col, found))
    return kept.select(*(label.alias(c) if c == lang_col else F.col(c) for c in docs.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_runs")
