"""Quality rules: word, symbol and repetition counts, and lines that a host repeats across documents.

Only DataFrame functions run here; the text never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize
from .common import WORD_GAP, documents, free_name, row_key

SYMBOLS = "#*$%&|<>"
#: Fewer words than this make no document, before or after lines are removed.
MIN_WORDS = 10
#: At most this percentage of the words may lie in repeated five-word windows.
MAX_REPEATED = 20
#: A line is above the limit when more documents of its host carry it than this many and this share.
MAX_DOCUMENTS, MAX_SHARE = 10, 0.05


def _line_key(host: Column, line: Column) -> Column:
    """Hash of a line within its host, whatever its case and white space."""
    return F.xxhash64(host, F.trim(F.regexp_replace(F.lower(line), WORD_GAP, " ")))


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """A stored row of counts and line keys for each document, numbered by ``row``.

    Each step is a projection of its own, so that an array is built once however often it is used.
    """
    d = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("raw"))
    d = d.select("id", "host", row_key("id", "host", "raw").alias("key"), F.coalesce("raw", F.lit("")).alias("text"))
    d = d.withColumns({"words": F.array_remove(F.split("text", WORD_GAP), ""), "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    d = d.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "lines": F.transform("lines", lambda x: F.struct(_line_key(F.col("host"), x).alias("line"), F.size(F.array_remove(F.split(x, WORD_GAP), "")).alias("words"))),
    }).drop("words")
    at = lambda i, k: F.get("hashes", i + k)
    none = F.array().cast("array<long>")
    d = d.withColumn("windows", F.when(F.size("hashes") >= 5, F.transform(F.sequence(F.lit(0), F.size("hashes") - 5), lambda i: F.xxhash64(*(at(i, k) for k in range(5))))).otherwise(none)).drop("hashes")
    # Sort the windows only where some repeat: equal ones are then neighbours.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    d = d.withColumn("sorted", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    same = lambda x, i: F.coalesce(x["h"] == F.get("sorted", i)["h"], F.lit(False))
    d = d.withColumn("starts", F.sort_array(F.transform(F.filter("sorted", lambda x, i: F.when(i > 0, same(x, i - 1)).otherwise(False) | same(x, i + 1)), lambda x: x["i"]))).drop("sorted")
    covered = F.transform("starts", lambda p, i: F.least(F.lit(5), F.coalesce(F.get("starts", i + 1) - p, F.lit(5))).cast("long"))
    d = d.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long"))
    kept = ["id", "key", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]
    return materialize(d.select(F.monotonically_increasing_id().alias("row"), *kept), "line_rule_counts")


def _repeated_lines(rows: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """(row, line, words) of every line that its host repeats across documents of their own.

    Equal texts count once. Only documents that mostly consist of lines of their
    own are counted, for a line as for its host's size, so the lines of an article
    with many near copies aren't taken for those of a site and don't hide them either.
    """
    text = F.xxhash64(F.col("lines.line"), "n_words", "word_chars").alias("text")
    texts = rows.select("row", "host", "n_words", text)
    lines = rows.select("row", text, F.explode("lines").alias("x")).select("row", "text", "x.line", "x.words")
    frequent = lines.groupBy("line").agg(F.countDistinct("text").alias("n")).where(F.col("n") > max_documents).select("line")
    found = materialize(lines.join(frequent, "line"), "line_rule_frequent")
    shared = found.groupBy("row").agg(F.sum("words").alias("shared"))
    own = texts.join(shared, "row", "left").where("shared IS NULL OR 2 * shared <= n_words")
    hosts = own.select("host", "text").distinct().groupBy("host").agg(F.count("*").alias("size"))
    hosts = hosts.select(F.col("host").alias("of"), F.greatest(F.lit(float(max_documents)), F.lit(max_share) * F.col("size")).alias("limit"))
    counted = found.join(own.where("shared IS NOT NULL").select("row", "host"), "row").groupBy("host", "line").agg(F.countDistinct("text").alias("n"))
    sure = counted.join(hosts, F.col("host").eqNullSafe(F.col("of"))).where("n > limit").select("line")
    return found.join(sure, "line").select("row", "line", "words")


def _judged(rows: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    removed = _repeated_lines(rows, max_documents, max_share).groupBy("row").agg(F.sum("words").alias("removed"), F.collect_set("line").alias("cut"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    out = rows.drop("lines").join(removed, "row", "left").withColumn("n_removed_words", F.coalesce("removed", F.lit(0)).cast("long"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("n_words") - F.col("n_removed_words") >= MIN_WORDS))


def line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``id_col``, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in five-word windows that occur twice or more in the text),
    base_failed, kept, and n_removed_words (words in lines that the host
    repeats across documents). A document is kept if it has ten words or more,
    at most a fifth of them in repeated windows, and ten words left without the removed lines.

    A null text counts as empty and isn't kept. Rows with a null host form one
    host. Repeated rows are each judged, but count as one document of the host.
    An empty table gives an empty table; other columns are ignored.
    """
    judged = _judged(_measured(docs, id_col, text_col, host_col), max_documents, max_share)
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words")


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """The rows of ``docs`` that ``line_rules`` keeps, without the lines that their host repeats.

    All columns are returned; only the text changes, and only where it has such lines.
    """
    judged = _judged(_measured(docs, id_col, text_col, host_col), max_documents, max_share)
    good = judged.where("kept").groupBy("key").agg(F.first("cut").alias("cut"))
    key, cut, wanted = free_name(docs, "row_key"), free_name(docs, "cut_lines"), free_name(docs, "wanted_key")
    good = good.select(F.col("key").alias(wanted), F.col("cut").alias(cut))
    left = F.filter(F.split(text_col, "\n"), lambda x: ~F.array_contains(cut, _line_key(F.col(host_col), x)))
    joined = docs.withColumn(key, row_key(id_col, host_col, text_col)).join(good, F.col(key) == F.col(wanted))
    return joined.withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))).select(*docs.columns)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, with the source as the host."""
    return line_rules(documents(spark, data_dir))
