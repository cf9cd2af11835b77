"""Document fingerprints that subtract: the difference of two names the paragraphs that differ.

An invertible Bloom lookup sketch keeps, for each cell, how many paragraph
digests fell into it, their exclusive-or and that of their check hashes. Every
digest goes into one cell of each of three tables. Equal paragraphs cancel when one sketch
is subtracted from another; a cell with a single digest left gives it away, and taking
it out of its other cells uncovers more.

A fingerprint is a row of such sketches, one for each range of digests. Their number is a power of
two that grows with the text, so neighbours can be added up until two fingerprints are of one
size. If nothing can be taken out of a difference any more, the larger sketches are tried. Likeness is read from
fingerprints alone. Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents

#: A paragraph is a line, cut after so many characters.
PARAGRAPH = 100
#: Cells in each of the three tables of a sketch, and the digests it holds at most on average.
CELLS, SHARE = 8, 8


def _zero() -> Column:
    return F.lit(0).cast("long")


def digests(text: Column) -> Column:
    """The distinct hashes of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PARAGRAPH}}}"), F.lit(0)), lambda p: F.xxhash64(p)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _falls_into(digest: Column, cell: Column, cells: int) -> Column:
    """Whether a digest belongs to a cell; cells are numbered through the three tables."""
    shifted = F.when(cell < cells, digest).when(cell < 2 * cells, F.shiftright(digest, 20)).otherwise(F.shiftright(digest, 40))
    return F.pmod(shifted, F.lit(cells)) == cell % cells


def _xor(items: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, _zero(), lambda a, x: a.bitwiseXOR(value(x)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit((1 << 32) - 1))


def sketch(items: Column, cells: int) -> Column:
    """The cells (n, key, check) of an array of digests."""

    def cell(i: Column) -> Column:
        return _let(F.filter(items, lambda d: _falls_into(d, i, cells)), lambda own: F.struct(F.size(own).alias("n"), _xor(own, lambda d: d).alias("key"), _xor(own, _check).alias("check")))

    return F.transform(F.sequence(F.lit(0), F.lit(3 * cells - 1)), cell)


def subtract(a: Column, b: Column) -> Column:
    """The sketch of what only one of two sketches holds."""
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"), x["check"].bitwiseXOR(y["check"]).alias("check")))


def peel(difference: Column, cells: int) -> Column:
    """The digests that a difference of sketches holds, or null if they can't all be recovered."""
    none = F.array().cast("array<long>")
    start = F.struct(difference.alias("cells"), none.alias("found"), F.lit(True).alias("more"))

    def take_out(state: Column, pure: Column) -> Column:
        def left(x: Column, i: Column) -> Column:
            return _let(F.filter(pure, lambda p: _falls_into(p["key"], i, cells)), lambda own: F.when(F.size(own) == 0, x).otherwise(F.struct(
                (x["n"] - F.aggregate(own, F.lit(0), lambda a, p: a + p["n"])).alias("n"),
                x["key"].bitwiseXOR(_xor(own, lambda p: p["key"])).alias("key"),
                x["check"].bitwiseXOR(_xor(own, lambda p: _check(p["key"]))).alias("check"),
            )))

        return F.struct(F.transform(state["cells"], left).alias("cells"), F.concat(state["found"], F.transform(pure, lambda p: p["key"])).alias("found"), F.lit(True).alias("more"))

    def step(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.transform(F.filter(state["cells"], lambda x: (F.abs(x["n"]) == 1) & (x["check"] == _check(x["key"]))), lambda x: F.struct(x["n"].alias("n"), x["key"].alias("key"))))
        stopped = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(False).alias("more"))
        return F.when(~state["more"], state).otherwise(_let(pure, lambda p: F.when(F.size(p) == 0, stopped).otherwise(take_out(state, p))))

    clean = lambda state: ~F.exists(state["cells"], lambda x: (x["n"] != 0) | (x["key"] != 0) | (x["check"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(3 * cells)), start, step, lambda state: F.when(clean(state), state["found"]))


def fingerprint(items: Column) -> Column:
    """The sketches of a text's digests, ordered by the range of digests that each one holds.

    Digests are dealt out by their highest bits, in two steps, so that the work stays near their number.
    """
    bits = lambda d: F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size(d), F.lit(1)) / SHARE))).cast("int")

    def dealt(part: Column, after: Column, count: Column) -> Column:
        """The digests of ``part`` in one array for each value of ``count`` bits, which follow the ``after`` highest."""
        value = lambda d: F.call_function("shiftrightunsigned", F.call_function("shiftleft", d, after), 64 - count)
        parts = F.transform(F.sequence(F.lit(0), F.call_function("shiftleft", F.lit(1), count) - 1), lambda i: F.filter(part, lambda d: value(d) == i))
        return F.when(count == 0, F.array(part)).otherwise(parts)

    def all_dealt(s: Column) -> Column:
        return F.flatten(F.transform(dealt(s["items"], F.lit(0), s["first"]), lambda part: dealt(part, s["first"], s["second"])))

    # Each value is bound before it is used inside another function, which would compute it anew for every digest.
    known = _let(_let(items, lambda d: F.struct(d.alias("items"), bits(d).alias("bits"))), lambda s: F.struct(
        s["items"].alias("items"), F.shiftright(s["bits"], 1).alias("first"), (s["bits"] - F.shiftright(s["bits"], 1)).alias("second")))
    return F.transform(_let(known, all_dealt), lambda part: sketch(part, CELLS))


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] + y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"), x["check"].bitwiseXOR(y["check"]).alias("check")))


def fold(sketches: Column, size: Column) -> Column:
    """A fingerprint of ``size`` sketches: as many neighbours as needed are added up."""
    many = (F.size(sketches) / size).cast("int")
    merged = lambda i: F.aggregate(F.slice(sketches, i * many + 2, many - 1), F.get(sketches, i * many), _add)
    return F.when(many <= 1, sketches).otherwise(F.transform(F.sequence(F.lit(0), size - 1), merged))


def _held(sketch_: Column) -> Column:
    """How many digests a sketch holds: each is in one cell of the first table."""
    return F.aggregate(F.slice(sketch_, 1, CELLS), F.lit(0), lambda n, x: n + x["n"])


def _differing(a: Column, b: Column, own_a: Column, own_b: Column) -> Column:
    """How many digests only one of two sketches holds.

    If their difference can't be peeled, each is at its own, larger size. What even then can't be told apart counts as different.
    """
    alone = lambda own: F.aggregate(F.transform(own, lambda x: peel(x, CELLS)), F.array().cast("array<long>"), lambda found, x: F.concat(found, x))
    apart = _let(F.struct(alone(own_a).alias("a"), alone(own_b).alias("b")), lambda x: F.size(F.array_except(x["a"], x["b"])) + F.size(F.array_except(x["b"], x["a"])))
    # The size of a null array is null only by this test.
    count = _let(peel(subtract(a, b), CELLS), lambda found: F.when(found.isNotNull(), F.size(found)))
    return F.coalesce(count, F.when(apart >= 0, apart), _held(a) + _held(b))


def likeness(a: Column, b: Column) -> Column:
    """Twice the number of shared paragraphs over that of all, read from two fingerprints; two empty ones are alike."""

    def compared(s: Column) -> Column:
        size = F.least(F.size(s["a"]), F.size(s["b"]))
        own = lambda x, i: F.slice(x, i * (F.size(x) / size).cast("int") + 1, (F.size(x) / size).cast("int"))
        pairs = F.arrays_zip(fold(s["a"], size).alias("a"), fold(s["b"], size).alias("b"))
        differ = F.transform(pairs, lambda p, i: _differing(p["a"], p["b"], own(s["a"], i), own(s["b"], i)))
        total = F.aggregate(F.concat(s["a"], s["b"]), F.lit(0), lambda n, x: n + _held(x))
        return F.when(total == 0, 1.0).otherwise(1 - F.aggregate(differ, F.lit(0), lambda n, x: n + x) / total)

    return _let(F.struct(a.alias("a"), b.alias("b")), compared)


def as_text(sketches: Column) -> Column:
    """A fingerprint as a string: key, check and count of each cell in hexadecimal digits, nothing for an empty one."""
    digits = lambda x, n: F.lpad(F.hex(x), n, "0")
    cell = lambda x: F.when((x["n"] == 0), "").otherwise(F.concat(digits(x["key"], 16), digits(x["check"], 8), F.hex(x["n"])))
    return F.array_join(F.transform(F.flatten(sketches), cell), ",")


def from_text(text: Column) -> Column:
    """The fingerprint that ``as_text`` wrote."""
    number = lambda x, a, n: F.conv(F.substring(x, a, n), 16, 10).cast("long")
    key = lambda x: F.shiftleft(number(x, 1, 8), 32).bitwiseOR(number(x, 9, 8))
    cell = lambda x: F.when(x == "", F.struct(F.lit(0).alias("n"), _zero().alias("key"), _zero().alias("check"))).otherwise(
        F.struct(number(x, 25, 8).cast("int").alias("n"), key(x).alias("key"), number(x, 17, 8).alias("check")))
    return _let(F.transform(F.split(text, ","), cell), lambda cells: F.transform(F.sequence(F.lit(0), (F.size(cells) / (3 * CELLS)).cast("int") - 1), lambda i: F.slice(cells, i * 3 * CELLS + 1, 3 * CELLS)))


def with_next_text(docs: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """(id, text, next) with the text of the next document in descending order of ids, the first one's after the last.

    Ids are cut into ranges of like size, and each range is ordered on its own.
    Between ranges only the first text of each is passed on. Equal ids are ordered by a hash of the text; null ids come last.
    """
    d = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = d.agg(F.percentile_approx(F.col("id").cast("double"), shares or [0.5], 10 * buckets).alias("c")).first()["c"] or [0.0]
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    d = d.withColumns({"at": F.col("id").cast("double"), "h": F.xxhash64("text")})
    d = Bucketizer(splits=splits, inputCol="at", outputCol="range", handleInvalid="keep").transform(d)
    d = d.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(F.col("range")).cast("int")).drop("at")
    firsts = d.groupBy("range").agg(F.max_by("text", F.struct("id", "h")).alias("first_text"))
    order = Window.orderBy(F.desc("range"))
    ranges = d.select("range").distinct().withColumns({"after": F.lead("range").over(order), "top": F.max("range").over(Window.orderBy(F.desc("range")))})
    ranges = ranges.select("range", F.coalesce("after", "top").alias("after"))
    across = ranges.join(firsts.withColumnRenamed("range", "after"), "after").select("range", "first_text")
    within = Window.partitionBy("range").orderBy(F.desc("id"), F.desc("h"))
    led = d.withColumn("lead", F.lead("text").over(within))
    return led.join(across, "range").select("id", "text", F.coalesce("lead", "first_text").alias("next"))


def fingerprint_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they and the next document are.

    The edited version ends in the start of the next document (in descending
    order of ids): its last third of characters is replaced. Returns ``id_col``, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (0 to 1).

    Null texts count as empty. Equal texts have equal fingerprints. Repeated rows are
    each other's next document. A single document is its own. An empty table gives an empty table.
    """
    if buckets is None:
        buckets = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    d = with_next_text(docs, id_col, text_col, buckets).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    d = d.withColumn("edited_text", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next", F.lit(1), cut)))
    made = F.struct(*(fingerprint(digests(F.col(text))).alias(name) for name, text in (("own", "text"), ("edited", "edited_text"), ("after", "next"))))
    found = _let(made, lambda x: F.struct(
        as_text(x["own"]).alias("fingerprint"), as_text(x["edited"]).alias("edited_fingerprint"),
        likeness(x["own"], x["edited"]).alias("near_edited"), likeness(x["own"], x["after"]).alias("near_next"),
    ))
    d = d.select(F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"), found.alias("found"))
    return d.select(id_col, "n_chars", "edited_sha256", "found.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and likenesses of all documents."""
    return fingerprint_versions(documents(spark, data_dir))
