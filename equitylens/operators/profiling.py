"""Profiles and summaries of an employee table: the tables behind the dashboards.

All are grouped aggregates. Exact quantiles use Spark's ``percentile``, whose
partial aggregate is a histogram of distinct values, so memory follows the
number of distinct values of a group, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import NO_FEEDBACK, STOP_WORDS
from ..functions.expressions import first_digit_run, ws_strip
from ..functions.sizing import ordered_positions

QUARTILES = (0.25, 0.5, 0.75)


def _long(df: DataFrame, cols: Sequence[str], value_type: str | None = None, name: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(by, column_name, value)`` rows."""
    items = [
        F.struct(F.lit(c).alias("column_name"), (F.col(c).cast(value_type) if value_type else F.col(c)).alias(name))
        for c in cols
    ]
    return df.select(*by, F.explode(F.array(*items)).alias("kv")).select(*by, "kv.column_name", f"kv.{name}")


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null value of each column (within its scope), compared exactly."""
    return (
        _long(df, cols, "string", by=by)
        .where(F.col("value").isNotNull())
        .groupBy(*by, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_shares(df: DataFrame, col: str, by: Sequence[str] = (), scale: float = 100.0) -> DataFrame:
    """Count and share of each non-null value within its scope, unrounded."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("pct", F.col("n") * F.lit(scale) / total)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values with their 1-based position in binary order."""
    d = df.select(col).where(F.col(col).isNotNull()).distinct()
    return ordered_positions(d, [F.col(col).asc()], "position")


def group_mean(df: DataFrame, key: str, value: str, grouping: str) -> DataFrame:
    """Mean of ``value`` per non-null ``key`` and how many values were averaged."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean"))
        .select(F.lit(grouping).alias("grouping"), "key_value", "n", "mean")
    )


def group_profile(df: DataFrame, key: str | list[str], values: dict[str, str]) -> DataFrame:
    """Row count and the mean of each value column per non-null key."""
    keys = [key] if isinstance(key, str) else key
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(src).alias(out) for out, src in values.items()])
    )


def crosstab_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Rows per occurring pair of non-null values."""
    return df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))


def crosstab_pct(df: DataFrame, dims: Sequence[str], col: str = "exit_status", values: Sequence[str] = ("Active", "Exited")) -> DataFrame:
    """Row percentages of ``values`` of ``col`` per key of each dimension; other values not counted."""
    counted = df.where(F.col(col).isin(*values))
    long = counted.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key_value")) for d in dims])).alias("kv"),
        F.col(col).alias("_status"),
    ).select("kv.dimension", "kv.key_value", "_status")
    agg = long.where(F.col("key_value").isNotNull()).groupBy("dimension", "key_value").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("_status") == v).alias(f"_{i}") for i, v in enumerate(values)],
    )
    return agg.select(
        "dimension",
        "key_value",
        "total",
        *[(F.col(f"_{i}") * F.lit(100.0) / F.col("total")).alias(f"{v.lower()}_pct") for i, v in enumerate(values)],
    )


def pivot_mean(df: DataFrame, row: str, col: str, value: str, values: dict[str, str]) -> DataFrame:
    """``row`` x ``col`` matrix of the mean of ``value``, columns in a fixed order.

    ``values`` maps each pivot value to its output column name; giving the
    values up front saves Spark the job that would find them.
    """
    piv = df.where(F.col(row).isNotNull()).groupBy(row).pivot(col, list(values)).agg(F.avg(value))
    return piv.select(row, *[F.col(f"`{v}`").alias(out) for v, out in values.items()])


def _whiskers(values: DataFrame, quart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whiskers and outlier counts from quartiles and counted values ``(keys, x, n)``, in one pass.

    The whiskers are the furthest values within the bounds, so what lies outside them lies outside the bounds.
    """
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    return values.join(quart.select(*keys, "q1", "q3"), list(keys)).groupBy(*keys).agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.sum(F.when((F.col("x") < lo) | (F.col("x") > hi), F.col("n")).otherwise(0)).cast("bigint").alias("outliers"),
    )


def box_stats(df: DataFrame, key: str, value: str, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within 1.5 IQR, outliers.

    Rows are first reduced to a histogram ``(key, value, count)`` from which all
    is computed. With ``approx`` the quartiles come from ``percentile_approx``, are
    values of the group, and the rows are joined to them directly, without a shuffled histogram.
    """
    base = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).cast("string").alias("key_value"), F.col(value).cast("double").alias("x")
    )
    hist = base.withColumn("n", F.lit(1)) if approx else base.groupBy("key_value", "x").agg(F.count(F.lit(1)).alias("n"))
    if approx:
        q = base.groupBy("key_value").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("x", list(QUARTILES), accuracy).alias("_q")
        )
    else:
        q = hist.groupBy("key_value").agg(
            F.sum("n").cast("bigint").alias("n"), F.percentile(F.col("x"), F.array(*[F.lit(p) for p in QUARTILES]), F.col("n")).alias("_q")
        )
    q = q.select("key_value", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return q.join(_whiskers(hist, q, ["key_value"]), "key_value").select(
        "key_value", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def _pearson(x: Column, y: Column) -> Column:
    """Sample covariance over the product of sample standard deviations, NULL when undefined."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    r = F.try_divide(F.covar_samp(x, y), sx * sy)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((sx > 0) & (sy > 0) & r.isNotNull(), clamped)


def corr_pair(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per non-null key, with the row count."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), _pearson(F.col(x).cast("double"), F.col(y).cast("double")).alias("r")
    )


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair of ``cols`` and its Pearson correlation, in one aggregate."""
    pairs = [(a, b) for a in cols for b in cols]
    aggs = [_pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"{a}__{b}").alias("r")) for a, b in pairs])).alias("kv")
    ).select("kv.x", "kv.y", "kv.r")


def term_frequencies(
    df: DataFrame, col: str = "feedback_text", stopwords: Sequence[str] = STOP_WORDS, n: int = 200, skip: Sequence[str] = (NO_FEEDBACK,)
) -> DataFrame:
    """The ``n`` most frequent words outside ``stopwords``, with a weight relative to the top count.

    Words are maximal runs of Unicode letters in the lower-cased text. Counting
    is a distributed aggregate; only the top ``n`` rows reach the final sort.
    """
    text = F.lower(F.col(col))
    empty = ws_strip(text).isin("", *[s.lower() for s in skip]) | F.col(col).isNull()
    words = df.where(~empty).select(F.explode(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1)).alias("word"))
    counts = words.where(~F.col("word").isin(*stopwords)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    # At most ``n`` rows remain, so one window over them is bounded.
    whole = Window.partitionBy()
    return top.select(
        "word",
        "count",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        (F.col("count") / F.max("count").over(whole)).alias("weight"),
    )


def describe_all(df: DataFrame, numeric: Sequence[str], text: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Summary statistics of numeric and text columns in one table, for all rows or per scope."""
    num = _long(df, numeric, "double", by=by).groupBy(*by, "column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile(F.col("value"), F.array(*[F.lit(p) for p in QUARTILES])).alias("_q"),
        F.max("value").alias("max"),
    )
    num = num.select(
        *by, "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
        F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
    )
    counts = value_counts(df, text, by)
    txt = counts.groupBy(*by, "column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"),
    )
    none = F.lit(None).cast("double")
    txt = txt.select(
        *by, "column_name", "count", none.alias("mean"), none.alias("std"), none.alias("min"), none.alias("q1"),
        none.alias("median"), none.alias("q3"), none.alias("max"), "distinct", "top", "freq",
    )
    # Columns without a single non-null value still get their row.
    names = df.groupBy(*by).agg(F.lit(0)).select(*by, F.explode(F.array(*(F.lit(c) for c in text))).alias("column_name"))
    keys = [*by, "column_name"]
    txt = names.join(txt, keys, "left").select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), *[c for c in txt.columns if c not in (*keys, "count")])
    return num.unionByName(txt)


def ranked(df: DataFrame, key: str, value: str, mean_col: str = "mean_salary") -> DataFrame:
    """Mean of ``value`` per non-null key, positioned from the lowest mean; ties by key."""
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias(mean_col))
    return ordered_positions(agg, [F.col(mean_col).asc(), F.col(key).asc()], "position")


def preview(df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by an explicit order; each task keeps only its own top ``n``."""
    out = df.orderBy(*order_by).limit(n)
    return out.select(*cols) if cols else out


def with_level(df: DataFrame, col: str = "job_level", out: str = "level") -> DataFrame:
    return df.withColumn(out, first_digit_run(col))


def region_profile(df: DataFrame, region: str = "state_of_origin") -> DataFrame:
    """Per region: rows, female ratio, mean level, mean salary and mean age."""
    d = with_level(df).where(F.col(region).isNotNull() & F.col("gender").isNotNull() & F.col("level").isNotNull())
    return d.groupBy(region).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.col("gender") == "Female") / F.count(F.lit(1))).alias("female_ratio"),
        F.avg("level").alias("avg_level"),
        F.avg("salary").alias("avg_salary"),
        F.avg("age").alias("avg_age"),
    )
