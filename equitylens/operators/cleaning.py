"""Cleaning of the raw HR extract into a typed employee table.

Every rule is a column expression applied row by row, so the whole cleaning
step fuses into one stage. The only global facts are each numeric column's
median, computed by one aggregate over a value histogram and read by the plan
as scalar subqueries, and the de-duplication, which is one hash aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_RATING, GENDER_ALIASES, HR_NUMERIC, NO_FEEDBACK, VALID_RATINGS
from ..functions.expressions import first_digit_run, parse_number, seeded_int, seeded_unit, title_case, ws_strip


def gender_expr(c: str | Column = "gender", aliases: Mapping[str, str] = GENDER_ALIASES) -> Column:
    """Strip, look up ignoring case; unknown values (NULL too) stay exactly as they were."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k.lower()), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, F.lower(ws_strip(col))), col)


def normalize_gender(df: DataFrame, col: str = "gender", aliases: Mapping[str, str] = GENDER_ALIASES) -> DataFrame:
    return df.withColumn(col, gender_expr(col, aliases))


def normalize_title(df: DataFrame, col: str = "state_of_origin") -> DataFrame:
    """Strip Unicode white space and title-case each run of letters."""
    return df.withColumn(col, title_case(ws_strip(col)))


def rating_expr(c: str | Column = "performance_score", allowed: Sequence[str] = VALID_RATINGS, default: str = DEFAULT_RATING) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*allowed), col).otherwise(F.lit(default))


def enforce_domain(
    df: DataFrame, col: str = "performance_score", allowed: Sequence[str] = VALID_RATINGS, default: str = DEFAULT_RATING
) -> DataFrame:
    """Keep a value only if it is exactly one of ``allowed``; otherwise (NULL too) use ``default``."""
    return df.withColumn(col, rating_expr(col, allowed, default))


def coerce_numeric(df: DataFrame, cols: Sequence[str] = HR_NUMERIC) -> DataFrame:
    """Plain numbers become doubles; anything else becomes NULL."""
    return df.withColumns({c: parse_number(c) for c in cols})


def fill_constant(df: DataFrame, col: str = "feedback_text", value: str = NO_FEEDBACK) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def extract_level(df: DataFrame, col: str = "job_level", out: str = "level") -> DataFrame:
    """The first run of digits of a level code as a number: L4 -> 4.0, no digits -> NULL."""
    return df.withColumn(out, first_digit_run(col))


def median_table(df: DataFrame, cols: Sequence[str] = HR_NUMERIC, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Median and missing count of each numeric column, one row per column.

    One aggregate computes every column's median and NULL count. The exact
    median is Spark's ``percentile``, whose partial aggregate is a histogram
    of the distinct values of each task, so memory follows the distinct
    values, not the rows. With ``approx`` the median comes from
    ``percentile_approx`` and is always one of the column's values.
    """
    def median(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.percentile_approx(x, 0.5, accuracy) if approx else F.percentile(x, F.lit(0.5))

    wide = df.agg(*[x for c in cols for x in (median(c).alias(f"m_{c}"), F.count_if(F.col(c).isNull()).alias(f"n_{c}"))])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("median"), F.col(f"n_{c}").alias("filled")) for c in cols]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.column_name", "r.median", "r.filled")


def median_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with each column's exact median, for use as scalar subqueries."""
    return df.agg(*[F.percentile(F.col(c).cast("double"), F.lit(0.5)).alias(c) for c in cols])


def impute_lazily(df: DataFrame, medians: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with medians read through scalar subqueries of the plan.

    Nothing runs until the result is used, and a job that never reads a
    numeric column never computes its median.
    """
    return df.withColumns({c: F.coalesce(F.col(c), medians.select(c).scalar()) for c in cols})


def parse_hr(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of the raw extract, before imputation."""
    return raw.withColumns(
        {
            "gender": gender_expr("gender"),
            "state_of_origin": title_case(ws_strip("state_of_origin")),
            "performance_score": rating_expr("performance_score"),
            **{c: parse_number(c) for c in HR_NUMERIC},
            "feedback_text": F.coalesce(F.col("feedback_text"), F.lit(NO_FEEDBACK)),
        }
    )


@dataclass
class CleanedHR:
    """Cleaned rows before de-duplication and the one-row table of medians that filled them."""

    rows: DataFrame
    medians: DataFrame

    def distinct(self) -> DataFrame:
        """Rows equal in every column kept once."""
        return self.rows.dropDuplicates()

    def latest(self, key: str = "employee_id", order: str = "exported_at") -> DataFrame:
        """One row per employee: the one of the latest export."""
        return latest_per_key(self.rows, key, order)


def clean_latest(raw: DataFrame, key: str = "employee_id", order: str = "exported_at") -> DataFrame:
    """The cleaned row of each employee's latest export.

    Cleaning is row by row and never changes the key or the export time, so
    the latest raw row is chosen first and only it is cleaned: the row-wise
    work runs after the shuffle, spread over its partitions, on one row per
    employee. Medians still come from every raw row.
    """
    medians = median_row(coerce_numeric(raw.select(*HR_NUMERIC)), HR_NUMERIC)
    return impute_lazily(parse_hr(latest_per_key(raw, key, order)), medians, HR_NUMERIC)


def clean_hr(raw: DataFrame) -> CleanedHR:
    """Normalise gender and province, repair ratings, parse and impute numbers, fill feedback.

    The medians are taken over every input row's parsed values, copies
    included, by one aggregate that enters the plan as scalar subqueries.
    """
    parsed = parse_hr(raw)
    medians = median_row(parsed, HR_NUMERIC)
    return CleanedHR(impute_lazily(parsed, medians, HR_NUMERIC), medians)


def latest_per_key(df: DataFrame, key: str = "employee_id", order: str = "exported_at", tie: str | None = None) -> DataFrame:
    """Keep the row with the greatest ``order`` per ``key``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task ships one row per key.
    """
    ordering = [F.col(order).desc()]
    if tie is not None:
        ordering.append(F.col(tie).asc())
    w = Window.partitionBy(key).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_incomplete(df: DataFrame, subset: Sequence[str] = ("department", "job_level", "exit_status")) -> DataFrame:
    """Drop rows missing any listed column; blank strings count as present."""
    return df.dropna(how="any", subset=list(subset))


def filter_segment(df: DataFrame, **selection) -> DataFrame:
    """Keep rows matching every selection: ``"All"`` means no filter, a list means membership.

    An empty list keeps no rows; NULL never matches.
    """
    out = df
    for col, value in selection.items():
        if isinstance(value, str) and value == "All":
            continue
        if isinstance(value, (list, tuple, set)):
            vals = list(value)
            out = out.where(F.col(col).isin(*vals)) if vals else out.where(F.lit(False))
        else:
            out = out.where(F.col(col) == F.lit(value))
    return out


def select_features(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{output name: input column}``."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def encode_target(df: DataFrame, col: str = "exit_status", mapping: Mapping[str, int] | None = None, out: str = "target") -> DataFrame:
    """Map statuses to a 0/1 target (Exited 1, Active 0) and drop every other status."""
    mapping = mapping or {"Exited": 1, "Active": 0}
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, F.try_element_at(lookup, F.col(col)).cast("int")).where(F.col(out).isNotNull())


def seeded_score(df: DataFrame, key: str = "employee_id", col: str = "performance_score", lo: int = 1, hi: int = 5, seed: int = 42) -> DataFrame:
    """Overwrite ``col`` with a uniform integer in [lo, hi] drawn from the key and the seed."""
    return df.withColumn(col, seeded_int(key, seed, "performance_score", lo, hi))


def seeded_label(
    df: DataFrame,
    favoured: Column,
    key: str = "employee_id",
    out: str = "promotion_eligible",
    p_true: float = 0.7,
    p_false: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """A 0/1 label, 1 with ``p_true`` for favoured rows and ``p_false`` otherwise (NULL is not favoured)."""
    p = F.when(F.coalesce(favoured, F.lit(False)), F.lit(p_true)).otherwise(F.lit(p_false))
    return df.withColumn(out, (seeded_unit(key, seed, "promotion_eligible") < p).cast("int"))
