"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.strip()`` treats as white space: ASCII controls
# tab..carriage return, the file/group/record/unit separators, NEL, and every
# Unicode space separator (category Z: no-break space, em space, line and
# paragraph separators, ...).
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

# A plain number: optional sign, digits, optional dot followed by digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_strip(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(col_of(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def ws_collapse(c: str | Column) -> Column:
    """Turn every run of Unicode white space into one space and strip the ends."""
    return ws_strip(F.regexp_replace(col_of(c), f"{WS_CLASS}+", " "))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each maximal run of letters, lower-case the rest.

    Non-letters (hyphen, apostrophe, digits, spaces) end a run, so
    ``port-d'argent`` becomes ``Port-D'Argent``. Accented letters are letters.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(col_of(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def parse_number(c: str | Column) -> Column:
    """Text to double when it is a plain number after stripping, else NULL.

    ``try_cast`` alone would accept ``NaN``, ``12d`` or ``Infinity``; the regex
    gate rejects them, and ANSI mode never throws.
    """
    s = ws_strip(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale, round half to even, unscale: the way numpy rounds floats."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def pct(a: str | Column, b: str | Column, digits: int = 1) -> Column:
    """``a * 100 / b`` rounded half to even; NULL when ``b`` is 0 or NULL."""
    return round_half_even(F.try_divide(col_of(a).cast("double") * F.lit(100.0), col_of(b).cast("double")), digits)


def seeded_unit(key: str | Column, seed: int, salt: str) -> Column:
    """A uniform draw in [0, 1) that depends only on ``key``, ``seed`` and ``salt``.

    The top 53 bits of a 64-bit xxhash give a double with full precision, so the
    draw is the same on every run, partitioning and row order.
    """
    h = F.xxhash64(F.lit(salt), F.lit(seed), col_of(key))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def seeded_int(key: str | Column, seed: int, salt: str, lo: int, hi: int) -> Column:
    """A uniform integer in ``[lo, hi]`` that depends only on ``key`` and ``seed``."""
    n = hi - lo + 1
    return (F.floor(seeded_unit(key, seed, salt) * F.lit(n)) + F.lit(lo)).cast("int")


def first_digit_run(c: str | Column) -> Column:
    """The first maximal run of ASCII digits as a double, NULL when there is none."""
    run = F.regexp_extract(col_of(c), r"([0-9]+)", 1)
    return F.when(run != "", run.try_cast("double"))
