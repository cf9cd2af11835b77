"""What was true when: dated periods of equal records, and the state of the staff at each quarter's end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTER_KEYS = ("org_id", "gender")


def periods(rows: DataFrame, key: str = "employee_id", at: str = "exported_at") -> DataFrame:
    """Runs of rows that are equal but for their time, one row each: the values, version, valid_from and valid_to.

    A state that comes back after another is a new period. Periods of a key neither overlap nor leave
    gaps, and the last one is open. Only the order of times counts, not that of the rows.
    """
    values = [c for c in rows.columns if c not in (key, at)]
    time = Window.partitionBy(key).orderBy(at)
    before = F.lag(F.struct(*values)).over(time)
    starts = rows.withColumn("_new", ~F.struct(*values).eqNullSafe(before)).where("_new")
    return starts.select(
        key, F.row_number().over(time).cast("int").alias("version"), *values,
        F.col(at).alias("valid_from"), F.lead(at).over(time).alias("valid_to"),
    )


def quarterly_states(rows: DataFrame, key: str = "employee_id", at: str = "exported_at") -> tuple[DataFrame, DataFrame]:
    """(quarters, states): the quarters with any row, numbered, and from when to when each key's last row of a quarter holds.

    ``since`` and ``until`` are quarter numbers, the latter exclusive. A state is carried forward until the
    next quarter with a row of its key, and stored once however long it holds.
    """
    dated = rows.withColumn("quarter", F.date_trunc("quarter", at).cast("date"))
    found = dated.select("quarter").distinct()
    # One row for each quarter of the table's whole span.
    quarters = found.select("quarter", F.row_number().over(Window.orderBy("quarter")).alias("no"))
    last = Window.partitionBy(key, "quarter").orderBy(F.col(at).desc())
    states = dated.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n").join(F.broadcast(quarters), "quarter")
    time = Window.partitionBy(key).orderBy("no")
    end = quarters.agg(F.max("no") + 1).scalar()
    return quarters, states.withColumns({
        "since": F.col("no"), "until": F.coalesce(F.lead("no").over(time), end),
        "first": F.row_number().over(time) == 1, "was_exited": F.coalesce(F.lag(exited()).over(time), F.lit(False)),
    }).drop("quarter", "no")


def exited() -> Column:
    return F.coalesce(F.col("exit_status") == "Exited", F.lit(False))


def equity_by_quarter(rows: DataFrame, reviews: DataFrame, by: Sequence[str] = QUARTER_KEYS) -> DataFrame:
    """Representation, newcomers, exits and promotions of every quarter, employer and gender.

    A state adds to its group when it begins and is taken off when it ends; running sums over the
    quarters give the staff at each one's end. So an unchanged employee costs two
    rows, not one for each quarter. Reviews count for the group that their employee belongs to in that quarter.
    """
    cols = ["employee_id", *by, "exit_status", "exported_at"]
    quarters, states = quarterly_states(rows.select(*cols))
    one = lambda condition: F.when(condition, 1).otherwise(0)
    begins = F.struct(F.col("since").alias("no"), F.lit(1).alias("states"), one(~exited()).alias("staff"), one(F.col("first")).alias("first_seen"), one(exited() & ~F.col("was_exited")).alias("exits"))
    ends = F.struct(F.col("until").alias("no"), F.lit(-1).alias("states"), (-one(~exited())).alias("staff"), F.lit(0).alias("first_seen"), F.lit(0).alias("exits"))
    changes = states.select(*by, F.explode(F.array(begins, ends)).alias("c")).select(*by, "c.*")
    changes = changes.groupBy(*by, "no").agg(*(F.sum(c).alias(c) for c in ("states", "staff", "first_seen", "exits")))

    held = reviews.where(F.col("eligible").isNotNull()).withColumn("quarter", F.date_trunc("quarter", "reviewed_at").cast("date"))
    held = held.select("employee_id", "eligible", "quarter").join(F.broadcast(quarters), "quarter")
    judged = held.join(states.select("employee_id", *by, "since", "until"), "employee_id").where("no >= since AND no < until")
    judged = judged.groupBy(*by, "no").agg(F.count("*").alias("reviews"), F.count_if(F.col("eligible") == 1).alias("promoted"))

    # Every group gets a row for every quarter, so that running sums reach quarters without a change.
    every = changes.select(*by).distinct().join(F.broadcast(quarters.agg(F.collect_list(F.struct("quarter", "no")).alias("q"))))
    every = every.select(*by, F.explode("q").alias("q")).select(*by, "q.*")
    none = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    for found in (changes, judged):
        there = [F.col(f"e.{c}").eqNullSafe(F.col(f"f.{c}")) for c in (*by, "no")]
        every = every.alias("e").join(found.alias("f"), there, "left").select("e.*", *(none(F.col(f"f.{c}")).alias(c) for c in found.columns if c not in (*by, "no")))
    until_now = Window.partitionBy(*by).orderBy("no")
    d = every.withColumns({"states": F.sum("states").over(until_now), "headcount": F.sum("staff").over(until_now)}).where("states > 0")
    whole = F.sum("headcount").over(Window.partitionBy("org_id", "quarter"))
    pct = lambda a, b: F.try_divide(F.lit(100.0) * F.col(a), b)
    return d.select(
        "quarter", *by, "headcount", pct("headcount", whole).alias("share_pct"), "first_seen", "exits",
        pct("exits", F.col("headcount") + F.col("exits")).alias("exit_pct"), "reviews", pct("promoted", F.col("reviews")).alias("promoted_pct"),
    )
