"""Workforce metrics of an audited staff table.

The staff table is de-duplicated once and aggregated once, to a small cube at
the grain scope x department x job level x gender. Every metric below is a
roll-up of that cube, so however many metrics a job asks for, the roster is
shuffled a single time and Spark reuses the exchange across branches.

``by`` names the scope columns (by default ``org_id``), so one job audits
every employer at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AuditThresholds
from ..functions.expressions import pct, round_half_even

FEMALE = "Female"
MALE = "Male"
REQUIRED_STAFF_COLUMNS = ("gender", "department", "job_level", "years_at_firm")

BY = ("org_id",)


def check_required(df: DataFrame, required: Sequence[str] = REQUIRED_STAFF_COLUMNS) -> None:
    """Raise, naming every missing column, when ``df`` lacks a required one."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"staff table is missing required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_STAFF_COLUMNS) -> DataFrame:
    """Reject a table that lacks any required column, naming every missing one.

    Returns one row per required column with ``present`` true.
    """
    check_required(df, required)
    spark = df.sparkSession
    return spark.createDataFrame([(c, True) for c in required], "column_name string, present boolean")


STAFF_COLUMNS = ("employee_id", "org_id", "department", "job_level", "gender", "years_at_firm")


def staff_population(staff: DataFrame, cols=STAFF_COLUMNS) -> DataFrame:
    """One row per employee: rows sharing an employee id are exact copies.

    A distinct over the audited columns is a hash aggregate with map-side
    combining, and reads only those columns.
    """
    return staff.select(*cols).distinct()


def staff_cube(staff: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Counts and tenure sums at the grain scope x department x level x gender."""
    return (
        staff_population(staff, tuple(dict.fromkeys(["employee_id", *by, "department", "job_level", "gender", "years_at_firm"])))
        .groupBy(*by, "department", "job_level", "gender")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("years_at_firm").alias("years_sum"),
            F.count("years_at_firm").alias("years_n"),
        )
    )


def _sum_if(cond, value="n"):
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")


def workforce_snapshot(cube: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Headcount and female and male percentages of all staff per scope."""
    g = F.col("gender")
    return (
        cube.groupBy(*by)
        .agg(
            F.sum("n").cast("bigint").alias("headcount"),
            _sum_if(g == FEMALE).alias("female"),
            _sum_if(g == MALE).alias("male"),
        )
        .withColumn("female_pct", pct("female", "headcount"))
        .withColumn("male_pct", pct("male", "headcount"))
    )


def department_representation(cube: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Female, male, other and total counts and female % per department."""
    g = F.col("gender")
    return (
        cube.where(F.col("department").isNotNull())
        .groupBy(*by, "department")
        .agg(
            _sum_if(g == FEMALE).alias("female"),
            _sum_if(g == MALE).alias("male"),
            F.sum("n").cast("bigint").alias("total"),
        )
        .withColumn("other", F.col("total") - F.col("female") - F.col("male"))
        .withColumn("female_pct", pct("female", "total"))
        .select(*by, "department", "female", "male", "other", "total", "female_pct")
    )


def tenure_gap(cube: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean female and male years at the firm per department and the signed gap.

    The gap is rounded after subtracting the unrounded means, so it can differ
    from the difference of the rounded means.
    """
    g = F.col("gender")
    agg = cube.where(F.col("department").isNotNull()).groupBy(*by, "department").agg(
        F.sum(F.when(g == FEMALE, F.col("years_sum"))).alias("f_sum"),
        F.sum(F.when(g == FEMALE, F.col("years_n"))).alias("f_n"),
        F.sum(F.when(g == MALE, F.col("years_sum"))).alias("m_sum"),
        F.sum(F.when(g == MALE, F.col("years_n"))).alias("m_n"),
    )
    mean_f = F.try_divide(F.col("f_sum").cast("double"), F.col("f_n").cast("double"))
    mean_m = F.try_divide(F.col("m_sum").cast("double"), F.col("m_n").cast("double"))
    return agg.select(
        *by,
        "department",
        round_half_even(mean_f, 1).alias("tenure_f"),
        round_half_even(mean_m, 1).alias("tenure_m"),
        round_half_even(mean_m - mean_f, 1).alias("tenure_gap"),
    )


def checked_ladder(ladder: DataFrame) -> DataFrame:
    """The columns of the job ladder that the joins below need; Spark broadcasts it by its size."""
    return ladder.select("level_rank", "level_name", "is_leadership")


def level_representation(cube: DataFrame, ladder: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Female share per ladder level, with the ladder's rank; off-ladder levels are left out.

    ``ladder`` should come from ``checked_ladder``.
    """
    g = F.col("gender")
    lad = ladder.select("level_rank", "level_name")
    return (
        cube.join(lad, cube["job_level"] == lad["level_name"])
        .groupBy(*by, "level_rank", "level_name")
        .agg(
            _sum_if(g == FEMALE).alias("female"),
            _sum_if(g == MALE).alias("male"),
            F.sum("n").cast("bigint").alias("total"),
        )
        .withColumn("female_pct", pct("female", "total"))
        .withColumn("level_rank", F.col("level_rank").cast("int"))
    )


def leadership_share(cube: DataFrame, ladder: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Women among staff at leadership levels; 0.0 when a scope has no leaders.

    ``ladder`` should come from ``checked_ladder``.
    """
    lead = ladder.where(F.col("is_leadership")).select(F.col("level_name").alias("_lead_level"))
    joined = cube.join(lead, cube["job_level"] == lead["_lead_level"], "left")
    is_leader = F.col("_lead_level").isNotNull()
    return (
        joined.groupBy(*by)
        .agg(
            _sum_if(is_leader & (F.col("gender") == FEMALE)).alias("women"),
            _sum_if(is_leader).alias("leaders"),
        )
        .withColumn("leadership_pct", F.coalesce(pct("women", "leaders"), F.lit(0.0)))
    )


def _band(value, red_below: float, yellow_below: float):
    return F.when(value < red_below, "red").when(value < yellow_below, "yellow").otherwise("green")


def _bar(value):
    k = F.least(F.greatest(F.floor(value / F.lit(5.0)), F.lit(0)), F.lit(20)).cast("int")
    return F.concat(F.repeat(F.lit("█"), k), F.repeat(F.lit("░"), F.lit(20) - k))


def status_bands(
    depts: DataFrame,
    gaps: DataFrame,
    levels: DataFrame,
    thresholds: AuditThresholds = AuditThresholds(),
    by: Sequence[str] = BY,
) -> DataFrame:
    """Red, yellow or green bands and a 20-cell bar per department and per level."""
    t = thresholds
    d = depts.join(gaps.select(*by, "department", "tenure_gap"), [*by, "department"], "left")
    gap = F.col("tenure_gap")
    gap_band = F.when(gap.isNull(), "green").when(gap > t.band_gap_red, "red").when(gap > t.band_gap_yellow, "yellow").otherwise("green")
    dept_rows = d.select(
        *by,
        F.lit("department").alias("scope"),
        F.col("department").alias("name"),
        "female_pct",
        _band(F.col("female_pct"), t.band_dept_red, t.band_dept_yellow).alias("band"),
        gap_band.alias("gap_band"),
    )
    level_rows = levels.select(
        *by,
        F.lit("level").alias("scope"),
        F.col("level_name").alias("name"),
        "female_pct",
        _band(F.col("female_pct"), t.band_level_red, t.band_level_yellow).alias("band"),
        F.lit(None).cast("string").alias("gap_band"),
    )
    return dept_rows.unionByName(level_rows).withColumn("bar", _bar(F.col("female_pct")))


def kpi_summary(
    snapshot: DataFrame,
    leadership: DataFrame,
    findings: DataFrame,
    thresholds: AuditThresholds = AuditThresholds(),
    by: Sequence[str] = BY,
) -> DataFrame:
    """Headcount, distance from parity and from the leadership target, finding counts."""
    counts = findings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.col("severity") == "HIGH").alias("high_findings"),
    )
    return (
        snapshot.select(*by, "headcount", "female_pct")
        .join(leadership.select(*by, "leadership_pct"), list(by), "left")
        .join(counts, list(by), "left")
        .select(
            *by,
            "headcount",
            "female_pct",
            round_half_even(F.col("female_pct") - F.lit(thresholds.parity_target_pct), 1).alias("parity_delta"),
            "leadership_pct",
            round_half_even(F.col("leadership_pct") - F.lit(thresholds.leadership_target_pct), 1).alias("target_delta"),
            F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
            F.coalesce("high_findings", F.lit(0)).cast("bigint").alias("high_findings"),
        )
    )
