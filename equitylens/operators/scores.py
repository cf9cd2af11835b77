"""Diversity, equity and inclusion scores, pay gaps and promotion figures per scope.

Each score is one grouped aggregate per scope (by default ``org_id``), so a
single job scores every employer. Scores are rounded half to even, the way
numpy rounds.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import round_half_even

BY = ("org_id",)
MALE, FEMALE = "Male", "Female"


def gender_balance(hr: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``100 - |male_share - female_share| * 100`` over rows with a gender, unrounded."""
    g = F.col("gender")
    agg = hr.groupBy(*by).agg(
        F.count(g).alias("_n"), F.count_if(g == MALE).alias("_m"), F.count_if(g == FEMALE).alias("_f")
    )
    male = F.try_divide(F.col("_m").cast("double"), F.col("_n").cast("double"))
    female = F.try_divide(F.col("_f").cast("double"), F.col("_n").cast("double"))
    return agg.select(
        *by,
        male.alias("male_share"),
        female.alias("female_share"),
        (F.lit(100.0) - F.abs(male - female) * F.lit(100.0)).alias("balance"),
    )


def origin_evenness(hr: DataFrame, by: Sequence[str] = BY, region: str = "state_of_origin") -> DataFrame:
    """``100 - 100 * sum |share - 1/K|`` over the K regions present; not clamped."""
    counts = hr.where(F.col(region).isNotNull()).groupBy(*by, region).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*by)
    shares = counts.select(
        *by,
        (F.col("c") / F.sum("c").over(w)).alias("share"),
        F.count(F.lit(1)).over(w).alias("k"),
    )
    return shares.groupBy(*by).agg(
        F.first("k").cast("bigint").alias("states"),
        (F.lit(100.0) - F.lit(100.0) * F.sum(F.abs(F.col("share") - F.lit(1.0) / F.col("k")))).alias("evenness"),
    )


def diversity_score(balance: DataFrame, evenness: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean of the unrounded balance and evenness, rounded to 2 decimals."""
    return balance.join(evenness, list(by)).select(
        *by, round_half_even((F.col("balance") + F.col("evenness")) / F.lit(2.0), 2).alias("diversity")
    )


def equity_score(hr: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``max(0, 100 - |mean_m - mean_f| / mean_all * 100)`` on salary; a missing gender takes the overall mean."""
    g = F.col("gender")
    agg = hr.groupBy(*by).agg(
        F.avg("salary").alias("_all"),
        F.avg(F.when(g == MALE, F.col("salary"))).alias("_m"),
        F.avg(F.when(g == FEMALE, F.col("salary"))).alias("_f"),
    )
    m = F.coalesce("_m", "_all")
    f = F.coalesce("_f", "_all")
    raw = F.lit(100.0) - F.try_divide(F.abs(m - f), F.col("_all")) * F.lit(100.0)
    return agg.select(*by, round_half_even(F.greatest(F.lit(0.0), raw), 2).alias("equity"))


def inclusion_score(hr: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``max(0, 100 - std / mean * 100)`` on tenure with the sample std; 0 when undefined."""
    agg = hr.groupBy(*by).agg(F.stddev_samp("tenure_years").alias("_sd"), F.avg("tenure_years").alias("_mean"))
    ratio = F.try_divide(F.col("_sd"), F.col("_mean"))
    raw = F.lit(100.0) - ratio * F.lit(100.0)
    return agg.select(*by, round_half_even(F.coalesce(F.greatest(F.lit(0.0), raw), F.lit(0.0)), 2).alias("inclusion"))


def dei_scorecard(hr: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Diversity, equity, inclusion and the mean of the three rounded scores."""
    div = diversity_score(gender_balance(hr, by), origin_evenness(hr, by), by)
    eq = equity_score(hr, by)
    inc = inclusion_score(hr, by)
    card = eq.join(inc, list(by)).join(div, list(by), "left")
    return card.select(
        *by,
        "diversity",
        "equity",
        "inclusion",
        round_half_even((F.col("diversity") + F.col("equity") + F.col("inclusion")) / F.lit(3.0), 2).alias("overall"),
    )


def pay_gap_overall(hr: DataFrame, threshold: float = 10_000.0, by: Sequence[str] = BY) -> DataFrame:
    """Highest minus lowest gender mean salary, the gap of the two lowest, and audit advice.

    A scope where no gender is known keeps its row, without a gap.
    """
    known = F.col("gender").isNotNull()
    means = hr.groupBy(*by, "gender").agg(F.avg("salary").alias("m")).withColumn("m", F.when(known, F.col("m")))
    agg = means.groupBy(*by).agg(
        F.count_if(known).alias("groups"),
        F.max("m").alias("_hi"),
        F.min("m").alias("_lo"),
        # A scope has one row per gender value, so the sorted list is small.
        F.sort_array(F.collect_list("m")).alias("_sorted"),
    )
    gap = F.col("_hi") - F.col("_lo")
    return agg.select(
        *by,
        "groups",
        gap.alias("gap"),
        F.when(F.col("groups") >= 2, F.col("_sorted")[1] - F.col("_sorted")[0]).alias("two_lowest_gap"),
        F.coalesce(gap > F.lit(threshold), F.lit(False)).alias("advise_audit"),
    )


def pay_gap_by_department(hr: DataFrame, threshold: float = 100_000.0, by: Sequence[str] = BY, key: str = "department") -> DataFrame:
    """Male and female mean salary per ``key`` (a department by default), their gap, a flag and
    whether both are present."""
    g = F.col("gender")
    agg = hr.where(F.col(key).isNotNull()).groupBy(*by, key).agg(
        F.avg(F.when(g == MALE, F.col("salary"))).alias("_m"),
        F.avg(F.when(g == FEMALE, F.col("salary"))).alias("_f"),
    )
    m = F.coalesce("_m", F.lit(0.0))
    f = F.coalesce("_f", F.lit(0.0))
    return agg.select(
        *by,
        key,
        F.rint(m).cast("bigint").alias("male_mean"),
        F.rint(f).cast("bigint").alias("female_mean"),
        F.rint(F.abs(m - f)).cast("bigint").alias("gap"),
        (F.abs(m - f) > F.lit(threshold)).alias("flagged"),
        (F.col("_m").isNotNull() & F.col("_f").isNotNull()).alias("both_present"),
    )


def _fit_pay(cells):
    """One employer's gaps by least squares over its cells of equal department, level and gender.

    A cell's employees differ in tenure alone, so its means and its sums of squares around them hold all that the fit needs:
    one equation for the means, and one for how salary follows tenure within the cell.
    """
    import numpy as np
    import pandas as pd

    n = np.sqrt(cells["n"].to_numpy(float))
    male = cells["male"].to_numpy(float)
    others = [np.ones(len(cells)), *(pd.get_dummies(cells[c]).to_numpy(float).T for c in ("department", "level"))]
    tenure, salary = (cells[c].to_numpy(float) for c in ("tenure", "salary"))
    tenure = tenure - np.average(tenure, weights=n * n)
    salary = salary - np.average(salary, weights=n * n)
    spread = np.sqrt(np.maximum(cells["tenure_squares"].to_numpy(float), 0.0))
    within = np.divide(cells["products"].to_numpy(float), spread, out=np.zeros_like(spread), where=spread > 0)
    between = np.column_stack([np.vstack(others).T, tenure]) * n[:, None]
    x = np.vstack([between, np.column_stack([np.zeros((len(cells), between.shape[1] - 1)), spread])])
    y, m = np.concatenate([salary * n, within]), np.concatenate([male * n, np.zeros(len(cells))])
    x = x / np.maximum(np.sqrt((x * x).sum(axis=0)), 1e-300)
    # What the other terms can't say about gender is compared with what they can't say about salary.
    unexplained = m - x @ np.linalg.lstsq(x, m, rcond=1e-11)[0]
    left = unexplained @ unexplained
    counts = [int(cells.loc[cells["male"] == g, "n"].sum()) for g in (0, 1)]
    mean = lambda g: np.average(cells.loc[cells["male"] == g, "salary"], weights=cells.loc[cells["male"] == g, "n"])
    raw = mean(1) - mean(0) if all(counts) else None
    adjusted = (unexplained @ y) / left if left > 1e-12 * max(m @ m, 1.0) else None
    explained = None if raw is None or adjusted is None else raw - adjusted
    return pd.DataFrame({"org_id": cells["org_id"].iloc[:1], "women": counts[0], "men": counts[1], "raw_gap": raw, "adjusted_gap": adjusted, "explained": explained}).astype({c: "float64" for c in ("raw_gap", "adjusted_gap", "explained")})


def adjusted_pay_gap(hr: DataFrame) -> DataFrame:
    """Per employer, men's mean salary less women's, and what is left of it at equal department, level and tenure.

    ``hr`` has org_id, gender, department, level, tenure_years and salary. Employees are reduced to one
    row per department, level and gender before they are shuffled, so each
    employer's fit is small whatever its size. The adjusted gap is NULL where the rows don't determine it.
    """
    rows = hr.where(F.col("gender").isin(FEMALE, MALE)).dropna(subset=["department", "level", "tenure_years", "salary"])
    t, s = F.col("tenure_years"), F.col("salary")
    cells = rows.groupBy("org_id", "department", "level", (F.col("gender") == MALE).cast("int").alias("male")).agg(
        F.count("*").alias("n"), F.avg(t).alias("tenure"), F.avg(s).alias("salary"),
        (F.var_pop(t) * F.count("*")).alias("tenure_squares"), (F.covar_pop(t, s) * F.count("*")).alias("products"),
    )
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that workers needn't have the package
    return cells.groupBy("org_id").applyInPandas(_fit_pay, "org_id long, women long, men long, raw_gap double, adjusted_gap double, explained double")


def promotion_score_ratio(reviews: DataFrame, by: Sequence[str] = ("cycle",)) -> DataFrame:
    """Mean rating of the promoted over the mean rating of the rest, 2 decimals."""
    e = F.col("eligible")
    agg = reviews.where(e.isNotNull()).groupBy(*by).agg(
        F.avg(F.when(e == 1, F.col("rating_score"))).alias("mean_promoted"),
        F.avg(F.when(e == 0, F.col("rating_score"))).alias("mean_other"),
    )
    ratio = F.when(F.col("mean_other") != 0, F.try_divide(F.col("mean_promoted"), F.col("mean_other")))
    return agg.select(*by, "mean_promoted", "mean_other", round_half_even(ratio, 2).alias("ratio"))


def promotion_tenure_lift(reviews_with_tenure: DataFrame, cut: float = 3.0, by: Sequence[str] = ("cycle",)) -> DataFrame:
    """Promotion rate above ``cut`` years minus the rate at or below, in points, 2 decimals."""
    t = F.col("tenure_years")
    e = F.col("eligible").cast("double")
    agg = reviews_with_tenure.groupBy(*by).agg(
        F.avg(F.when(t > cut, e)).alias("rate_long"),
        F.avg(F.when(t <= cut, e)).alias("rate_short"),
    )
    return agg.select(
        *by, "rate_long", "rate_short", round_half_even((F.col("rate_long") - F.col("rate_short")) * F.lit(100.0), 2).alias("lift")
    )


def exit_rate_by_band(hr: DataFrame, edges: Sequence[float] = (2.0, 5.0, 10.0), by: Sequence[str] = BY) -> DataFrame:
    """Exit rate per tenure band and gender: Exited over Exited plus Active, in percent.

    Bands are ``[0, e1)``, ``[e1, e2)``, ... and ``[last, inf)`` of tenure years;
    rows with another status, no gender or no tenure are not counted.
    """
    t = F.col("tenure_years")
    band = F.lit(f"{edges[-1]:g}+")
    for lo, hi in reversed(list(zip((0.0, *edges[:-1]), edges))):
        band = F.when(t < F.lit(hi), F.lit(f"{lo:g}-{hi:g}")).otherwise(band)
    counted = hr.where(F.col("exit_status").isin("Active", "Exited") & F.col("gender").isNotNull() & t.isNotNull())
    agg = counted.groupBy(*by, band.alias("tenure_band"), "gender").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("exit_status") == "Exited").alias("exited")
    )
    return agg.withColumn("exit_rate_pct", round_half_even(F.col("exited") * F.lit(100.0) / F.col("n"), 1))
