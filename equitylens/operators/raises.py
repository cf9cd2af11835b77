"""Raises that close significant gender pay gaps among peers: the same employer, department and level."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PEERS = ("org_id", "department", "level")
#: From here on, the p-value is below 0.05 with any number of degrees of freedom.
FAR = 13.0


def two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided p-values of Student's t, the density integrated by quadrature; |t| above ``FAR`` counts as ``FAR``."""
    t, df = np.minimum(np.abs(t), FAR)[:, None], df[:, None]
    nodes, weights = np.polynomial.legendre.leggauss(80)
    scale = np.array([math.exp(math.lgamma((d + 1) / 2) - math.lgamma(d / 2)) / math.sqrt(d * math.pi) if d > 0 else math.nan for d in df[:, 0]])
    density = np.exp(-(df + 1) / 2 * np.log1p((t * (nodes + 1) / 2) ** 2 / df))
    return 1 - scale * (density * weights).sum(axis=1) * t[:, 0]


def gaps(staff: DataFrame) -> DataFrame:
    """Peers whose women and men earn significantly different means: the lower-paid ``gender`` and the sum it lacks.

    Welch's t-test at 0.05 decides; where neither gender's salaries vary, any difference counts.
    Both need two employees or more.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that workers needn't have the package
    @F.pandas_udf("double")
    def p_value(t: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series(two_sided_p(t.to_numpy(float), df.to_numpy(float)))

    measures = {"n": F.count, "mean": F.avg, "var": F.var_samp, "least": F.min, "most": F.max}
    pay = lambda gender: F.when(F.col("gender") == gender, F.col("salary"))
    both = staff.groupBy(*PEERS).agg(*(f(pay(g)).alias(f"{name}_{g[0]}") for g in ("Female", "Male") for name, f in measures.items())).where("n_F >= 2 AND n_M >= 2")
    both = both.withColumns({"e_F": F.expr("var_F / n_F"), "e_M": F.expr("var_M / n_M"), "gap": F.expr("mean_M - mean_F")})
    t = F.try_divide("gap", F.sqrt(F.expr("e_F + e_M")))
    df = F.try_divide(F.expr("(e_F + e_M) * (e_F + e_M)"), F.expr("e_F * e_F / (n_F - 1) + e_M * e_M / (n_M - 1)"))
    equal = F.expr("least_F = most_F AND least_M = most_M")
    found = both.withColumn("p", p_value(t, df)).where(F.when(equal, F.expr("least_F <> least_M")).otherwise(F.col("p") < 0.05))
    return found.select(*PEERS, F.expr("if(gap > 0, 'Female', 'Male')").alias("gender"), F.expr("abs(gap) * if(gap > 0, n_F, n_M)").alias("lacks"))


def pay_raises(staff: DataFrame, smallest: float = 0.01) -> DataFrame:
    """The raises that make the mean salaries of women and men equal wherever ``gaps`` finds them apart.

    ``staff`` has employee_id, org_id, department, level, gender (Female or Male) and salary, and is read three times, so
    it should be a stored table. The lowest salaries of the lower-paid gender rise to one common floor. Spending the missing
    sum on the k lowest salaries alone lifts them to a level that is smallest for the right k, so the floor is the
    least of these levels. Salaries are counted by amount first; running sums see each amount of a group once.
    """
    group = [*PEERS, "gender"]
    low = staff.join(gaps(staff), group)
    amounts = low.groupBy(*group, "lacks", "salary").agg(F.count("*").alias("n"))
    upward = Window.partitionBy(*group).orderBy("salary").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = (F.col("lacks") + F.sum(F.col("n") * F.col("salary")).over(upward)) / F.sum("n").over(upward)
    floors = amounts.withColumn("lifted", level).groupBy(*group).agg(F.min("lifted").alias("floor"))
    rise = F.col("floor") - F.col("salary")
    return staff.join(floors, group).where(rise >= smallest).select("employee_id", *PEERS, "gender", "salary", rise.alias("raise"))


def costs(staff: DataFrame, raises: DataFrame) -> DataFrame:
    """Employees with a raise and the sum of all raises, for each employer in ``staff``, also without any."""
    sums = raises.groupBy("org_id").agg(F.count("*").alias("employees"), F.sum("raise").alias("total"))
    return staff.select("org_id").distinct().join(sums, "org_id", "left").na.fill(0, ["employees", "total"])
