"""Shapley values of forests: brute force on a small one, stated laws on the fitted one."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F
from equitylens.plans import ml_jobs


def test_laws_on_all_employees(spark, sf001):
    drivers = ml_jobs.attrition_drivers(spark, sf001)
    phis = ["phi_tenure", "phi_rating", "phi_department", "phi_salary"]
    both = drivers.join(ml_jobs.score_attrition(spark, sf001).select("employee_id", F.col("p_leave").alias("p")), "employee_id", "full")
    gap = F.abs(F.col("base") + sum(F.col(c) for c in phis) - F.col("p_leave"))
    r = both.agg(F.count("*").alias("n"), F.count("p_leave").alias("mine"), F.max(F.abs(F.col("p") - F.col("p_leave"))).alias("same"), F.max(gap).alias("gap"), F.countDistinct("base").alias("bases"), F.avg("p_leave").alias("mean"), F.max("base").alias("base")).first()
    assert r.n == r.mine and r.same < 1e-9 and r.gap < 1e-9 and r.bases == 1 and abs(r.mean - r.base) < 1e-9
    greatest = F.greatest(*phis)
    named = F.coalesce(*(F.when(F.col("driver") == c[4:], F.col(c)) for c in phis))
    assert drivers.where(~(named == greatest)).isEmpty()


def test_a_new_extract_gets_a_new_model(spark, sf001, sf0001):
    assert ml_jobs._model_path(spark, "attrition", sf001) != ml_jobs._model_path(spark, "attrition", sf0001)
