"""Headcounts for publication: numbers hidden so that no small group can be worked out from the rest."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GENDERS = ("Female", "Male", "Other", "All")


def _ends(cell: tuple[int, int], shape: tuple[int, int]) -> tuple:
    """A number as an arc between its row's and its column's sum.

    Adding one to every arc of a round trip, or taking one off where it is passed backwards, keeps all sums right.
    """
    row, col = ("row", cell[0]), ("col", cell[1])
    one_total = (cell[0] == shape[0] - 1) != (cell[1] == shape[1] - 1)
    return (col, row) if one_total else (row, col)


def _open(cell: tuple[int, int], hidden: set, counts: np.ndarray) -> bool:
    """Whether a hidden number could have another value: whether a round trip over hidden numbers passes it."""
    steps: dict = {}
    for other in hidden - {cell}:
        a, b = _ends(other, counts.shape)
        steps.setdefault(a, []).append(b)
        if counts[other] > 0:
            steps.setdefault(b, []).append(a)

    def leads(start, goal) -> bool:
        seen, todo = {start}, [start]
        while todo:
            new = set(steps.get(todo.pop(), ())) - seen
            seen |= new
            todo += new
        return goal in seen

    a, b = _ends(cell, counts.shape)
    return leads(b, a) or counts[cell] > 0 and leads(a, b)


def hidden_cells(counts: np.ndarray, below: int = 5) -> set[tuple[int, int]]:
    """The cells to hide in a table whose last row and column are totals.

    Every number from 1 to ``below`` - 1 is hidden and keeps two possible values or more. Starting with everything hidden, the
    others are shown one by one, totals and large numbers first, unless that gives a small one away. Showing more never
    makes a small number safer, so one pass leaves nothing hidden without need.
    """
    cells = [tuple(int(i) for i in c) for c in np.ndindex(counts.shape)]
    small = [c for c in cells if 0 < counts[c] < below]
    hidden = set(cells)
    is_total = lambda c: (c[0] == counts.shape[0] - 1) + (c[1] == counts.shape[1] - 1)
    for cell in sorted(hidden - set(small), key=lambda c: (-is_total(c), -counts[c], c)):
        if all(_open(s, hidden - {cell}, counts) for s in small):
            hidden.remove(cell)
    return hidden


def public_headcounts(staff: DataFrame, ladder: DataFrame, below: int = 5) -> DataFrame:
    """Staff per employer, job level and gender with totals; NULL where a number is hidden.

    Staff are counted before they are grouped by employer, so each group holds one row per level and gender.
    """
    names = ladder.agg(F.array_sort(F.collect_set("level_name"))).scalar()
    rows = staff.select("org_id", "gender", "job_level", names.alias("levels"))
    level = F.when(F.array_contains("levels", F.col("job_level")), F.col("job_level")).otherwise("Other")
    gender = F.when(F.col("gender").isin("Female", "Male"), F.col("gender")).otherwise("Other")
    cells = rows.groupBy("org_id", "levels", level.alias("level"), gender.alias("gender")).agg(F.count("*").alias("n"))

    def publish(pdf):
        import pandas as pd

        levels = [*(x for x in pdf["levels"].iloc[0] if x != "Other"), "Other", "All"]
        counts = np.zeros((len(levels), len(GENDERS)), dtype=np.int64)
        for name, g, n in zip(pdf["level"], pdf["gender"], pdf["n"]):
            counts[levels.index(name), GENDERS.index(g)] = n
        counts[-1] = counts.sum(axis=0)
        counts[:, -1] = counts.sum(axis=1)
        hidden = hidden_cells(counts, below)
        out = [(levels[r], GENDERS[c], None if (r, c) in hidden else int(counts[r, c])) for r, c in np.ndindex(counts.shape)]
        table = pd.DataFrame(out, columns=["level", "gender", "headcount"]).astype({"headcount": "Int64"})
        table.insert(0, "org_id", pdf["org_id"].iloc[0])
        return table

    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that workers needn't have the package
    return cells.groupBy("org_id").applyInPandas(publish, "org_id long, level string, gender string, headcount long")
