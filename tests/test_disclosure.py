"""Published headcounts: what a reader can work out, tried over all tables that fit the shown numbers."""

from __future__ import annotations

import itertools
import random

import numpy as np

from equitylens.operators import disclosure as dc


def with_totals(inner):
    rows = np.concatenate([inner, inner.sum(axis=-2, keepdims=True)], axis=-2)
    return np.concatenate([rows, rows.sum(axis=-1, keepdims=True)], axis=-1)


EVERY = with_totals(np.array(list(itertools.product(range(8), repeat=6))).reshape(-1, 2, 3))


def safe(counts, hidden):
    """Whether every small number is hidden and has two possible values; a step of one is always enough to see it."""
    fits = np.ones(len(EVERY), dtype=bool)
    for c in np.ndindex(counts.shape):
        if c not in hidden:
            fits &= EVERY[:, c[0], c[1]] == counts[c]
    return all(c in hidden and len(np.unique(EVERY[fits, c[0], c[1]])) > 1 for c in np.ndindex(counts.shape) if 0 < counts[c] < 5)


def test_small_numbers_stay_open_and_nothing_is_hidden_needlessly():
    draw = random.Random(4)
    for _ in range(40):
        counts = with_totals(np.array([draw.choice([0, 0, 1, 3, 5, 6]) for _ in range(6)]).reshape(2, 3))
        hidden = dc.hidden_cells(counts)
        assert safe(counts, hidden), counts
        assert not any(safe(counts, hidden - {c}) for c in hidden if not 0 < counts[c] < 5), counts
