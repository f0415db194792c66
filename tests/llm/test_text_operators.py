"""Quality rules, decontamination, tokens, packing and URL filters on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from paddock.llm import decontamination, packing


def test_closest_distance_by_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 70))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            above, row = row, [i] + [0] * len(text)
            for j, b in enumerate(text, 1):
                row[j] = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b))
        places = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in pattern}
        assert decontamination.closest_distance(places, len(pattern), text, 0) == min(row)


def test_best_fit_takes_the_fullest_row_that_has_room():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert packing.best_fit([], 10) == []
