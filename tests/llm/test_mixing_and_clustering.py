"""Source mixing and centroid clustering on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from paddock.llm import clustering, mixing


def test_bounds_never_rule_out_the_nearest_and_do_rule_out_most():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-3000, 3000, (12, 64))
    points = centroids[rng.integers(0, 12, 2000)] + rng.integers(-300, 300, (2000, 64))
    simplex = clustering.PivotSimplex(np.vstack([centroids[:1], centroids]))  # a repeated pivot is left out
    apexes = simplex.apexes(points)
    apart = ((points[:, None] - centroids[None]) ** 2).sum(2)
    best, least = clustering.nearest(points, apexes, centroids, simplex)
    assert (best == apart.argmin(1)).all() and (least == apart.min(1)).all()
    assert clustering.candidates(apexes, simplex.apexes(centroids)).mean() < 0.5
