"""Tests for the Shapley values of a synthetic leaf across batch sizes."""

import math

import numpy as np
import pytest

from seesaw.models import attribution


def test_large_batch_uses_pattern_lookup_instead_of_factorizing(monkeypatch):
    leaves = [
        (0.7, {2: (0.0, math.inf, 0.5), 0: (-1.0, 0.5, 0.4), 3: (-math.inf, 1.0, 0.8)})
    ]
    values = np.random.default_rng(1).normal(size=(4, 100))
    unbatched = np.hstack(
        [
            attribution._compute_shapley_values(leaves, values[:, [i]])
            for i in range(100)
        ]
    )
    monkeypatch.delattr(attribution.pd, "factorize")
    monkeypatch.delattr(np.polynomial.legendre, "leggauss")
    shapley_values = attribution._compute_shapley_values(leaves, values)
    in_leaf = (values[2] > 0) & (values[0] > -1) & (values[0] <= 0.5) & (values[3] <= 1)
    assert shapley_values == pytest.approx(unbatched, abs=1e-15)
    assert shapley_values.sum(axis=0) == pytest.approx(
        0.7 * (in_leaf - 0.5 * 0.4 * 0.8)
    )
