"""Scores of the quality model for many rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from threadwork.llm import quality
from threadwork.llm.textstats import NAMES


def test_features_of_few_rows_are_held_at_once(monkeypatch):
    rng = np.random.default_rng(1)
    n = len(NAMES)
    model = quality.QualityModel(np.zeros(n), np.ones(n), rng.standard_normal((n, 8)), np.zeros(8),
                                 rng.standard_normal(9), np.array([-3.0, 3.0]), np.array([0.0, 1.0]))
    stats = rng.standard_normal((5000, n))
    want = np.clip(np.interp(model.features(stats) @ model.weights, model.knots, model.levels), 0, 1)
    held, features = [], quality.QualityModel.features

    def counted(self, rows):
        held.append(len(rows))
        return features(self, rows)

    monkeypatch.setattr(quality.QualityModel, "features", counted)
    assert model.score(stats) == pytest.approx(want)
    assert sum(held) == 5000 and max(held) <= quality.SCORED_ROWS
    assert len(model.score(stats[:0])) == 0
