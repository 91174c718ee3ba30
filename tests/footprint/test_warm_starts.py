"""A warm start needs few passes over the data even when the initial model fits the new rows poorly."""

import numpy as np
import pytest

from fraudspark.models.examples import Examples
from fraudspark.models.logistic import LogisticModel, LogisticTrainer
from tests.footprint.support import record_calls
from tests.support import make_points_df


def test_poor_warm_start_adds_two_passes_over_cold_start(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.standard_cauchy((2000, 6))
    examples = Examples.of(make_points_df(spark, points, rng.random(2000) < 0.3))
    trainer = LogisticTrainer()
    passes = record_calls(monkeypatch, LogisticTrainer, "_expand")
    (_, expected), n_cold_start_passes = trainer.minimize(examples), len(passes)

    passes.clear()
    _, actual = trainer.minimize(examples, LogisticModel((5.0,) * 6, 0.0))
    assert actual == pytest.approx(expected, rel=1e-9)
    assert len(passes) == n_cold_start_passes + 2
