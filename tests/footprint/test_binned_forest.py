"""Forests on large tables are grown from histograms, by the same rules as small ones."""

import numpy as np
import pytest

from fraudspark.models import binned_forest, random_forest
from fraudspark.models.examples import Examples
from fraudspark.models.random_forest import RandomForestTrainer
from tests import brute_force
from tests.support import make_points_df

POINTS = np.random.default_rng(0).normal(size=(4000, 4))
LABELS = (
    POINTS[:, 0] * POINTS[:, 1]
    + POINTS[:, 2]
    + np.random.default_rng(1).normal(size=4000)
    > 1.5
)


def fit_binned_forest(
    trainer: RandomForestTrainer, rows, **sizes
) -> random_forest.RandomForest:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(random_forest, "MLLIB_ROWS", 0)
        patch.setattr(random_forest, "RandomForestClassifier", None)
        for name, size in sizes.items():
            patch.setattr(binned_forest, name, size)
        return trainer.fit(rows)


@pytest.mark.parametrize(
    "rules",
    [
        {"class_weight": "balanced", "min_samples_split": 400},
        {"criterion": "entropy", "min_samples_leaf": 30},
    ],
)
def test_without_chance_it_grows_the_very_tree_of_mllib(spark, rules):
    points = (2 * POINTS).round()
    examples = Examples.of(make_points_df(spark, points, LABELS))
    trainer = RandomForestTrainer(1, 4, max_features=None, bootstrap=False, **rules)
    expected = trainer.fit(examples)
    found = fit_binned_forest(
        trainer, examples, BLOCK_PATTERNS=700, HISTOGRAM_COUNTS=2048
    )
    np.testing.assert_allclose(
        found.predict(points), expected.predict(points), atol=1e-12
    )
    assert found.smallest_split == expected.smallest_split


def test_bootstrap_forests_rank_as_well_as_mllib_whatever_the_layout(spark):
    rows = make_points_df(spark, POINTS[:3000], LABELS[:3000])
    trainer = RandomForestTrainer(40, 5)
    first, second = (
        fit_binned_forest(trainer, table)
        for table in (rows.coalesce(1), rows.repartition(7))
    )
    np.testing.assert_array_equal(first.predict(POINTS), second.predict(POINTS))

    sample_sizes = [tree.cover[0] for tree in first.ensemble.trees]
    assert np.mean(sample_sizes) == pytest.approx(3000, abs=30)
    assert np.std(sample_sizes) == pytest.approx(3000**0.5, rel=0.4)
    assert max(tree.depths().max() for tree in first.ensemble.trees) == 5
    held_out = (forest.predict(POINTS[3000:]) for forest in (first, trainer.fit(rows)))
    found, expected = (
        brute_force.roc_auc(LABELS[3000:], scores) for scores in held_out
    )
    assert found > expected - 0.02


def test_equal_rows_are_drawn_one_by_one_and_give_stumps(spark):
    forest = fit_binned_forest(
        RandomForestTrainer(20),
        make_points_df(spark, np.ones((2000, 2)), np.arange(2000) < 500),
    )
    assert forest.smallest_split is None and {
        len(tree) for tree in forest.ensemble.trees
    } == {1}
    np.testing.assert_allclose(
        [tree.value[0] for tree in forest.ensemble.trees], 0.25, atol=0.05
    )


def test_more_bins_than_a_byte_holds(spark):
    points = np.arange(600.0)[:, None]
    trainer = RandomForestTrainer(1, 2, bootstrap=False, max_bins=600)
    forest = fit_binned_forest(
        trainer, make_points_df(spark, points, points[:, 0] > 500)
    )
    np.testing.assert_array_equal(forest.predict(points), points[:, 0] > 500)


def test_covers_add_up_as_shapley_values_need(spark):
    trainer = RandomForestTrainer(3, 4, class_weight="balanced")
    for tree in fit_binned_forest(
        trainer, make_points_df(spark, POINTS, LABELS)
    ).ensemble.trees:
        nodes = np.concatenate(tree.levels())
        for total in (tree.cover, tree.cover * tree.value):
            np.testing.assert_allclose(
                total[nodes], total[tree.low[nodes]] + total[tree.high[nodes]]
            )
        assert (tree.cover > 0).all() and len(tree) == 2 * len(nodes) + 1
