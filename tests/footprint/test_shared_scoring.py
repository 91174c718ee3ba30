"""Multiple models score the same rows in a single Python worker."""

import numpy as np

from fraudspark.models.ensemble import Ensemble, Tree
from fraudspark.models.random_forest import RandomForest
from tests.support import to_sorted_pandas, get_physical_plan, make_points_df


def make_stump_forest(threshold: float) -> RandomForest:
    tree = Tree(
        *map(
            np.array,
            (
                [0, 0, 0],
                [threshold] * 3,
                [1, -1, -1],
                [2, -1, -1],
                [4, 3, 1],
                [0.3, 0.1, 0.9],
            ),
        )
    )
    return RandomForest(Ensemble([tree], 1))


def test_models_share_one_arrow_eval_python_node(spark):
    scored_df = make_points_df(spark, [[0], [1], [2]]).withColumns(
        {"low": make_stump_forest(0.5).score(), "high": make_stump_forest(1.5).score()}
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    actual = to_sorted_pandas(scored_df, "txn_id")
    assert (actual.low.tolist(), actual.high.tolist()) == (
        [0.1, 0.9, 0.9],
        [0.1, 0.1, 0.9],
    )
