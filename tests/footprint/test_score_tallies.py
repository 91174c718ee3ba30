"""Test that scores from permutation trials are serialized compactly and losslessly."""

import numpy as np

from fraudspark.explain import permutation


def test_packed_score_counts_are_lossless_and_shared_between_trials():
    rng = np.random.default_rng(0)
    baseline_scores = rng.normal(size=20_000)
    is_fraud = rng.random(20_000) < 0.1
    baseline_scores[:600] = [0.0, np.inf, -np.inf] * 200
    scores_by_trial = dict(
        enumerate(
            np.where(
                rng.random((9, 20_000)) < 0.5,
                baseline_scores,
                rng.normal(size=(9, 20_000)),
            )
        )
    )

    blocks = permutation._pack_score_counts(
        np.array([-1.0, 0.0, 99.0]), 0, is_fraud, scores_by_trial
    )["tallies"]
    assert blocks.nbytes < 5 * 9 * 20_000
    values, group_ids, counts = map(
        np.concatenate, zip(*map(permutation._unpack_score_counts, blocks))
    )
    for group_id in range(18):
        expected = np.sort(scores_by_trial[group_id // 2][is_fraud == group_id % 2])
        np.testing.assert_array_equal(
            values[group_ids == group_id].repeat(counts[group_ids == group_id]),
            expected,
        )
