"""Permutation importance (Breiman, 2001): the drop in a metric when one feature is permuted.

Permuting a feature across all rows needs neither a global sort nor a join. For every repeat, rows are randomly
assigned to buckets of bounded size ("rings") and randomly ordered, and the feature is cyclically shifted by one
row within each ring. Every value is used once, and a row is equally likely to get its value from any other row.
"""

import math
import statistics
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from fraudspark.functions.blocks import downcast_unsigned, pack, unpacked
from fraudspark.functions.columns import FRAUD_THRESHOLD, has_label, is_fraud
from fraudspark.functions.draws import DEFAULT_SEED, random_below, random_bits
from fraudspark.functions.vectors import MatrixFunction, to_lists, to_matrix
from fraudspark.operators.running import SUM, with_running_aggregates
from fraudspark.operators.sampling import class_sizes
from fraudspark.runtime import materialize, create_local_dataframe, get_parallelism
from fraudspark.schema import ID, INPUTS, SCORE, validate_choice

RING_ROWS = 16_384
RINGS_PER_BUNDLE = 8
BUNDLES_PER_TASK = 4
RANGE_ROWS = 250_000
RING_SAMPLE_FRACTION = 1 / 256
BASELINE_TRIAL = -1

_RESULT_SCHEMA = "feature string, baseline double, importance_mean double, importance_std double, place int"
_SCORE_COUNTS_DTYPE = np.dtype([(SCORE, "f8"), ("n_fraud", "i8"), ("n_normal", "i8")])
_RANGE_SCHEMA = (
    "trial bigint, range bigint, n_fraud bigint, n_normal bigint, doubled_losses decimal(38), "
    "steps array<struct<n: bigint, tp: bigint, fp: bigint>>"
)

# Maps (trial id, fraud mask, scores) for a bundle of rings to equal-length columns.
SummarizeFunction = Callable[[int, np.ndarray, np.ndarray], Mapping[str, Sequence]]
# Maps (repeat index, fraud mask, scores by trial) for a bundle of rings to an Arrow table.
ReportFunction = Callable[[int, np.ndarray, dict[int, np.ndarray]], pa.Table]


class PermutationTrials:
    """Scores the labelled rows once unmodified (``BASELINE_TRIAL``) and ``n_repeats`` times per permuted feature.

    The id of a permuted trial is ``slot * n_repeats + repeat``, where ``slot`` is the feature index.
    """

    def __init__(
        self,
        rows: DataFrame,
        predict: MatrixFunction,
        n_features: int,
        n_repeats: int,
        seed: int,
    ):
        self.n_normal, self.n_fraud = class_sizes(rows)
        self.count = n_features * n_repeats + 1
        self._predict = predict
        self._n_repeats = n_repeats

        n_rings = max(math.ceil((self.n_normal + self.n_fraud) / RING_ROWS), 1)
        repeats = explode(sequence(lit(0), lit(n_repeats - 1)))
        bucketed_df = (
            rows.filter(has_label())
            .withColumn("repeat", repeats)
            .select(
                "repeat",
                random_below(n_rings, seed, "ring", "repeat", ID).alias("ring"),
                ID,
                is_fraud().alias("fraud"),
                INPUTS,
            )
        )
        self._dealt = bucketed_df
        self._n_rings = n_rings
        self._seat = random_bits(seed, "seat", "repeat", ID)

    def report(
        self, report_fn: ReportFunction, schema: str, fraction: float = 1.0
    ) -> DataFrame:
        """Apply ``report_fn`` to each scored bundle of rings per repeat, optionally sampling a ``fraction`` of rings."""
        predict = self._predict
        n_repeats = self._n_repeats

        def run_trials(bundle: pa.Table) -> pa.Table:
            bundle = bundle.sort_by([("ring", "ascending"), ("seat", "ascending")])
            rings = np.split(
                to_matrix(bundle[INPUTS]),
                np.flatnonzero(np.diff(bundle["ring"].to_numpy())) + 1,
            )
            repeat = bundle["repeat"][0].as_py()
            baseline_scores = [predict(inputs) for inputs in rings]
            scores = {} if repeat else {BASELINE_TRIAL: np.concatenate(baseline_scores)}
            for slot in range(rings[0].shape[1]):
                ring_scores = [
                    _score_permuted(predict, *ring, slot)
                    for ring in zip(rings, baseline_scores)
                ]
                scores[slot * n_repeats + repeat] = np.concatenate(ring_scores)
            return report_fn(repeat, bundle["fraud"].to_numpy(), scores)

        n_sampled_rings = math.ceil(fraction * self._n_rings)
        n_bundles = n_repeats * math.ceil(n_sampled_rings / RINGS_PER_BUNDLE)
        n_partitions = max(
            min(get_parallelism(self._dealt.sparkSession), n_bundles),
            n_bundles // BUNDLES_PER_TASK,
        )
        bundle_id = expr(f"int(ring div {RINGS_PER_BUNDLE} * {n_repeats} + repeat)")
        sampled_df = self._dealt.filter(col("ring") < n_sampled_rings).withColumn(
            "bundle", bundle_id
        )
        # Add the random sort key ("seat") after the shuffle, since ids compress and random bits do not.
        partitioned_df = sampled_df.repartitionById(n_partitions, "bundle").withColumn(
            "seat", self._seat
        )
        return partitioned_df.groupBy("bundle").applyInArrow(run_trials, schema)

    def summarize(
        self, summarize_fn: SummarizeFunction, schema: str, fraction: float = 1.0
    ) -> DataFrame:
        """Return ``trial`` and the columns from ``summarize_fn`` for each trial in each bundle of :meth:`report`."""

        def summarize_bundle(
            _repeat: int, fraud_mask: np.ndarray, scores: dict[int, np.ndarray]
        ) -> pa.Table:
            tables = {
                trial: pa.table(summarize_fn(trial, fraud_mask, scores[trial]))
                for trial in scores
            }
            return pa.concat_tables(
                [
                    table.add_column(0, "trial", pa.repeat(trial, len(table)))
                    for trial, table in tables.items()
                ]
            )

        return self.report(summarize_bundle, f"trial bigint, {schema}", fraction)

    def shares(
        self, count: Callable[[int, np.ndarray, np.ndarray], int], denominator: int
    ) -> dict[int, Fraction]:
        """Return each trial's total ``count`` as an exact fraction of ``denominator``, or ``{}`` if that is 0."""
        counts = (
            self.summarize(lambda *args: {"n": [count(*args)]}, "n bigint")
            .groupBy("trial")
            .sum("n")
        )
        return (
            {trial: Fraction(total, denominator) for trial, total in counts.collect()}
            if denominator
            else {}
        )


def _score_permuted(
    predict: MatrixFunction, inputs: np.ndarray, scores: np.ndarray, slot: int
) -> np.ndarray:
    """Return the scores after cyclically shifting feature ``slot`` by one row. Only changed rows are rescored."""
    shifted_values = np.roll(inputs[:, slot], 1)
    scores = scores.copy()
    if len(changed_indices := np.flatnonzero(shifted_values != inputs[:, slot])):
        permuted_inputs = inputs.take(changed_indices, axis=0)
        permuted_inputs[:, slot] = shifted_values[changed_indices]
        scores[changed_indices] = predict(permuted_inputs)
    return scores


def _accuracy(trials: PermutationTrials) -> Mapping[int, Fraction]:
    def count_correct(_trial: int, fraud_mask: np.ndarray, scores: np.ndarray) -> int:
        return np.count_nonzero((scores >= FRAUD_THRESHOLD) == fraud_mask)

    return trials.shares(count_correct, trials.n_normal + trials.n_fraud)


def _roc_auc(trials: PermutationTrials) -> Mapping[int, Fraction]:
    # Use decimals because the pair count can overflow 64 bits.
    doubled_losses = expr(
        "doubled_losses + CAST(n_fraud AS decimal(18)) * 2 * n_normal_before"
    )
    totals = (
        _with_cumulative_counts(_compute_score_range_stats(trials))
        .groupBy("trial")
        .agg(F.sum(doubled_losses))
        .collect()
    )
    n_pairs = trials.n_normal * trials.n_fraud
    return (
        {trial: 1 - Fraction(int(total), 2 * n_pairs) for trial, total in totals}
        if n_pairs
        else {}
    )


def _average_precision(trials: PermutationTrials) -> Mapping[int, Fraction]:
    if not trials.n_fraud:
        return dict.fromkeys(range(BASELINE_TRIAL, trials.count - 1), Fraction(0))
    range_stats = materialize(_compute_score_range_stats(trials))
    precision_sql = "(n_fraud_before + step.tp) / (n_fraud_before + step.tp + n_normal_before + step.fp)"
    # Cast to decimal so that the total across ranges does not depend on summation order.
    precision_sum = expr(
        f"aggregate(steps, 0D, (total, step) -> total + step.n * {precision_sql})"
    ).cast("decimal(28, 15)")
    joined_df = range_stats.select("trial", "range", "steps").join(
        _with_cumulative_counts(range_stats), ["trial", "range"]
    )
    totals = joined_df.groupBy("trial").agg(F.sum(precision_sum)).collect()
    return {trial: Fraction(total) / trials.n_fraud for trial, total in totals}


def _compute_score_range_stats(trials: PermutationTrials) -> DataFrame:
    """Compute class counts and within-range fraud rank statistics per trial and score range.

    Each bundle emits one packed row per range with the distinct scores of all its trials, so a score shared by
    several trials is shuffled only once. Only the range boundaries are collected to the driver; they are estimated
    from a sample of the rings and only affect load balancing.
    """
    n_ranges = math.ceil((trials.n_normal + trials.n_fraud) / RANGE_ROWS)
    sample = trials.summarize(
        lambda _trial, _fraud_mask, scores: {SCORE: scores},
        f"{SCORE} double",
        RING_SAMPLE_FRACTION,
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = np.unique(
        sample.approxQuantile(SCORE, probabilities, 0.1 / n_ranges)
        if probabilities
        else []
    )
    packed_df = trials.report(
        lambda *args: _pack_score_counts(boundaries, *args),
        "repeat bigint, range bigint, tallies binary",
    )
    return packed_df.groupBy("repeat", "range").applyInArrow(
        _rank_trials, _RANGE_SCHEMA
    )


def _pack_score_counts(
    boundaries: np.ndarray,
    repeat: int,
    fraud_mask: np.ndarray,
    scores: dict[int, np.ndarray],
) -> pa.Table:
    """Count the occurrences of each score per (trial, class) group, packed into one row per score range."""
    value_counts = [
        np.unique(values[mask], return_counts=True)
        for values in scores.values()
        for mask in (~fraud_mask, fraud_mask)
    ]
    group_ids = downcast_unsigned(np.arange(len(value_counts))).repeat(
        [len(values) for values, _ in value_counts]
    )
    values, counts = map(np.concatenate, zip(*value_counts))
    order = values.argsort(stable=True)
    values, group_ids, counts = (
        values[order].astype(float),
        group_ids[order],
        counts[order],
    )

    offsets = [0, *values.searchsorted(boundaries, "right"), len(values)]
    rows = []
    for range_id in np.flatnonzero(np.diff(offsets)):
        range_slice = slice(offsets[range_id], offsets[range_id + 1])
        # Delta-encode the bit patterns: adjacent scores are close, so the high bytes of the deltas compress well.
        deltas = np.diff(values[range_slice].view(np.int64), prepend=0)
        delta_bytes = deltas[deltas != 0].view(np.uint8).reshape(-1, 8)
        block = pack(
            np.array([*scores]),
            np.packbits(deltas != 0),
            delta_bytes,
            group_ids[range_slice],
            downcast_unsigned(counts[range_slice]),
        )
        rows.append({"repeat": repeat, "range": range_id, "tallies": block})
    return pa.Table.from_pylist(rows)


def _unpack_score_counts(
    block: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, nonzero_bitmap, delta_bytes, group_ids, counts = unpacked(block)
    deltas = np.zeros(len(group_ids), dtype=np.int64)
    deltas[np.unpackbits(nonzero_bitmap, count=len(group_ids)).view(bool)] = (
        delta_bytes.ravel().view(np.int64)
    )
    return deltas.cumsum().view(float), group_ids, counts


def _count_by_score(
    scores: np.ndarray, n_fraud: np.ndarray, n_normal: np.ndarray
) -> np.ndarray:
    """Return the distinct scores in ascending order with their row counts per class."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    return np.rec.fromarrays(
        [unique_scores, np.bincount(inverse, n_fraud), np.bincount(inverse, n_normal)],
        _SCORE_COUNTS_DTYPE,
    )


def _rank_trials(parts: pa.Table) -> pa.Table:
    scores, group_ids, counts = map(
        np.concatenate, zip(*map(_unpack_score_counts, parts["tallies"]))
    )
    trials = unpacked(parts["tallies"][0])[0]
    trial_stats = []
    for trial_index, trial in enumerate(trials):
        indices = np.flatnonzero(group_ids // 2 == trial_index)
        n_fraud = counts[indices] * (group_ids[indices] % 2)
        score_counts_desc = _count_by_score(
            scores[indices], n_fraud, counts[indices] - n_fraud
        )[::-1]
        trial_stats.append(
            _rank_within_range(trial, parts["range"][0].as_py(), score_counts_desc)
        )
    return pa.concat_tables(trial_stats)


def _rank_within_range(
    trial: int, number: int, score_counts_desc: np.ndarray
) -> pa.Table:
    tp = score_counts_desc["n_fraud"].cumsum()
    fp = score_counts_desc["n_normal"].cumsum()
    fraud_indices = np.flatnonzero(score_counts_desc["n_fraud"])
    fraud_counts = score_counts_desc["n_fraud"][fraud_indices]
    doubled_normals_above = (
        2 * fp[fraud_indices] - score_counts_desc["n_normal"][fraud_indices]
    )
    steps = pa.StructArray.from_arrays(
        [fraud_counts, tp[fraud_indices], fp[fraud_indices]], ["n", "tp", "fp"]
    )
    return pa.table(
        {
            "trial": [trial],
            "range": [number],
            "n_fraud": tp[-1:],
            "n_normal": fp[-1:],
            "doubled_losses": pa.array(
                [math.sumprod(fraud_counts.tolist(), doubled_normals_above.tolist())],
                pa.decimal128(38),
            ),
            "steps": to_lists(steps, [len(steps)]),
        }
    )


def _with_cumulative_counts(range_stats: DataFrame) -> DataFrame:
    aggregates = {"n_fraud": SUM, "n_normal": SUM}
    return with_running_aggregates(
        range_stats.drop("steps"), ["trial"], ["range"], aggregates, descending=True
    )


SCORINGS = {
    "accuracy": _accuracy,
    "roc_auc": _roc_auc,
    "average_precision": _average_precision,
}


def permutation_importance(
    rows: DataFrame,
    predict: MatrixFunction,
    feature_names: Sequence[str],
    scoring: str = "accuracy",
    n_repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank features by the mean metric drop on the labelled rows, and report its population standard deviation."""
    validate_choice("scoring", scoring, SCORINGS)
    metric_by_trial = SCORINGS[scoring](
        PermutationTrials(rows, predict, len(feature_names), n_repeats, seed)
    )
    baseline = metric_by_trial.get(BASELINE_TRIAL)
    if baseline is None:
        raise ValueError(f"The labelled rows leave {scoring} undefined")
    importances = {
        name: [
            baseline - metric_by_trial[slot * n_repeats + repeat]
            for repeat in range(n_repeats)
        ]
        for slot, name in enumerate(feature_names)
    }
    ranking = sorted(importances, key=lambda name: -statistics.mean(importances[name]))
    report = [
        (
            name,
            float(baseline),
            float(statistics.mean(importances[name])),
            statistics.pstdev(importances[name]),
            rank,
        )
        for rank, name in enumerate(ranking, start=1)
    ]
    return create_local_dataframe(rows.sparkSession, report, _RESULT_SCHEMA)
