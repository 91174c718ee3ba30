"""Seeded train/test splits and undersampling with exact row counts, plus class weights.

A sample of exactly ``m`` rows consists of the ``m`` rows with the lowest random keys. Finding the cutoff key
takes a few aggregations; the sample itself is then a filter, so the transactions are never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, get, lit, when

from fraudspark.functions.columns import has_label, null_as_false, is_fraud, is_normal
from fraudspark.functions.draws import DEFAULT_SEED, random_bits, random_fraction
from fraudspark.operators.quantiles import SortedColumns
from fraudspark.operators.running import SUM, with_running_aggregates
from fraudspark.runtime import create_local_dataframe
from fraudspark.schema import CLASSES, ID, LABEL, SPLIT, TEST, TRAIN

DEFAULT_TEST_SIZE = 0.3
WEIGHT = "weight"

# Resampling target: a minority-to-majority class ratio, or row counts by label.
ClassTarget = float | Mapping[int, int]


class StratifiedSampler:
    """Samples an exact number of rows, without replacement, from each stratum of a DataFrame with unique ids.

    ``stratum`` is a zero-based stratum index. If omitted, all rows belong to a single stratum.
    """

    def __init__(
        self,
        rows: DataFrame,
        seed: int,
        purpose: str,
        stratum: Column | None = None,
        n_strata: int = 1,
    ):
        self._ticket = random_bits(seed, purpose, col(ID).cast("bigint"))
        self._stratum = lit(0) if stratum is None else stratum.cast("int")
        self._tickets = SortedColumns.of(
            rows, [when(self._stratum == s, self._ticket) for s in range(n_strata)]
        )
        self.sizes = [self._tickets.count(s) for s in range(n_strata)]

    def wins(self, sample_sizes: Sequence[int]) -> Column:
        """Return a predicate that selects exactly ``sample_sizes[s]`` rows from each stratum ``s``."""
        keys_by_rank = self._tickets.values_at(
            (s, size - 1) for s, size in enumerate(sample_sizes) if size
        )
        cutoffs = array(
            *(
                lit(keys_by_rank.get((s, size - 1))).cast("bigint")
                for s, size in enumerate(sample_sizes)
            )
        )
        return null_as_false(self._ticket <= get(cutoffs, self._stratum))


def allocate_train_counts(
    sizes: Sequence[int], test_size: float = DEFAULT_TEST_SIZE
) -> list[int]:
    """Allocate training row counts to classes in proportion to their sizes.

    The test row count is rounded up. Leftover training rows are allocated by the largest remainder method,
    with ties going to the lower class label.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    total = sum(sizes)
    n_train = total - math.ceil(Fraction(str(test_size)) * total)
    shares = [Fraction(n_train * size, total or 1) for size in sizes]
    train_counts = [math.floor(share) for share in shares]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: train_counts[index] - shares[index]
    )
    for index in by_remainder[: n_train - sum(train_counts)]:
        train_counts[index] += 1
    return train_counts


def with_split(
    transactions: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    stratify: bool = True,
) -> DataFrame:
    """Filter to labelled transactions and assign each to ``train`` or ``test`` in a ``split`` column."""
    labelled = transactions.filter(has_label())
    sampler = (
        _build_class_sampler(labelled, seed, "split")
        if stratify
        else StratifiedSampler(labelled, seed, "split")
    )
    is_train = sampler.wins(allocate_train_counts(sampler.sizes, test_size))
    return labelled.withColumn(SPLIT, when(is_train, TRAIN).otherwise(TEST))


def with_stable_split(
    transactions: DataFrame, test_size: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like :func:`with_split`, but assignments stay stable as the table grows and split sizes are approximate."""
    is_test = random_fraction(seed, "split", ID) < test_size
    return transactions.filter(has_label()).withColumn(
        SPLIT, when(is_test, TEST).otherwise(TRAIN)
    )


def with_folds(transactions: DataFrame, n_folds: int) -> DataFrame:
    """Filter to labelled transactions and assign a one-based ``fold``, round-robin by ascending id per class."""
    labelled = transactions.filter(has_label()).withColumn("_one", lit(1))
    fold = (col("_one_before") % n_folds + 1).cast("int").alias("fold")
    return with_running_aggregates(labelled, [LABEL], [ID], {"_one": SUM}).select(
        *transactions.columns, fold
    )


def filter_train_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the train split."""
    return rows.filter(col(SPLIT) == TRAIN)


def filter_test_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return rows.filter(col(SPLIT) == TEST)


def undersample(
    rows: DataFrame, target: ClassTarget = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly undersample to ``target``. With a ratio target, the minority class is kept in full."""
    labelled = rows.filter(has_label())
    sampler = _build_class_sampler(labelled, seed, "undersample")
    if isinstance(target, Mapping):
        target_counts = [
            target.get(label, size) for label, size in zip(CLASSES, sampler.sizes)
        ]
    else:
        target_counts = [
            math.floor(min(sampler.sizes) / parse_class_ratio(target))
        ] * len(CLASSES)
    return labelled.filter(sampler.wins(list(map(min, target_counts, sampler.sizes))))


def parse_class_ratio(ratio: float) -> Fraction:
    """Validate a minority-to-majority class ratio and return it as an exact fraction."""
    if not 0 < ratio <= 1:
        raise ValueError(f"The class ratio must be above 0 and at most 1, not {ratio}")
    return Fraction(str(ratio))


def class_sizes(rows: DataFrame) -> list[int]:
    """Return the normal and fraud row counts, in that order."""
    return list(rows.agg(count_if(is_normal()), count_if(is_fraud())).first())


def compute_balanced_weights(sizes: Sequence[int]) -> dict[int, float]:
    """Return weights by label so that row weights sum to the row count, split equally among non-empty classes."""
    nonzero_sizes = {label: size for label, size in zip(CLASSES, sizes) if size}
    return {
        label: sum(sizes) / (len(nonzero_sizes) * size)
        for label, size in nonzero_sizes.items()
    }


def weight_by_class(weights: Mapping[int, float]) -> Column:
    """Return each row's class weight, defaulting to 1 for labels missing from ``weights``."""
    return when(is_fraud(), float(weights.get(1, 1.0))).otherwise(
        float(weights.get(0, 1.0))
    )


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Filter to labelled rows and add a ``weight`` column that balances the two classes."""
    return rows.filter(has_label()).withColumn(
        WEIGHT, weight_by_class(compute_balanced_weights(class_sizes(rows)))
    )


def class_distribution(
    transactions: DataFrame, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Return row counts and proportions per label, overall and for the stratified train and test splits."""
    sizes = class_sizes(transactions)
    train_counts = allocate_train_counts(sizes, test_size)
    counts_by_split = {
        "all": sizes,
        TRAIN: train_counts,
        TEST: [size - n_train for size, n_train in zip(sizes, train_counts)],
    }
    return create_local_dataframe(
        transactions.sparkSession,
        [
            (
                split,
                label,
                counts[label],
                counts[label] / sum(counts) if sum(counts) else None,
            )
            for split, counts in counts_by_split.items()
            for label in CLASSES
        ],
        "split string, isfraud bigint, n_rows bigint, share double",
    )


def _build_class_sampler(
    labelled: DataFrame, seed: int, purpose: str
) -> StratifiedSampler:
    return StratifiedSampler(labelled, seed, purpose, col(LABEL), len(CLASSES))
