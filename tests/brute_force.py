"""Brute-force reference implementations for tests, written directly from the algorithms' definitions."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd

from fraudspark.queries.common_sql import preprocessed_inputs_sql
from fraudspark.schema import MONEY_COLUMNS
from tests.support import LocalTables


def nearest(
    queries, corpus, k, query_ids=None, corpus_ids=None
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of the k nearest rows in an id-sorted corpus, excluding matching ids if given."""
    indices, distances = [], []
    columns = np.ascontiguousarray(corpus.T)
    for i, query in enumerate(queries):
        sq_distances = sum(
            (value - column) ** 2 for value, column in zip(query, columns)
        )
        if query_ids is not None:
            sq_distances[corpus_ids == query_ids[i]] = np.inf
        candidates = np.flatnonzero(
            sq_distances <= np.partition(sq_distances, k - 1)[k - 1]
        )
        top_k = candidates[np.argsort(sq_distances[candidates], kind="stable")[:k]]
        indices.append(top_k)
        distances.append(np.sqrt(sq_distances[top_k]))
    return np.array(indices), np.array(distances)


def nearest_neighbors_excluding_self(points, k) -> tuple[np.ndarray, np.ndarray]:
    ids = np.arange(len(points))
    return nearest(points, points, k, ids, ids)


def outlier_factors(train_points, k, query_points=None) -> pd.DataFrame:
    neighbors, distances = nearest_neighbors_excluding_self(train_points, k)
    k_distance = distances[:, -1]
    train_density = 1 / (
        np.maximum(distances, k_distance[neighbors]).mean(axis=1) + 1e-10
    )
    if query_points is not None:
        neighbors, distances = nearest(query_points, train_points, k)
    density = 1 / (np.maximum(distances, k_distance[neighbors]).mean(axis=1) + 1e-10)
    lof = train_density[neighbors].mean(axis=1) / density
    return pd.DataFrame({"k_distance": distances[:, -1], "lrd": density, "lof": lof})


def raw_points(
    transactions: pd.DataFrame, with_step_and_type=True
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ids and unscaled features of deduplicated transactions with no missing or infinite features."""
    deduplicated = transactions.drop_duplicates("txn_id").sort_values("txn_id")
    columns = [deduplicated[name] for name in MONEY_COLUMNS]
    if with_step_and_type:
        columns = [
            deduplicated.step,
            *columns,
            *(
                deduplicated.type == txn_type
                for txn_type in ("CASH-OUT", "DEBIT", "PAYMENT", "TRANSFER")
            ),
        ]
    points = np.column_stack(columns).astype(float)
    is_finite = np.isfinite(points).all(axis=1)
    return deduplicated.txn_id.to_numpy()[is_finite], points[is_finite]


def model_inputs(tables: LocalTables, table_name: str) -> pd.DataFrame:
    """Return the model inputs produced by the saved preprocessor, one row per transaction, sorted by id."""
    return (
        tables.sql(f"FROM {preprocessed_inputs_sql(table_name)}")
        .to_pandas()
        .pivot(index="txn_id", columns="slot", values="input")
    )


def saved_trees(tables: LocalTables, model_name: str) -> list[list[dict]]:
    feature_indices = {
        row["feature"]: row["slot"] - 1
        for row in tables.arrow("saved_features").to_pylist()
    }
    trees = [
        row["nodes"]
        for row in tables.arrow("saved_trees").to_pylist()
        if row["model_name"] == model_name
    ]
    return [
        [node | {"feature": feature_indices.get(node["feature"])} for node in nodes]
        for nodes in trees
    ]


def saved_log_odds(tables: LocalTables) -> Callable[[np.ndarray], np.ndarray]:
    weights = tables.pandas("saved_weights").set_index("term").weight
    coefficients = weights[
        tables.pandas("saved_features").sort_values("slot").feature
    ].to_numpy()
    return lambda inputs: (inputs * coefficients).sum(axis=-1) + weights["intercept"]


def average_path_length(n_rows: int) -> float:
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649015329) - 2 * (n_rows - 1) / n_rows
    )


def predict_forest(trees, inputs, known=None):
    """Return the mean leaf value. Where ``known[..., feature]`` is false, both children are weighted by their cover."""

    def predict_subtree(nodes, index, depth):
        node = nodes[index]
        if node["feature"] is None:
            return (
                depth + average_path_length(node["cover"])
                if node["fraud_share"] is None
                else node["fraud_share"]
            )
        low, high = (
            predict_subtree(nodes, node[side], depth + 1)
            for side in ("low_child", "high_child")
        )
        branch_value = np.where(
            inputs[..., node["feature"]] <= node["threshold"], low, high
        )
        if known is None:
            return branch_value
        low_weight = nodes[node["low_child"]]["cover"] / node["cover"]
        return np.where(
            known[..., node["feature"]],
            branch_value,
            low_weight * low + (1 - low_weight) * high,
        )

    return sum(predict_subtree(nodes, 0, 0) for nodes in trees) / len(trees)


def all_coalitions(n_features: int) -> np.ndarray:
    return np.asfortranarray(
        (np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1).astype(bool)
    )


def shapley_values(coalition_values: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values from the value of each coalition in :func:`all_coalitions`."""
    n_features = int(math.log2(len(coalition_values)))
    coalitions = all_coalitions(n_features)
    weights_by_size = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    values = []
    for feature in range(n_features):
        without_feature = np.flatnonzero(~coalitions[:, feature])
        values.append(
            weights_by_size[coalitions[without_feature].sum(axis=1)]
            @ (
                coalition_values[without_feature + 2**feature]
                - coalition_values[without_feature]
            )
        )
    return np.array(values)


def isolation_scores(points: np.ndarray, n_trees: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(sample, indices, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-300)
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)],
                indices[compare(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(n_trees):
        accumulate_path_lengths(
            points[rng.choice(len(points), sample_size, replace=False)],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_fraud = labels.sum()
    return (ranks[labels == 1].sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * (len(labels) - n_fraud)
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def isotonic_fit(labels, scores) -> pd.Series:
    """Fit an isotonic regression at each distinct score, using the max-min formula over interval label means."""
    groups = (
        pd.Series(np.asarray(labels)).groupby(np.asarray(scores)).agg(["sum", "size"])
    )
    fitted = np.zeros(len(groups))
    for start in range(len(groups)):
        means = (
            groups["sum"].to_numpy()[start:].cumsum()
            / groups["size"].to_numpy()[start:].cumsum()
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return pd.Series(fitted, groups.index)


def alarm_threshold(labels, scores) -> float:
    """Return the distinct score just below the one with the best F1."""
    labels, scores, candidates = (
        np.asarray(labels),
        np.asarray(scores),
        np.unique(scores),
    )
    f1 = []
    for candidate in candidates:
        flagged_labels = labels[scores >= candidate]
        precision = flagged_labels.mean()
        recall = flagged_labels.sum() / max(labels.sum(), 1)
        f1.append(2 * (precision * recall) / (precision + recall + 1e-9))
    return candidates[max(np.argmax(f1) - 1, 0)]
