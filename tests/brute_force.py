"""Brute-force, single-machine reference implementations of the library's distributed computations."""

import csv
import hashlib
import io
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Row

from cartcast.models.trees import TreeEnsemble
from cartcast.settings import MODELLED_CATEGORIES
from cartcast.sources.schema import EVENT_COLUMNS


def sort_by_seeded_hash(ids: Iterable[int]) -> list[int]:
    return sorted(
        ids, key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest()
    )


def assign_folds(labels: Mapping[int, int]) -> dict[int, int]:
    """Assign each id to one of five folds, stratified by label."""
    return {
        row_id: rank % 5
        for label in (0, 1)
        for rank, row_id in enumerate(
            sort_by_seeded_hash(i for i in labels if labels[i] == label)
        )
    }


def read_upload(body: str | None) -> list[dict] | None:
    """Parse a CSV upload into typed records, or return None if it is invalid."""
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(body or "", newline=""), strict=True)
        )
        column_indices = {
            name: [cell.strip().lower() for cell in header].index(name)
            for name in EVENT_COLUMNS
        }
        if any(len(record) != len(header) for record in records):
            return None
        return [
            _parse_record(
                {name: record[index] for name, index in column_indices.items()}
            )
            for record in records
        ]
    except (ValueError, csv.Error):
        return None


def _parse_record(fields: dict[str, str]) -> dict:
    def validate_field(name: str, pattern: str) -> str:
        if not re.fullmatch(pattern, fields[name], re.ASCII):
            raise ValueError(name)
        return fields[name]

    ids = {
        name: int(validate_field(name, r"-?\d+"))
        for name in ("product_id", "category_id", "user_id")
    }
    price = float(validate_field("price", r"[-+.\deE]+")) if fields["price"] else None
    if not math.isfinite(price or 0) or any(
        not -(2**63) <= value < 2**63 for value in ids.values()
    ):
        raise ValueError("out of range")
    time = datetime.fromisoformat(
        validate_field("event_time", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?")[:19]
    )
    return (
        {name: text or None for name, text in fields.items()}
        | ids
        | {"price": price, "event_time": time}
    )


def predict_user_probabilities(
    model: TreeEnsemble, records: Iterable[dict]
) -> dict[int, float]:
    """Clean typed records, build each user's production features and score them."""
    events_by_user = defaultdict(set)
    for record in records:
        if record["category_code"] in MODELLED_CATEGORIES:
            brand = "unknown" if record["brand"] in (None, "nan") else record["brand"]
            events_by_user[record["user_id"]].add(Row(**record | {"brand": brand}))
    return {
        user: float(sigmoid(expected_margin(model, _compute_base_features(events))))
        for user, events in events_by_user.items()
    }


def _compute_base_features(events: set[Row]) -> dict[str, float | None]:
    event_types = [event.event_type for event in events if event.event_type is not None]
    views, carts, purchases = map(event_types.count, ("view", "cart", "purchase"))
    session_ids = {event.user_session for event in events} - {None}
    sessions = [
        [event.event_time for event in events if event.user_session == session_id]
        for session_id in session_ids
    ]
    durations = [(max(times) - min(times)).total_seconds() for times in sessions]
    sizes = list(map(len, sessions))
    return {
        "total_events": len(event_types),
        "total_views": views,
        "total_carts": carts,
        "total_purchases": purchases,
        "n_sessions": len(sessions),
        "n_days_active": len({event.event_time.date() for event in events}),
        "has_ever_carted": carts > 0,
        "has_ever_purchased": purchases > 0,
        "view_to_cart_ratio": carts / (views or 1),
        "cart_to_purchase_ratio": purchases / (carts or 1),
        "avg_session_duration": statistics.mean(durations) if sessions else None,
        "median_session_duration": statistics.median(durations) if sessions else None,
        "max_session_duration": max(durations, default=None),
        "avg_events_per_session": statistics.mean(sizes) if sessions else None,
        "max_events_per_session": max(sizes, default=None),
    }


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def best_f1_threshold(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)

    def f1(threshold: float) -> float:
        precision = labels[scores >= threshold].mean()
        recall = labels[scores >= threshold].sum() / labels.sum()
        return 2 * precision * recall / (precision + recall + 1e-8)

    return max(np.unique(scores), key=f1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logistic(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the weighted, L2-regularised log loss."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    ridge, beta = np.array([0.0] + [penalty] * inputs.shape[1]), np.zeros(x.shape[1])

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ (np.logaddexp(0, x @ coefs) - targets * (x @ coefs))
            + ridge @ coefs**2 / 2
        )

    for _ in range(40):
        p = sigmoid(x @ beta)
        hessian = (x.T * weights * p * (1 - p)) @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (weights * (p - targets)) + ridge * beta)
        beta = min((beta - step / 2**halvings for halvings in range(8)), key=loss)
    return beta


def balanced_logistic_scores(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression on `x_train` and predict probabilities for `x_test`.

    Each distinct row is scored once, as a matrix product may round identical rows differently and break their tie.
    """
    beta = logistic(
        x_train, labels, len(labels) / (2 * np.bincount(labels)[labels]), penalty=1
    )
    unique_rows, inverse_indices = np.unique(x_test, axis=0, return_inverse=True)
    return sigmoid(beta[0] + unique_rows @ beta[1:])[inverse_indices.ravel()]


def standardised_logistic_scores(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    """Run `balanced_logistic_scores` on features standardised with the training mean and standard deviation."""
    x_train, x_test = (df[list(features)].to_numpy(float) for df in (train_df, test_df))
    mean = x_train.mean(axis=0)
    std = np.where(x_train.std(axis=0) > 0, x_train.std(axis=0), 1)
    return balanced_logistic_scores(
        (x_train - mean) / std, train_df.label.to_numpy(), (x_test - mean) / std
    )


def encode(
    train_df: pd.DataFrame,
    df: pd.DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> np.ndarray:
    """Impute and robust-scale numeric columns and one-hot encode categorical columns of `df`, fitting on `train_df`."""
    columns = []
    for name in numeric_cols:
        median = train_df[name].median()
        q1, q3 = train_df[name].fillna(median).quantile([0.25, 0.75])
        columns.append((df[name].fillna(median) - median) / (q3 - q1 or 1))
    columns += [
        df[name] == value
        for name in categorical_cols
        for value in sorted(set(train_df[name]))
    ]
    return np.column_stack(columns).astype(float)


def to_dense_vectors(encoded: Sequence[Row]) -> np.ndarray:
    """Convert encoded examples with sparse indicators to a dense feature matrix."""
    indicators = np.zeros(
        (
            len(encoded),
            1 + max((slot for row in encoded for slot in row.slots), default=0),
        )
    )
    for vector, row in zip(indicators, encoded, strict=True):
        vector[row.slots] = row.weights
    return np.column_stack([[row.measures for row in encoded], indicators])


def find_nearest_neighbours(
    ids: Sequence[int], points: np.ndarray, k: int
) -> dict[int, list[tuple[float, int]]]:
    """Return each id's `k` nearest neighbours as (distance, id), using an all-pairs search."""
    ids, neighbours = np.asarray(ids), {}
    for query_id, point in zip(ids.tolist(), points, strict=True):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).round(9)
        ranked = np.lexsort((ids, distances))[: k + 1]
        neighbours[query_id] = [
            (float(distances[i]), int(ids[i])) for i in ranked if ids[i] != query_id
        ][:k]
    return neighbours


def expected_margin(
    model: TreeEnsemble, known_features: Mapping[str, float | None]
) -> float:
    """Return the expected margin given `known_features`, which is the exact margin if all features are known."""
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}

    def evaluate_node(tree_no: int, node_no: int) -> float:
        node = nodes[tree_no, node_no]
        if node.feature is None:
            return node.leaf_value
        if node.feature not in known_features:
            children = (node.left_no, node.right_no)
            return (
                sum(
                    nodes[tree_no, child].n_rows * evaluate_node(tree_no, child)
                    for child in children
                )
                / node.n_rows
            )
        value = known_features[node.feature]
        goes_left = node.null_left if value is None else value <= node.threshold
        return evaluate_node(tree_no, node.left_no if goes_left else node.right_no)

    return model.intercept + sum(
        evaluate_node(tree_no, 0) for tree_no, node_no in nodes if node_no == 0
    )


def shapley_value(
    model: TreeEnsemble, values: Mapping[str, float | None], feature: str
) -> float:
    """Compute the exact Shapley value: the weighted marginal contribution of `feature` over all subsets of the rest."""
    other_features = [name for name in values if name != feature]
    return sum(
        (
            expected_margin(model, {name: values[name] for name in (*subset, feature)})
            - expected_margin(model, {name: values[name] for name in subset})
        )
        / (len(values) * math.comb(len(other_features), size))
        for size in range(len(values))
        for subset in combinations(other_features, size)
    )
