"""Small test datasets. All rows, ids and models are synthetic, including the malformed ones."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartcast.models.linear import LinearModel, Term
from cartcast.models.trees import Node, TreeEnsemble
from cartcast.operators.features import BASE_FEATURES
from cartcast.runtime import create_small_dataframe
from cartcast.settings import MODELLED_CATEGORIES
from cartcast.sources.schema import LOG_COLUMNS, LOG_SCHEMA

CATEGORY_ID = 2_000_000_000_000_000_001

_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_LOG_TYPES = [_LONG, _TEXT, _TEXT, _LONG, _LONG, _TEXT, _TEXT, _DOUBLE, _LONG, _TEXT]
_LOG_SCHEMA = pa.schema(zip(LOG_COLUMNS, _LOG_TYPES, strict=True))
_SCORES_SCHEMA = pa.schema(
    {"user_id": _LONG, "model_name": _TEXT, "score": _DOUBLE, "label": pa.int32()}
)
_PICKS_SCHEMA = pa.schema({"pick_id": _LONG, "user_id": _LONG})
_UPLOADS_SCHEMA = pa.schema({"upload_id": _LONG, "body": _TEXT})
_NODE_TYPES = [
    pa.int32(),
    pa.int32(),
    _TEXT,
    _DOUBLE,
    pa.bool_(),
    pa.int32(),
    pa.int32(),
    _DOUBLE,
    _LONG,
]
_NODE_LIST_TYPE = pa.list_(pa.struct(zip(Node._fields, _NODE_TYPES, strict=True)))
_TREE_MODELS_SCHEMA = pa.schema(
    {
        "model_id": _LONG,
        "saved_as": _TEXT,
        "intercept": _DOUBLE,
        "nodes": _NODE_LIST_TYPE,
    }
)


def make_event(
    event_time: str | None, event_type: str | None = "view", **overrides: object
) -> dict:
    """Build an event log row, defaulting to user 1 and session 'a'."""
    defaults = {
        "product_id": 7,
        "category_id": CATEGORY_ID,
        "category_code": MODELLED_CATEGORIES[0],
        "brand": "acme",
        "price": 10.0,
        "user_id": 1,
        "user_session": "a",
    }
    return {"event_time": event_time, "event_type": event_type, **defaults, **overrides}


def assign_event_ids(events: Iterable[dict]) -> list[dict]:
    """Return the events with `event_id` set to the row index where it is missing."""
    return [{"event_id": index, **row} for index, row in enumerate(events)]


def create_log_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Create a raw event log DataFrame from the given events."""
    return create_small_dataframe(
        spark,
        [[row[name] for name in LOG_COLUMNS] for row in assign_event_ids(events)],
        LOG_SCHEMA,
    )


def generate_tree_ensemble(
    seed: int, features: Sequence[str], n_trees: int = 4, depth: int = 4
) -> TreeEnsemble:
    """Generate unbalanced trees whose paths may split on the same feature more than once.

    Leaf values are multiples of 1/8, so margins often tie.
    """
    rng, nodes = random.Random(seed), []

    def build_subtree(tree_id: int, node_id: int, remaining_depth: int) -> int:
        if remaining_depth == 0 or rng.random() < 0.15:
            n_rows = rng.randint(1, 50)
            node_fields = (None, None, None, None, None, rng.randint(-8, 8) / 8)
        else:
            children = (2 * node_id + 1, 2 * node_id + 2)
            n_rows = sum(
                build_subtree(tree_id, child, remaining_depth - 1) for child in children
            )
            node_fields = (
                rng.choice(features),
                float(rng.randint(0, 3)),
                rng.random() < 0.5,
                *children,
                None,
            )
        nodes.append(Node(tree_id, node_id, *node_fields, n_rows))
        return n_rows

    for tree_id in range(n_trees):
        build_subtree(tree_id, 0, depth)
    return TreeEnsemble(-0.25, tuple(nodes), tuple(features))


LINEAR_MODEL = LinearModel(
    -0.5,
    (
        Term("total_carts", 0.0, 0.5, 1.5, 0.8),
        Term("median_session_duration", 30.0, 100.0, 9000.0, -0.3),
        Term("n_sessions", 1.0, 2.0, 1.0, 0.0),
    ),
)


def write_tables(
    data_dir: Path,
    events: Sequence[dict] = (),
    scores: Sequence[dict] = (),
    picked_users: Sequence[dict] = (),
    uploads: Sequence[dict] = (),
) -> str:
    """Write the rows and sample models as Parquet tables and return the directory path.

    Two of the tree models share the latest version.
    """
    versions = {5: "20190102_000000", 9: "20190101_000000", 7: "20190102_000000"}
    tree_models = [
        dict(
            zip(
                _TREE_MODELS_SCHEMA.names,
                (
                    model_id,
                    version,
                    *generate_tree_ensemble(model_id, BASE_FEATURES).to_row(),
                ),
                strict=False,
            )
        )
        for model_id, version in versions.items()
    ]
    intercept, terms = LINEAR_MODEL.to_row()
    tables = {
        "shop_events": (assign_event_ids(events), _LOG_SCHEMA),
        "holdout_scores": (scores, _SCORES_SCHEMA),
        "picked_users": (picked_users, _PICKS_SCHEMA),
        "upload_files": (uploads, _UPLOADS_SCHEMA),
        "tree_models": (tree_models, _TREE_MODELS_SCHEMA),
        "linear_models": (
            [
                {
                    "model_id": 1,
                    "saved_as": versions[5],
                    "intercept": intercept,
                    "terms": terms,
                }
            ],
            None,
        ),
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_events() -> list[dict]:
    """Generate events with shuffled ids, boundary timestamps, unusual strings and prices, a bot user and many duplicates."""
    rng = random.Random(1)
    boundary_times = [
        datetime(2019, 10, 5, 23, 59, 59),
        datetime(2019, 10, 6),
        datetime(2019, 10, 8),
    ]
    invalid_times = [
        None,
        "",
        "2019-02-30 10:00:00",
        "2019-10-01 10:00:00\n",
        "2019-10-1 10:00:00",
        "2019-10-01 10:00:61",
    ]

    def generate_session(
        user_id: int, session: str | None, start: datetime, n_events: int
    ) -> Iterable[dict]:
        category_code = rng.choice(
            [
                *MODELLED_CATEGORIES * 3,
                None,
                "nan",
                "unknown",
                "a..b.c",
                "my_computers",
                "",
            ]
        )
        for _ in range(n_events):
            yield make_event(
                (
                    f"{start}{rng.choice(['', ' UTC'])}"
                    if rng.random() > 0.03
                    else rng.choice(invalid_times)
                ),
                rng.choice(
                    ["view"] * 8
                    + ["cart", "purchase"] * 3
                    + ["remove_from_cart", "View", None, "", "a  b"]
                ),
                product_id=rng.randint(1, 3),
                category_id=CATEGORY_ID + (rng.random() < 0.2),
                category_code=category_code if user_id else MODELLED_CATEGORIES[0],
                brand=rng.choice(
                    [
                        "acme",
                        "Acme",
                        " acme",
                        "nan",
                        "unknown",
                        None,
                        "",
                        "é",
                        "\U0001f600",
                        "～",
                    ]
                ),
                price=rng.choice(
                    [rng.randint(1, 9999) / 100] * 6
                    + [0.0, 0.0, -3.0, None, math.nan, math.inf]
                ),
                user_id=user_id,
                user_session=session,
            )
            start += timedelta(
                seconds=rng.choice(
                    [0, 0, 1, 45, 120, 121] * 5 + [64800, 86400] * (user_id > 0)
                )
            )

    rows = list(generate_session(0, "huge", datetime(2019, 10, 5, 22), 500))
    for user_id in [*range(1, 70), 2**40]:
        sessions = ["a", f"s{user_id}", f"t{user_id}", f"u{user_id}", "", None]
        for session in rng.sample(sessions, rng.randint(1, 4)):
            random_time = datetime(2019, 10, 1) + timedelta(
                minutes=rng.randint(0, 12000)
            )
            start = rng.choice([*boundary_times, *[random_time] * 4])
            rows += generate_session(
                user_id, session, start, rng.choice([1, 1, 2, 3, 5, 9, 24])
            )
    for session in range(30):
        rows += generate_session(
            0,
            f"brief{session}",
            datetime(2019, 10, 1) + timedelta(hours=3 * session),
            1 + session % 4,
        )
    # This timestamp falls in New York's daylight saving time gap.
    rows += [make_event("2019-03-10 02:30:00", user_id=3, category_code="garden")]
    rows += (
        rng.sample(rows, 40)
        + [make_event("2019-10-02 08:00:00 UTC", "purchase", user_id=2)] * 300
    )
    ids = rng.sample(range(10 * len(rows)), len(rows))
    return [
        {"event_id": event_id, **row} for event_id, row in zip(ids, rows, strict=True)
    ]


def make_edge_case_scores() -> list[dict]:
    """Generate scores with ties, bin edges, invalid values, a constant model and models with single-class labels."""
    rng = random.Random(2)
    edge_values = [0.0, 0.1, 0.3, 0.5, 0.7, 1.0, None, math.nan, -0.1, 1.5]
    rows = []
    for user_id in range(150):
        label = rng.choice([0, 0, 0, 1, 1, None, 2])
        positive_offset = 0.3 * (label == 1)
        scores = {
            "baseline": (
                rng.choice(
                    [*edge_values, round(rng.random() * 0.7 + positive_offset, 1)]
                ),
                label,
            ),
            "tuned": (rng.random() * 0.7 + positive_offset, label),
            "separated": (0.5 + 1e-7 * (label == 1), label),
            "constant": (0.25, label),
            "no buyers": (rng.random(), 0),
            "all buyers": (rng.random(), 1),
        }
        rows += [
            dict(zip(_SCORES_SCHEMA.names, (user_id, name, *pair), strict=True))
            for name, pair in scores.items()
        ]
    return rows + rows[:20]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case tables to `data_dir` and return its path."""
    picked_users = [
        {"pick_id": i, "user_id": user_id}
        for i, user_id in enumerate([0, 0, 0, None, -5, 2**40, *range(1, 30)])
    ]
    return write_tables(
        data_dir, make_edge_case_events(), make_edge_case_scores(), picked_users
    )
