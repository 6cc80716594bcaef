"""DuckDB reference queries for `plans.preparation`."""

from collections.abc import Sequence

from cartcast.operators.features import BASE_FEATURES
from cartcast.operators.sequences import CATEGORY_MEASURES
from cartcast.plans.sequences_sql import CATEGORY_SEQUENCES, STEP_TIME_FEATURES
from cartcast.plans.users_sql import TRAINING_SET_BASE


def random_order_sql(id_col: str) -> str:
    """Build an ORDER BY clause that sorts rows in a deterministic pseudo-random order."""
    return f"ORDER BY md5('42:' || {id_col}), {id_col}"


SPLIT_USERS = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY label {random_order_sql("user_id")})
                    <= round(count(*) OVER (PARTITION BY label) / 5) THEN 'test' ELSE 'train' END AS split
FROM ({TRAINING_SET_BASE})
"""

SPLIT_SEQUENCES = f"""
SELECT * EXCLUDE (place, n),
       CASE WHEN place <= round(n / 5) THEN 'test'
            WHEN place - round(n / 5) <= round((n - round(n / 5)) / 5) THEN 'validation' ELSE 'fit' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY label {random_order_sql("sequence_id")}) AS place,
             count(*) OVER (PARTITION BY label) AS n
      FROM ({CATEGORY_SEQUENCES}))
"""

STRATIFIED_SPLIT = f"SELECT user_id, label, split FROM ({SPLIT_USERS})"
SEQUENCE_SPLIT = f"SELECT sequence_id, label, split FROM ({SPLIT_SEQUENCES})"

STRATIFIED_FOLDS = f"""
SELECT user_id, label, ((row_number() OVER (PARTITION BY label {random_order_sql("user_id")}) - 1) % 5)::INT AS fold,
       (5 * (row_number() OVER (PARTITION BY label ORDER BY user_id) - 1) // count(*) OVER (PARTITION BY label))::INT
           AS ordered_fold
FROM ({SPLIT_USERS}) WHERE split = 'train'
"""

CLASS_WEIGHTS = f"""
SELECT user_id, label, CASE WHEN label = 1 THEN n / p ELSE 1 END AS ratio_weight,
       (p + n) / (2 * CASE WHEN label = 1 THEN p ELSE n END) AS balanced_weight,
       ln(nullif(p, 0) / nullif(n, 0)) AS prior_log_odds
FROM (SELECT *, sum(label) OVER () AS p, sum(1 - label) OVER () AS n FROM ({SPLIT_USERS}) WHERE split = 'train')
"""


def _scaled_features_sql(
    source_sql: str, id_col: str, columns: Sequence[str], center: str, scale: str
) -> str:
    """Build a query that imputes training medians and scales; `center` and `scale` are aggregate templates on `{x}`."""

    def train_stat_sql(template: str, col: str, table: str) -> str:
        return f"(SELECT {template.format(x=col)} FROM {table} WHERE split <> 'test')"

    imputed = (
        f"coalesce({c}::DOUBLE, {train_stat_sql('median({x}::DOUBLE)', c, 'examples')}, 0) AS {c}"
        for c in columns
    )
    scaled = (
        f"({c} - {train_stat_sql(center, c, 'filled')}) / coalesce(nullif({train_stat_sql(scale, c, 'filled')}, 0), 1) AS {c}"
        for c in columns
    )
    return f"""
    WITH examples AS ({source_sql}), filled AS (SELECT {id_col}, split, label, {", ".join(imputed)} FROM examples)
    SELECT {id_col}, split, label, {", ".join(scaled)} FROM filled
    """


_STDDEV_TEMPLATE = "CASE WHEN min({x}) < max({x}) THEN stddev_pop({x}) ELSE 1 END"

STANDARD_SCALED_FEATURES = _scaled_features_sql(
    SPLIT_USERS, "user_id", BASE_FEATURES, "avg({x})", _STDDEV_TEMPLATE
)

ROBUST_SCALED_SEQUENCES = _scaled_features_sql(
    SPLIT_SEQUENCES,
    "sequence_id",
    CATEGORY_MEASURES,
    "median({x})",
    "quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25)",
)

ONE_HOT_SEQUENCES = f"""
WITH examples AS ({SPLIT_SEQUENCES}),
categories AS (SELECT category_id, (row_number() OVER (ORDER BY category_id) - 1)::INT AS category_slot
               FROM examples WHERE split <> 'test' GROUP BY category_id),
texts AS (SELECT seq, (row_number() OVER (ORDER BY seq) - 1 + (SELECT count(*) FROM categories))::INT AS seq_slot
          FROM examples WHERE split <> 'test' GROUP BY seq)
SELECT sequence_id, split, category_slot, seq_slot,
       ((SELECT count(*) FROM categories) + (SELECT count(*) FROM texts))::INT AS n_slots
FROM examples LEFT JOIN categories USING (category_id) LEFT JOIN texts USING (seq)
"""

PADDED_SEQUENCES = f"""
WITH short AS (SELECT *, [t FOR t IN string_split(seq, ' ') IF t <> ''] AS tokens
               FROM ({SPLIT_SEQUENCES}) WHERE length(seq) < 80),
counts AS (SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM short WHERE split = 'fit') GROUP BY 1),
fitted AS (SELECT *, (SELECT list(token ORDER BY n DESC, token) FROM counts) AS vocabulary,
                  (SELECT coalesce(max(len(tokens)), 0) FROM short WHERE split = 'fit') AS width
           FROM short),
known AS (SELECT *, [list_position(vocabulary, t) FOR t IN tokens IF list_contains(vocabulary, t)] AS ids FROM fitted)
SELECT sequence_id, split, label, [coalesce(ids[i + 1], 0)::INT FOR i IN range(width)] AS token_ids,
       least(len(ids), width)::INT AS n_tokens
FROM known
"""

_SCALED_TIMINGS = ", ".join(
    f"""CASE WHEN blank THEN 0 ELSE ({name}_norm - (SELECT coalesce(avg({name}_norm), 0) FROM fitted))
        / (SELECT {_STDDEV_TEMPLATE.format(x=f"{name}_norm")} FROM fitted) END AS {name}_scaled"""
    for name in ("gap", "elapsed", "position")
)

SCALED_STEPS = f"""
WITH steps AS (SELECT *, gap_norm + elapsed_norm + position_norm = 0 AS blank
               FROM ({STEP_TIME_FEATURES}) JOIN ({SEQUENCE_SPLIT}) USING (sequence_id)),
fitted AS (FROM steps WHERE split = 'fit' AND NOT blank)
SELECT sequence_id, step_no, split, {_SCALED_TIMINGS} FROM steps
"""
