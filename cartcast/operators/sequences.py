"""Event sequences: the ordered events of a visit, with the last event as the prediction target.

Events are ordered by time and then `event_id`. Events with a null session or type are excluded.
See `per_user` for the meaning of `bounded`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartcast.functions import named_columns
from cartcast.functions.arrays import drop_last
from cartcast.functions.times import MINUTE, elapsed, format_time
from cartcast.operators.profiling import value_counts
from cartcast.operators.quantiles import QUARTILES, aggregate_with_quantiles
from cartcast.operators.ranking import assign_range_blocks, running_totals

SESSION_KEYS = ("user_id", "user_session")
CATEGORY_VISIT_KEYS = (*SESSION_KEYS, "category_id")
PRODUCT_VISIT_KEYS = (*CATEGORY_VISIT_KEYS, "product_id")
EVENT_ORDER = ("event_time", "event_id")

# Categorical and numeric model features for each sequence type.
CATEGORY_INDICATORS = ("category_id", "seq")
CATEGORY_MEASURES = (
    "sequence_len",
    "duration_mean_sec",
    "nb_product",
    "price_dispersion",
    "price_median",
)
PRODUCT_INDICATORS = ("sequence_event", "category_id")
PRODUCT_MEASURES = ("duration_mean_second", "price")

# In model features, a `seq` with more steps than this is replaced by its digest. Saved models depend on this value.
SPELT_STEPS = 10_000

_ORDERED_EVENTS = "sort_array(collect_list(struct(event_time, event_id, event_type)))"
_LAST_TYPE = "max_by(event_type, struct(event_time, event_id))"
_PRICE_MEASURES = (
    "q50 AS price_median",
    "q75 - q25 AS price_iqr",
    "try_divide(q75 - q25, q50) AS price_dispersion",
)
_SUMMARY_AGGREGATES = {
    "sequence_id": "min(event_id)",
    "n_events": "count(*)",
    "duration": elapsed("min(event_time)", "max(event_time)"),
    "target": _LAST_TYPE,
    "label": f"int({_LAST_TYPE} = 'purchase')",
}


def filter_sequence_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null session and event type."""
    return events.filter("user_session IS NOT NULL AND event_type IS NOT NULL")


def sequence_labels(events: DataFrame) -> DataFrame:
    """Return the sequence id and label of each category visit."""
    visits = (
        filter_sequence_events(events)
        .groupBy(*CATEGORY_VISIT_KEYS)
        .agg(*named_columns(_SUMMARY_AGGREGATES))
    )
    return visits.select("sequence_id", "label")


def category_sequences(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Build one example per category visit with the event types before the target, timing and price dispersion."""
    return _collect_full_sequences(
        events, CATEGORY_VISIT_KEYS, bounded, price_quantiles=QUARTILES
    ).selectExpr(
        "sequence_id",
        *CATEGORY_VISIT_KEYS,
        f"{_prefix_text('event_types', 'one_view')} AS seq",
        "target",
        "label",
        "greatest(n_events - 1, 1) AS sequence_len",
        "n_events AS nb_product",
        "duration",
        "duration / greatest(n_events - 1, 1) AS duration_mean_sec",
        *_PRICE_MEASURES,
    )


def category_examples(
    events: DataFrame, bounded: bool = False, *, exclude_target: bool = False
) -> DataFrame:
    """Build `category_sequences` for models, which only compare `seq` values for equality; see `seq_key`.

    By default the numeric features include the last event, even though it is the target. `exclude_target`
    omits its type, time and price from all features, since they are unavailable when predicting a future event.
    """
    is_step = "place < place_total"
    return _model_inputs(
        events, bounded, is_step, is_step if exclude_target else "true"
    )


def open_examples(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Build model features from all events of each category visit, for next-event prediction."""
    return _model_inputs(events, bounded, "true", "true").drop("target", "label")


def seq_key(text: str) -> str:
    """Return SQL for the `seq` feature: the sequence text, or its 128-bit digest if it exceeds `SPELT_STEPS` steps."""

    def build_hash_expr(salt: int) -> str:
        hashes = f"transform(split({text}, ' '), (action, i) -> xxhash64({salt}, i + 1L, action))"
        return f"aggregate({hashes}, 0L, (so_far, next) -> so_far ^ next)"

    return f"if(size(split({text}, ' ')) > {SPELT_STEPS}, {_digest(build_hash_expr(1), build_hash_expr(2))}, {text})"


def _digest(first_hash: str, second_hash: str) -> str:
    return f"concat(hex({first_hash}), '-', hex({second_hash}))"


def _model_inputs(
    events: DataFrame, bounded: bool, is_step: str, is_measured: str
) -> DataFrame:
    """Build features per category visit. Digests use partial aggregation, so a huge visit is never fully collected."""
    df = filter_sequence_events(events).select(
        *CATEGORY_VISIT_KEYS, *EVENT_ORDER, "event_type", "price"
    )
    if bounded:
        visit_window = f"PARTITION BY {', '.join(CATEGORY_VISIT_KEYS)} ORDER BY {', '.join(EVENT_ORDER)}"
        visit_size = f"count(*) OVER ({visit_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        df = df.selectExpr(
            "*",
            f"bigint(row_number() OVER ({visit_window})) AS place",
            f"{visit_size} AS place_total",
        )
    else:
        df = running_totals(df, EVENT_ORDER, {"place": "1"}, CATEGORY_VISIT_KEYS)
    measured_time = f"if({is_measured}, event_time, NULL)"
    aggregates = _SUMMARY_AGGREGATES | {
        "steps": f"collect_list(if({is_step} AND place <= {SPELT_STEPS}, struct(place, event_type), NULL))",
        "digest": _digest(
            *(
                f"bit_xor(if({is_step}, xxhash64({salt}, place, event_type), 0))"
                for salt in (1, 2)
            )
        ),
        "sequence_len": f"greatest(count_if({is_step}), 1)",
        "nb_product": f"count_if({is_measured})",
        "duration": f"coalesce({elapsed(f'min({measured_time})', f'max({measured_time})')}, 0D)",
    }
    priced_df = df.selectExpr("*", f"if({is_measured}, price, NULL) AS measured_price")
    seq_text = (
        "if(n_events = 1, 'one_view', array_join(sort_array(steps).event_type, ' '))"
    )
    visits = aggregate_with_quantiles(
        priced_df,
        CATEGORY_VISIT_KEYS,
        aggregates,
        "measured_price",
        QUARTILES,
        bounded=bounded,
    )
    return visits.selectExpr(
        "sequence_id",
        *CATEGORY_VISIT_KEYS,
        f"if(sequence_len > {SPELT_STEPS}, digest, {seq_text}) AS seq",
        *("target", "label", "sequence_len", "nb_product", "duration"),
        "duration / sequence_len AS duration_mean_sec",
        *_PRICE_MEASURES,
    )


def step_sequences(
    events: DataFrame, bounded: bool = False, max_characters: int = 80
) -> DataFrame:
    """Return each category visit with its label and `is_short`, true if `seq` is shorter than `max_characters`.

    Only short visits populate `seq`, `steps` (the events before the target) and `target_time`.
    """
    # Each step after the first adds a space, so this many events are enough to exceed the length limit.
    visits = _collect_first_events(
        events, CATEGORY_VISIT_KEYS, max_characters + 2, bounded
    )
    if not bounded:
        summaries = (
            filter_sequence_events(events)
            .groupBy(*CATEGORY_VISIT_KEYS)
            .agg(*named_columns(_SUMMARY_AGGREGATES))
        )
        visits = summaries.join(
            visits.select(*CATEGORY_VISIT_KEYS, "events"), list(CATEGORY_VISIT_KEYS)
        )
    return visits.selectExpr(
        "*", f"{_prefix_text('events.event_type', 'one_view')} AS text"
    ).selectExpr(
        "sequence_id",
        "label",
        f"length(text) < {max_characters} AS is_short",
        "if(is_short, text, NULL) AS seq",
        f"if(is_short, {drop_last('events')}, NULL) AS steps",
        "if(is_short, element_at(events, -1).event_time, NULL) AS target_time",
    )


def product_sequences(
    events: DataFrame, bounded: bool = False, max_events: int = 8
) -> DataFrame:
    """Build one example per product visit with fewer than `max_events` events."""
    visits = _collect_first_events(
        events, PRODUCT_VISIT_KEYS, max_events, bounded, price="avg(price)"
    )
    return visits.filter(f"n_events < {max_events}").selectExpr(
        "sequence_id",
        *PRODUCT_VISIT_KEYS,
        f"{_prefix_text('events.event_type', 'nothing')} AS sequence_event",
        "label",
        "n_events AS sequence_len",
        "duration",
        "duration / n_events AS duration_mean_second",
        "price",
    )


def product_paths(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Return the full event path and duration in seconds of each product visit."""
    visits = _collect_full_sequences(events, PRODUCT_VISIT_KEYS, bounded)
    return visits.selectExpr(
        *PRODUCT_VISIT_KEYS, "array_join(event_types, ' ') AS path", "duration"
    )


def path_frequencies(paths: DataFrame, slow_seconds: int = 2 * MINUTE) -> DataFrame:
    """Count the occurrences of each path in `product_paths`, and the sessions where it exceeded `slow_seconds`."""
    slow_sessions = f"count(DISTINCT if(duration > {slow_seconds}, user_session, NULL))"
    counts = value_counts(paths, ["path"], "n_sequences", n_slow_sessions=slow_sessions)
    return counts.select("path", "n_sequences", "share", "n_slow_sessions")


def open_sequences(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Return each category visit's full sequence, with no target held out, for next-event prediction."""
    return _collect_full_sequences(events, CATEGORY_VISIT_KEYS, bounded).selectExpr(
        *CATEGORY_VISIT_KEYS,
        "event_types",
        "if(n_events = 1, 'one_view', array_join(event_types, ' ')) AS seq",
    )


def first_steps(events: DataFrame, bounded: bool = False, n: int = 8) -> DataFrame:
    """Pivot each session's first `n` event types and times into columns, filling missing values with a space."""
    types = {f"event{i + 1}": f"get(events, {i}).event_type" for i in range(n)}
    times = {
        f"time{i + 1}": format_time(f"get(events, {i}).event_time") for i in range(n)
    }
    return _collect_first_events(events, SESSION_KEYS, n, bounded).selectExpr(
        *SESSION_KEYS,
        *[f"coalesce({expr}, ' ') AS {name}" for name, expr in (types | times).items()],
    )


def _prefix_text(event_types: str, placeholder: str) -> str:
    return (
        f"if(n_events = 1, '{placeholder}', array_join({drop_last(event_types)}, ' '))"
    )


def _collect_first_events(
    events: DataFrame, keys: Sequence[str], n: int, bounded: bool, **aggregates: str
) -> DataFrame:
    """Return one row per group with at least its first `n` ordered `events` and summary aggregates over them.

    Spark applies the row limit in each task before the shuffle, so a huge group is never fully collected.
    """
    df = filter_sequence_events(events)
    if not bounded:
        row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(EVENT_ORDER)})"
        df = df.selectExpr("*", f"{row_number} AS place").filter(f"place <= {n}")
    return df.groupBy(*keys).agg(
        *named_columns(_SUMMARY_AGGREGATES, events=_ORDERED_EVENTS, **aggregates)
    )


def _collect_full_sequences(
    events: DataFrame,
    keys: Sequence[str],
    bounded: bool,
    price_quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per group with all its ordered `event_types`, summary aggregates and optional price quantiles.

    Unbounded groups are sorted in blocks across the cluster. Only the per-block arrays are merged in
    a single task, and that step is pruned if the caller selects no column derived from them.
    """
    df = filter_sequence_events(events)
    quantiles = price_quantiles or {}
    sequence_agg = {"event_types": f"{_ORDERED_EVENTS}.event_type"}
    if bounded:
        return aggregate_with_quantiles(
            df,
            keys,
            _SUMMARY_AGGREGATES | sequence_agg,
            "price",
            quantiles,
            bounded=True,
        )
    df = assign_range_blocks(
        df.select(*keys, *EVENT_ORDER, "event_type", "price"), [*keys, *EVENT_ORDER]
    )
    sequences = (
        df.groupBy(*keys, "block")
        .agg(*named_columns(sequence_agg))
        .groupBy(*keys)
        .agg(
            *named_columns(
                event_types="flatten(sort_array(collect_list(struct(block, event_types))).event_types)"
            )
        )
    )
    return aggregate_with_quantiles(
        df, keys, _SUMMARY_AGGREGATES, "price", quantiles
    ).join(sequences, list(keys), "left")
