"""Session features based on transitions between event types. See `per_user` for the meaning of `bounded`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.functions import literals, named_columns
from cartcast.functions.numbers import ratio_or_zero
from cartcast.operators.ranking import assign_range_blocks
from cartcast.operators.sequences import (
    EVENT_ORDER,
    SESSION_KEYS,
    filter_sequence_events,
)
from cartcast.settings import EVENT_TYPES


def session_steps(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Return each event's type, zero-based session position (`place`) and `next_type` (null for the last event).

    Sessions of unknown size are range-partitioned into blocks and sorted per block. The results are
    then adjusted using each block's row offset and the first event type of the next block.
    """
    session_events = filter_sequence_events(events).select(
        *SESSION_KEYS, *EVENT_ORDER, "event_type"
    )
    if bounded:
        return _with_next_event(session_events, SESSION_KEYS)
    session_events = assign_range_blocks(session_events, [*SESSION_KEYS, *EVENT_ORDER])
    block_window = "OVER (PARTITION BY user_id, user_session ORDER BY block)"
    block_boundaries = (
        session_events.groupBy(*SESSION_KEYS, "block")
        .agg(
            *named_columns(
                n="count(*)", opener="min_by(event_type, struct(event_time, event_id))"
            )
        )
        .selectExpr(
            *SESSION_KEYS,
            "block",
            f"sum(n) {block_window} - n AS n_before",
            f"lead(opener) {block_window} AS next_opener",
        )
    )
    return (
        _with_next_event(session_events, [*SESSION_KEYS, "block"])
        .join(block_boundaries, [*SESSION_KEYS, "block"])
        .selectExpr(
            *SESSION_KEYS,
            "event_type",
            "n_before + place AS place",
            "coalesce(next_type, next_opener) AS next_type",
        )
    )


def transition_matrix(
    events: DataFrame, bounded: bool = False, types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Compute per-session transition counts and probabilities for every ordered pair of event `types`."""
    count_exprs = {
        f"trans_{source}_to_{target}": _count_transitions(source, target)
        for source in types
        for target in types
    }
    outgoing_totals = {
        source: " + ".join(f"`trans_{source}_to_{target}`" for target in types)
        for source in types
    }
    probability_exprs = [
        f"{ratio_or_zero(f'`trans_{source}_to_{target}`', outgoing_totals[source])} AS `prob_{source}_to_{target}`"
        for source in types
        for target in types
    ]
    return (
        session_steps(events, bounded)
        .groupBy(*SESSION_KEYS)
        .agg(*named_columns(count_exprs))
        .selectExpr("*", *probability_exprs)
    )


def cart_features(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Compute per-session features for the last event type, cart behaviour and event type entropy."""
    event_type_aggs = named_columns(
        n="count(*)",
        first_place="min(place)",
        last_place="max(place)",
        view_cart=_count_transitions("view", "cart"),
        cart_remove=_count_transitions("cart", "remove_from_cart"),
        cart_view=_count_transitions("cart", "view"),
    )

    def get_stat(event_type: str, column: str) -> str:
        return f"max(if(event_type = '{event_type}', {column}, NULL))"

    def ends_with(event_type: str) -> str:
        return f"({get_stat(event_type, 'last_place')} <=> sum(n) - 1)"

    cart_count = get_stat("cart", "n")
    remove_count = get_stat("remove_from_cart", "n")
    viewed_before_cart = (
        f"{get_stat('cart', 'first_place')} > {get_stat('view', 'first_place')}"
    )
    session_aggs = named_columns(
        last_event_is_cart=f"int({ends_with('cart')})",
        last_event_is_view=f"int({ends_with('view')})",
        last_event_is_remove=f"int({ends_with('remove_from_cart')})",
        hesitation_ratio=ratio_or_zero(remove_count, cart_count),
        cart_abandoned=f"int({cart_count} IS NOT NULL AND NOT {ends_with('purchase')})",
        view_cart_direct=f"if({viewed_before_cart} AND {remove_count} IS NULL, 1, 0)",
        first_cart_depth=f"coalesce({get_stat('cart', 'first_place')} / sum(n), 1D)",
        last_cart_depth=f"coalesce({get_stat('cart', 'last_place')} / sum(n), 1D)",
        seq_entropy="if(count(*) = 1, 0D, log2(sum(n)) - sum(n * log2(n)) / sum(n))",
        has_view_cart_bigram="int(sum(view_cart) > 0)",
        has_cart_remove_bigram="int(sum(cart_remove) > 0)",
        has_cart_view_bigram="int(sum(cart_view) > 0)",
    )
    steps = session_steps(events, bounded)
    return (
        steps.groupBy(*SESSION_KEYS, "event_type")
        .agg(*event_type_aggs)
        .groupBy(*SESSION_KEYS)
        .agg(*session_aggs)
    )


def _count_transitions(source: str, target: str) -> str:
    return f"count_if(event_type = {literals.text(source)} AND next_type = {literals.text(target)})"


def _with_next_event(events: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    event_window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(EVENT_ORDER)})"
    return events.selectExpr(
        *partition_keys,
        "event_type",
        f"row_number() {event_window} - 1L AS place",
        f"lead(event_type) {event_window} AS next_type",
    )
