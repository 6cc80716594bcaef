"""SQL expressions for the string columns of an event."""


def or_unknown(value: str) -> str:
    """Replace null and the export placeholder 'nan' with 'unknown'."""
    return f"coalesce(nullif({value}, 'nan'), 'unknown')"


def category_level(code: str, level: int) -> str:
    """Extract the one-based `level` of a dot-separated category code, or null if it has fewer levels."""
    return f"get(split({code}, r'\\.'), {level - 1})"


def funnel_stage(event_type: str) -> str:
    """Map an event type to its funnel stage: 0 for view, 1 for cart, 2 for purchase, otherwise null."""
    return f"CASE {event_type} WHEN 'view' THEN 0 WHEN 'cart' THEN 1 WHEN 'purchase' THEN 2 END"
