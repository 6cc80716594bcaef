"""Deterministic pseudorandom expressions derived from a seed and a row ID.

Unlike `rand`, the results do not depend on row order, partitioning or task retries.
"""


def shuffle_key(row_id: str, seed: int, stream: str | None = None) -> str:
    """Return the MD5 digest of 'seed:id', a sort key that puts rows in pseudorandom sampling order.

    Each value of the `stream` expression produces an independent ordering.
    """
    parts = [
        f"'{seed}'",
        *([] if stream is None else [f"string({stream})"]),
        f"string({row_id})",
    ]
    return f"md5(concat_ws(':', {', '.join(parts)}))"


def uniform(row_id: str, seed: int, stream: str) -> str:
    """Return a uniform value in [0, 1), independent for each row ID and value of `stream`."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {stream}, {row_id}), 11) / {2**53}D)"
