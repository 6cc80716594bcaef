"""SQL expressions for small arrays."""

from cartcast.functions import literals
from cartcast.functions.numbers import interpolate


def pad(values: str, length: int, fill_value: str) -> str:
    """Right-pad the array with `fill_value`, or truncate it, to exactly `length` elements."""
    return f"slice(concat({values}, array_repeat({fill_value}, {length})), 1, {length})"


def drop_last(values: str) -> str:
    """Drop the last element of a non-empty array."""
    return f"slice({values}, 1, size({values}) - 1)"


def quantile_of_sorted(values: str, q: float) -> str:
    """Return the quantile linearly interpolated at zero-based position `q * (size - 1)`, or null if empty."""
    position = f"({literals.double(q)} * (size({values}) - 1))"
    return interpolate(
        f"get({values}, int(floor({position})))",
        f"get({values}, int(ceil({position})))",
        f"({position} - floor({position}))",
    )


def sparse_entry(indices: str, values: str, index: str) -> str:
    """Return the value at `index` of a sparse vector stored as two parallel arrays, or 0 if absent."""
    return f"coalesce(get({values}, int(array_position({indices}, {index})) - 1), 0D)"
