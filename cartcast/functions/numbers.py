"""Numeric SQL expressions that are safe for all inputs, with or without ANSI mode."""


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinity with null and normalizing negative zero to zero."""
    return f"if(abs(double({value})) < double('inf'), double({value}) + 0D, NULL)"


def divide_by_count(amount: str, count: str) -> str:
    """Divide `amount` by `count`, treating a count of zero as one."""
    return f"({amount} / greatest({count}, 1))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if it is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(probability: str) -> str:
    """Convert a probability to a percentage with two decimal places, using half-even rounding."""
    return f"bround(100 * {probability}, 2)"


def sigmoid(margin: str) -> str:
    """Convert a log-odds `margin` to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def interpolate(start: str, end: str, fraction: str) -> str:
    """Linearly interpolate from `start` to `end` by `fraction`, returning exactly `start` if they are equal."""
    return f"({start} + {fraction} * ({end} - {start}))"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either input is constant.

    `x` and `y` must be null on the same rows.
    """
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) "
        f"THEN try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y}))) END"
    )
