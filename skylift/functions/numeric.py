"""Deterministic arithmetic that doesn't depend on row order or partitioning.

Weather measures have at most two decimal places, so they are scaled by 100 and summed as whole
numbers. These are stored as doubles: sums are exact up to 2^53, and an extreme outlier can't
overflow and fail a job.
"""

from __future__ import annotations

_DECIMAL_SCALE_FACTOR = f"{10**18}BD"


def to_hundredths(value: str) -> str:
    """Scale a measure with two decimal places to a whole number of hundredths."""
    return f"(rint(({value}) * 100) + 0D)"


def exact_sum(value: str) -> str:
    """Aggregate a measure to its exact decimal sum, returned as a double."""
    return f"(sum({to_hundredths(value)}) / 100)"


def exact_mean(value: str) -> str:
    """Aggregate a measure to its decimal mean, as a double; null if there are no values."""
    return f"try_divide(sum({to_hundredths(value)}), 100 * count({value}))"


def round_half_away(total: str, count: str = "1", *, places: int) -> str:
    """Divide ``total`` (in hundredths) by ``count``, rounding half away from zero.

    Rounding is exact and supports at most two decimal places.
    """
    divisor = f"({count}) * {10 ** (2 - places)}"
    numer = f"(2 * abs({total}) + {divisor})"
    denom = f"(2 * nullif({divisor}, 0))"
    return f"(sign({total}) * (({numer} - {numer} % {denom}) / {denom}) / {10**places} + 0D)"


def rounded_mean(value: str, places: int, over: str = "") -> str:
    """Return a measure's aggregate or windowed mean, rounded half away from zero."""
    total = f"sum({to_hundredths(value)}) {over}"
    return round_half_away(total, f"count({value}) {over}", places=places)


def rounded_sum(value: str, places: int) -> str:
    """Aggregate a measure to its sum, rounded half away from zero."""
    return round_half_away(f"sum({to_hundredths(value)})", places=places)


def round_binary(value: str) -> str:
    """Round a double to two places by its exact binary value, ties to even, as Python does.

    ``round`` and ``bround`` use the decimal representation, so they treat 2.675 as a tie although
    its binary value is slightly lower. Scaling by 100 has the same problem, so the product's
    rounding error is recovered by splitting the value into high and low parts (Dekker, 1971). The
    sign of that error breaks apparent ties.
    """
    scaled = f"(({value}) * 100)"
    high = f"double(float({value}))"
    error = f"({high} * 100 - {scaled}) + (({value}) - {high}) * 100"
    tie_breaker = f"IF(abs({scaled} - rint({scaled})) = 0.5D, sign({error}) / 4, 0D)"
    return f"(rint({scaled} + {tie_breaker}) / 100 + 0D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; null if either operand is null or the denominator is zero."""
    return f"(try_divide(double({numerator}), double({denominator})) + 0D)"


def ratio_sort_key(numerator: str, denominator: str) -> str:
    """Build an exact sort key for integer ratios, avoiding floating-point precision loss.

    The key holds the integer part and 36 decimal places, enough to distinguish any two ratios whose
    denominators are positive and below 10^18.
    """
    divisor = f"nullif({denominator}, 0)"
    high = f"(({numerator}) % {divisor} * {_DECIMAL_SCALE_FACTOR})"
    low = f"({high} % {divisor} * {_DECIMAL_SCALE_FACTOR})"
    return (
        f"array(({numerator}) div {divisor}, {high} div {divisor}, {low} div {divisor})"
    )


def correlation(x: str, y: str) -> str:
    """Aggregate two inputs to their Pearson correlation; null if either is constant.

    ``x`` and ``y`` must be null on the same rows.
    """
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    return (
        f"IF({has_variance}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"
    )
