"""Null-safe numeric expressions that do not raise on invalid data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnan,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from wardlens.functions.columns import quote

# Statistics with an absolute value below this are treated as floating-point error around zero.
NOISE_FLOOR = 1e-10

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(quote(value)) if isinstance(value, str) else value
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse decimal text as a finite double, or return null. Allows surrounding spaces, a sign and an exponent."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def is_outside(value: Column, low: Column | float, high: Column | float) -> Column:
    """Return whether the value is outside the inclusive range. False for null and NaN."""
    return coalesce(~isnan(value) & ~value.between(low, high), lit(False))


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence, right_closed: bool = False
) -> Column:
    """Map the value to its bucket label, preserving nulls. ``labels`` must have one more item than ``edges``.

    A value equal to an edge falls in the upper bucket, or in the lower one if ``right_closed`` is set.
    """
    case_expr = when(value.isNull(), None)
    for edge, label in zip(edges, labels[:-1], strict=True):
        case_expr = case_expr.when(
            value <= edge if right_closed else value < edge, label
        )
    return case_expr.otherwise(labels[-1])


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return try_divide(100.0 * (col(part) if isinstance(part, str) else part), total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``NOISE_FLOOR`` with 0."""
    return when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def round_significant(value: Column, digits: int) -> Column:
    """Round the value to the given number of significant digits."""
    return when(
        value.isNotNull(), format_string(f"%.{digits - 1}e", value).cast("double")
    )


def deterministic_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the seed, salt and keys to a deterministic pseudo-random number in ``[0, 1)``.

    Unlike ``rand``, the result is stable across task retries and repartitioning. Different
    salts give independent draws.
    """
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *keys), 11) / float(
        1 << 53
    )
