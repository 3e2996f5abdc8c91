"""Fixed-point arithmetic for exact ownership fractions.

A fraction with 8 decimal places is stored as an integer number of *units* of 1e-8. Integers
compare and add exactly, whereas Spark's decimal division keeps only 6 places on wide operands.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

UNITS_PER_WHOLE = 100_000_000
UNITS_PER_PERCENT = UNITS_PER_WHOLE // 100

# Slightly below the maximum bigint, to allow for rounding error in overflow checks on doubles.
_BIGINT_LIMIT = 9.2e18
_WIDE_DECIMAL_TYPE = "decimal(28, 0)"


def scale_units(
    units: str = "units", shares: str = "shares", issued: str = "num_shares"
) -> Column:
    """Compute ``units * shares / issued`` on positive bigints, rounded half up; null on overflow."""
    product = f"double({units}) * {shares}"
    return expr(
        f"""CASE
        WHEN {product} < {_BIGINT_LIMIT / 2} THEN ({units} * {shares} + {issued} div 2) div {issued}
        WHEN {product} / {issued} < {_BIGINT_LIMIT}
            THEN (CAST({units} AS decimal(19, 0)) * {shares} + {issued} div 2) div {issued} END"""
    )


def shares_to_units(shares: str = "shares", issued: str = "num_shares") -> Column:
    """Convert the ownership fraction ``shares / issued`` to units; null on overflow."""
    return scale_units(f"{UNITS_PER_WHOLE}L", shares, issued)


def scale_units_decimal(
    units: str = "units", shares: str = "shares", issued: str = "num_shares"
) -> Column:
    """Like ``scale_units``, for decimal units of up to 28 digits.

    Divides first and scales the remainder separately, so intermediate products do not overflow.
    """
    decimal_units = f"CAST({units} AS {_WIDE_DECIMAL_TYPE})"
    remainder = f"CAST({decimal_units} % {issued} AS decimal(19, 0))"
    quotient = (
        f"CAST(({decimal_units} - {remainder}) / {issued} AS {_WIDE_DECIMAL_TYPE})"
    )
    scaled = f"{quotient} * {shares} + ({remainder} * {shares} + {issued} div 2) div {issued}"
    return expr(
        f"if(double({units}) * {shares} / {issued} < 9e27, {scaled}, NULL)"
    ).cast(_WIDE_DECIMAL_TYPE)


def shares_to_units_decimal(
    shares: str = "shares", issued: str = "num_shares"
) -> Column:
    """Like ``shares_to_units``, but return a decimal wide enough for any lot."""
    decimal_units = scale_units_decimal(f"{UNITS_PER_WHOLE}L", shares, issued)
    return coalesce(
        shares_to_units(shares, issued).cast(_WIDE_DECIMAL_TYPE), decimal_units
    )


def try_cast_bigint(column: str) -> Column:
    """Cast a column to bigint, keeping its name; null on overflow."""
    return col(column).try_cast("bigint").alias(column)


def wide_sum(column: str) -> Column:
    """Sum an integer column as a decimal to avoid 64-bit overflow, keeping its name."""
    return F.sum(col(column).cast(_WIDE_DECIMAL_TYPE)).alias(column)


def unit_sum(column: str) -> Column:
    """Like ``wide_sum``, but faster, for groups of up to two billion bigints.

    The high and low 32 bits are summed separately, so only the total is cast to decimal.
    """
    high_sum = f"sum(shiftright({column}, 32))"
    low_sum = f"sum({column} & {(1 << 32) - 1})"
    return expr(
        f"CAST({high_sum} AS decimal(19, 0)) * {1 << 32} + {low_sum} AS {column}"
    )


def ownership_fraction(shares: str, issued: str = "num_shares") -> Column:
    """Return ``shares / issued`` as an unrounded double; null unless ``issued`` is positive."""
    return expr(f"if({issued} > 0, double({shares}) / {issued}, NULL)")


def as_fraction(units: Column) -> Column:
    return units / float(UNITS_PER_WHOLE)


def as_percentage(units: Column) -> Column:
    return units / float(UNITS_PER_PERCENT)


def as_rounded_percentage(units: Column) -> Column:
    """Convert units to a percentage rounded half up to 4 decimal places (the nearest 100 units)."""
    return as_percentage(F.round(units, -2))


def percent_to_units(percent: float) -> int:
    """Convert a percentage to units, for comparing summed stakes with a threshold."""
    return round(percent * UNITS_PER_PERCENT)
