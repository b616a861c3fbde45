"""Number parsing and rounding. Unparseable text becomes null and never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.domain import DIRECTION_DOWN, DIRECTION_UNCHANGED, DIRECTION_UP
from pricelake.functions.text import extract_first_match, strip

# Decimal or scientific notation. A plain cast would also accept "1d", "nan" and "inf".
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_number(text: Column | str) -> Column:
    """Parse the entire string as a finite double, returning null if invalid."""
    number = extract_first_match(text, _NUMBER_PATTERN).cast("double")
    # "1e999" overflows to infinity. Modulo infinity maps that to NaN and preserves finite values.
    return F.nanvl(number % math.inf, F.lit(None))


def strict_price(text: Column | str) -> Column:
    """Parse a price, ignoring commas and surrounding whitespace only, so "1 000" returns null."""
    return parse_number(strip(F.replace(text, F.lit(","))))


def lenient_price(text: Column | str) -> Column:
    """Parse a price, ignoring all commas and whitespace, so "1 000" returns 1000."""
    return parse_number(F.regexp_replace(text, r"(?U)[,\s]", ""))


def percentage(text: Column | str) -> Column:
    """Parse a percentage from a feed, ignoring surrounding spaces."""
    return parse_number(F.trim(text))


def round_for_stability(value: Column | str) -> Column:
    """Round to six decimal places to remove floating-point noise.

    The low-order bits of a mean depend on summation order. Applying this before comparing, ranking
    or rounding further keeps results independent of how the data is partitioned.
    """
    return F.round(value, 6)


def whole_won(price: Column | str) -> Column:
    """Round a price to the nearest won using half-even rounding."""
    return F.bround(round_for_stability(price)).try_cast("bigint")


def price_direction_code(change: Column) -> Column:
    """Return the direction code for a price change, or null if the change is null."""
    return (
        F.when(change < 0, DIRECTION_DOWN)
        .when(change > 0, DIRECTION_UP)
        .when(change == 0, DIRECTION_UNCHANGED)
    )


def clip(value: Column, limit: float) -> Column:
    """Clip the value to the range [-limit, limit], preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three non-null values."""
    return F.greatest(F.least(first, second), F.least(F.greatest(first, second), third))
