"""Exact arithmetic on identifiers, counts and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, regexp_extract, when

MONEY_TOTAL_TYPE = "decimal(38,2)"

# Limit the exponent to four digits: rescaling a number such as 1e-999999999 would stall the task.
_NUMBER_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,4})?\s*+\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, avoiding the cast to double that `/` applies."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, treating nulls as 0."""
    return money_or_zero(F.sum(amount))


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse plain or scientific notation, rounding half away from zero. Returns null if invalid or out of range."""
    return regexp_extract(text, _NUMBER_PATTERN, 0).try_cast(decimal_type)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Returns null if invalid or out of range."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("long"))
