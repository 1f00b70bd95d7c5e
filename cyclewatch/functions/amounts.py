"""Parse numbers from cell text and aggregate monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, try_divide, when

from cyclewatch.domain import MONEY_TYPE, MONEY_TOTAL_TYPE

# A plain cast is too permissive: it also accepts "NaN", "inf", "12.50D" and hexadecimal floats.
_NUMBER_PATTERN = r"\A *[+-]?(?=\.?[0-9])[0-9]*(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)? *\z"


def parse_number(column: str) -> Column:
    """Parse an ASCII decimal string as a double, ignoring surrounding spaces; null if invalid or not finite."""
    value_sql = f"double(if({column} RLIKE r'{_NUMBER_PATTERN}', {column}, NULL))"
    # Zero times infinity is NaN. Avoiding a branch lets Spark parse the cell once, in a separate method,
    # which keeps the generated code for a stage that parses six cells small enough to be JIT-compiled.
    return expr(f"nanvl({value_sql} + 0 * {value_sql}, NULL)")


def parse_money(column: str) -> Column:
    """Parse an amount and round it to cents, half away from zero; null on invalid input or overflow.

    Rounding applies to the original string, not its nearest double. The double is only used to filter
    out extreme exponents, which decimal arithmetic would expand digit by digit.
    """
    magnitude = F.abs(parse_number(column))
    return (
        when(magnitude < 1e-3, "0")
        .when(magnitude < 1e14, col(column))
        .try_cast(MONEY_TYPE)
    )


def parse_integer(column: str) -> Column:
    """Parse a numeric string as an int; null if it has a fractional part or overflows."""
    number = parse_number(column)
    return when(number == rint(number), number.try_cast("int"))


def sum_money(column: str = "active_amount") -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return expr(f"CAST(coalesce(sum({column}), 0) AS {MONEY_TOTAL_TYPE})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null where the denominator is null or zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
