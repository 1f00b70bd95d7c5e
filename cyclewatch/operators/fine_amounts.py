"""Exact threshold comparisons for amounts with sub-cent precision, which are common in formula cells.

Doubles cannot sum these amounts exactly. For the affected rows only, the change is computed from the
raw strings as decimals with scale 18 and compared with a threshold by cross-multiplying.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from cyclewatch.domain import AMOUNT_COLUMNS, HISTORY_COLUMNS
from cyclewatch.operators.features import HISTORY_MONTH_COUNT_SQL, parse_amounts
from cyclewatch.operators.frames import break_codegen_stage

FINE = "fine"

_RATIO_SCALE = 10_000
_MAX_THRESHOLD_DIGITS = 18


def parse_fine_amounts(df: DataFrame) -> DataFrame:
    """Parse the six amount columns and add the ``FINE`` struct, which is null for rows in whole cents.

    The struct holds the count of non-null history ``months``, their ``history`` sum, the ``active``
    amount, and the ``change`` multiplied by that count. Rows with an amount of 13 or more integer
    digits fall back to doubles.
    """

    def to_decimal(name: str) -> str:
        # Use the parsed double to screen out extreme exponents, which decimal arithmetic would expand digit by digit.
        raw_value = f"CASE WHEN abs({name}) < 1e-19 THEN '0' WHEN {name} IS NOT NULL THEN {FINE}.{name} END"
        return f"try_cast({raw_value} AS decimal(31,18))"

    has_sub_cent_amount = concat_ws(" ", *AMOUNT_COLUMNS).rlike(r"\.[0-9]{3}|[eE]-")
    parsed_df = parse_amounts(
        df.withColumn(FINE, when(has_sub_cent_amount, struct(*AMOUNT_COLUMNS)))
    )
    use_decimal = expr(
        f"{FINE} IS NOT NULL AND greatest({', '.join(f'abs({name})' for name in AMOUNT_COLUMNS)}) < 1e13"
    )
    months = f"CAST({HISTORY_MONTH_COUNT_SQL} AS decimal(1,0))"
    history = f"CAST({' + '.join(f'coalesce({to_decimal(name)}, 0)' for name in HISTORY_COLUMNS)} AS decimal(32,18))"
    terms = expr(
        f"struct({months} AS months, {history} AS history, {to_decimal('active_amount')} AS active)"
    )
    change = expr(
        f"CAST(nullif({FINE}.months, 0) * {FINE}.active - {FINE}.history AS decimal(32,18))"
    )
    decimal_df = break_codegen_stage(
        parsed_df.withColumn(FINE, when(use_decimal, terms))
    )
    return decimal_df.withColumn(FINE, col(FINE).withField("change", change))


def dollar_literal(limit: float) -> str:
    """Format a threshold as a SQL decimal literal, or NULL if it has too many digits."""
    text = f"{Decimal(str(limit)).normalize():f}"
    return (
        f"{text}BD"
        if len(text) <= _MAX_THRESHOLD_DIGITS and text[-1].isdigit()
        else "NULL"
    )


def share_literal(limit: float) -> str:
    """Format a relative threshold as a SQL decimal literal in basis points, so typical values are integers."""
    return dollar_literal(Decimal(str(limit)) * _RATIO_SCALE)


def compare_absolute_change_sql(operator: str, limit: str) -> str:
    """Build SQL comparing the absolute change with a ``dollar_literal``; evaluates to null if ``FINE`` is null."""
    return f"abs({FINE}.change) {operator} {FINE}.months * {limit}"


def compare_relative_change_sql(operator: str, limit: str) -> str:
    """Build SQL comparing the magnitude of the change, relative to the average, with a ``share_literal``."""
    return f"abs({FINE}.change) * {_RATIO_SCALE} {operator} try_multiply(abs({FINE}.history), {limit})"
