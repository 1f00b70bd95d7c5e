"""Format amounts and percentages for display."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat, lit


def format_dollars(amount: Column, pattern: str = "#,##0") -> Column:
    """Format an already rounded decimal with a dollar sign and thousands separators, like '$-1,980'."""
    return concat(lit("$"), call_function("format_number", amount, lit(pattern)))


def percent(percentage: Column) -> Column:
    """Format an already rounded decimal percentage without thousands separators, like '1250.0%'."""
    return concat(percentage.cast("string"), lit("%"))


def format_null_as_na(text: Column) -> Column:
    """Replace nulls with 'N/A'."""
    return coalesce(text, lit("N/A"))
