"""Calendar arithmetic and labels over the ``bill_year``, ``bill_month`` and ``cycle_number`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, floor, lit, make_date, when


def has_valid_month() -> Column:
    """Return whether ``bill_month`` is between 1 and 12."""
    return expr("bill_month >= 1 AND bill_month <= 12")


def month_index() -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return expr("bigint(bill_year) * 12 + bill_month - 1")


def month_start_from_index(index: Column) -> Column:
    """Return the first day of the month with the given index; null outside the years 1 to 9999."""
    in_range = index.between(12, 9999 * 12 + 11)
    return when(in_range, make_date(floor(index / 12), index % 12 + 1, lit(1)))


def month_start() -> Column:
    """Return the first day of the row's month; null if the year or month is invalid."""
    return when(has_valid_month(), month_start_from_index(month_index()))


def year_key() -> Column:
    """Format the row's year as YYYY."""
    return expr(_zero_pad_sql("bill_year", 4))


def month_key() -> Column:
    """Format the row's month as YYYY-MM."""
    return expr(
        f"{_zero_pad_sql('bill_year', 4)} || '-' || {_zero_pad_sql('bill_month', 2)}"
    )


def cycle_label() -> Column:
    """Format the row's cycle as MM-CC-YYYY."""
    parts = (
        _zero_pad_sql("bill_month", 2),
        _zero_pad_sql("cycle_number", 2),
        _zero_pad_sql("bill_year", 4),
    )
    return expr(" || '-' || ".join(parts))


def reporting_period_keys() -> Column:
    """Return an array of the reporting periods the row belongs to: its month, its year and 'all'."""
    return array(month_key(), year_key(), lit("all"))


def _zero_pad_sql(column: str, width: int) -> str:
    """Build SQL to zero-pad a number; unlike a plain ``lpad``, it never truncates longer values."""
    return f"lpad(string({column}), greatest({width}, length(string({column}))), '0')"
