"""Conversions between ladder rows (six monthly amounts in wide format) and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, least, sequence

from cyclewatch.domain import AMOUNT_COLUMNS, GRAND_TOTAL, HISTORY_COLUMNS
from cyclewatch.functions.periods import has_valid_month


def filter_monthly_charges(records_df: DataFrame) -> DataFrame:
    """Keep records with a valid billing month, excluding grand total rows."""
    return records_df.filter(has_valid_month() & (col("billing_code") != GRAND_TOTAL))


def build_ladders(
    monthly_df: DataFrame, series_keys: Sequence[str], last_month: Column
) -> DataFrame:
    """Reshape one ``amount`` per series and ``month`` index into rows with six monthly amount columns.

    A month up to ``last_month`` gets a row if it or any of the previous five has an amount, so gaps stay
    null and a discontinued series shows a drop. Each input row gets five lagged amounts and is exploded into
    the months before the next input row. Only the input rows are sorted, and no ladder is held in memory.
    """
    month_offsets = dict(
        zip(AMOUNT_COLUMNS, range(len(HISTORY_COLUMNS), -1, -1), strict=True)
    )
    series_window = Window.partitionBy(*series_keys).orderBy("month")
    lag_columns = [
        F.lag(name, lag).over(series_window).alias(f"{name}_{lag}")
        for name in ("month", "amount")
        for lag in month_offsets.values()
    ]
    end_month = least(
        col("month") + len(HISTORY_COLUMNS), lead("month").over(series_window) - 1
    )
    lagged_df = monthly_df.select(*series_keys, *lag_columns, end_month.alias("until"))
    exploded_df = lagged_df.withColumn(
        "month", explode(sequence("month_0", "until"))
    ).filter(col("month") <= last_month)

    def get_amount(offset: int) -> Column:
        amounts = (
            f"if(month_{lag} = month - {offset}, amount_{lag}, NULL)"
            for lag in range(offset + 1)
        )
        return coalesce(*map(expr, amounts))

    return exploded_df.select(
        *series_keys,
        "month",
        *(get_amount(offset).alias(name) for name, offset in month_offsets.items()),
    )
