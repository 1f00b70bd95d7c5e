"""Ladder row features: rolling average, changes, flags and the per-cycle z-score."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from cyclewatch.domain import AMOUNT_COLUMNS, HISTORY_COLUMNS
from cyclewatch.functions.amounts import parse_number

FEATURES = (
    "rolling_average",
    "active_vs_avg",
    "pct_vs_avg",
    "mom_change",
    "pct_mom",
    "drop_to_zero",
    "new_code",
)

MOMENTS = ("mean_diff", "stddev_diff")

HISTORY_MONTH_COUNT_SQL = " + ".join(
    f"int({name} IS NOT NULL)" for name in HISTORY_COLUMNS
)
_HAS_HISTORY_SQL = f"coalesce({', '.join(HISTORY_COLUMNS)}) IS NOT NULL"


def parse_amounts(df: DataFrame) -> DataFrame:
    """Parse the six amount columns from strings to doubles; invalid values become null."""
    return df.withColumns({name: parse_number(name) for name in AMOUNT_COLUMNS})


def with_features(
    df: DataFrame, zero_base: Literal["inf", "zero"] = "inf"
) -> DataFrame:
    """Add the ``FEATURES`` columns to each ladder row.

    With ``zero_base="inf"``, a relative change from zero is infinite and 0/0 is null. With ``"zero"``,
    which the dashboard uses, a relative change is 0 unless its base is positive.

    Each numeric feature is a single division of two integers, so it is the double nearest to the true
    value. A change exactly on a threshold therefore compares equal to it, and equal changes produce
    equal doubles. Neither is guaranteed when dollar amounts are summed as doubles.
    """
    ratio_fn = {"inf": _ratio_or_infinity, "zero": _ratio_or_zero}[zero_base]
    scaled_df = _with_scaled_amounts(df)
    temp_columns = [name for name in scaled_df.columns if name not in df.columns]
    features = {
        "rolling_average": expr("_history / (_months * _per_dollar)"),
        "active_vs_avg": expr("_change / (_months * _per_dollar)"),
        "pct_vs_avg": ratio_fn("_change", "_history"),
        "mom_change": expr("_step / _per_dollar"),
        "pct_mom": ratio_fn("_step", "_previous"),
        "drop_to_zero": is_dropped(),
        "new_code": is_new_code(),
    }
    return scaled_df.withColumns(features).drop(*temp_columns)


def _with_scaled_amounts(df: DataFrame) -> DataFrame:
    """Add the intermediate feature columns, with amounts scaled by the factor ``_per_dollar``.

    ``_months`` counts the non-null history months and ``_history`` is their sum. ``_change`` is the change
    from their average multiplied by ``_months``. ``_step`` is the change from the prior month, ``_previous``.

    Stored amounts are scaled to cents. Parsed cells may have more decimal places or be larger, so each
    row uses the largest scale factor at which doubles still sum its amounts exactly, or at least without
    overflow. Values with even more decimal places keep their fractional part.
    """
    is_decimal = isinstance(df.schema["active_amount"].dataType, DecimalType)
    max_abs_amount = f"greatest({', '.join(f'abs({name})' for name in AMOUNT_COLUMNS)})"
    scale_factor = f"CASE WHEN {max_abs_amount} < 1e9 THEN 1e6 WHEN {max_abs_amount} < 1e13 THEN 1e2 ELSE 1 / 16 END"

    def scale_amount(amount: str) -> str:
        scaled = f"double({amount}) * _per_dollar"
        rounded = f"rint({scaled})"
        return (
            rounded
            if is_decimal
            else f"if({rounded} / _per_dollar = {amount}, {rounded}, {scaled})"
        )

    month_count = f"nullif({HISTORY_MONTH_COUNT_SQL}, 0)"
    history_sum = " + ".join(
        f"coalesce({scale_amount(name)}, 0)" for name in HISTORY_COLUMNS
    )
    previous = scale_amount("amount_1_ago")
    active = scale_amount("active_amount")
    return df.selectExpr(
        "*", f"{'1e2' if is_decimal else scale_factor} AS _per_dollar"
    ).selectExpr(
        "*",
        f"{month_count} AS _months",
        f"{history_sum} AS _history",
        f"{month_count} * {active} - ({history_sum}) AS _change",
        f"{previous} AS _previous",
        f"{active} - {previous} AS _step",
    )


def _ratio_or_infinity(change: str, base: str) -> Column:
    return expr(
        f"CASE WHEN {base} != 0 THEN {change} / {base} WHEN {change} != 0 THEN {change} * double('inf') END"
    )


def _ratio_or_zero(change: str, base: str) -> Column:
    return expr(
        f"CASE WHEN {base} > 0 AND {change} IS NOT NULL THEN {change} / {base} ELSE 0 END"
    )


def with_decimal_change(records_df: DataFrame) -> DataFrame:
    """Add the decimal columns ``exact_average``, ``exact_change`` and ``exact_percent`` to stored records.

    Decimal division is slow but rounds the way people expect, so it is used for values that are
    displayed as text.
    """
    history_sum = " + ".join(f"coalesce({name}, 0)" for name in HISTORY_COLUMNS)
    return (
        records_df.selectExpr(
            "*",
            f"CAST(nullif({HISTORY_MONTH_COUNT_SQL}, 0) AS decimal(1,0)) AS _months",
            f"CAST({history_sum} AS decimal(16,2)) AS _history",
        )
        .selectExpr(
            "*", "CAST(_months * active_amount - _history AS decimal(16,2)) AS _change"
        )
        .selectExpr(
            "*",
            "_history / _months AS exact_average",
            "_change / _months AS exact_change",
            "try_divide(_change * 100, _history) AS exact_percent",
        )
        .drop("_months", "_history", "_change")
    )


def is_dropped(after_nonzero: bool = False) -> Column:
    """Check whether the active amount is zero or null for a code that has history.

    With ``after_nonzero``, the history must contain at least one nonzero amount.
    """
    nonzero_history = " OR ".join(
        f"coalesce({name}, 0) != 0" for name in HISTORY_COLUMNS
    )
    return expr(
        f"coalesce(active_amount, 0) = 0 AND ({nonzero_history if after_nonzero else _HAS_HISTORY_SQL})"
    )


def is_new_code() -> Column:
    """Check whether the row has an active amount and no history."""
    return expr(f"active_amount IS NOT NULL AND NOT ({_HAS_HISTORY_SQL})")


def change_stats_aggregates() -> list[Column]:
    """Return the ``MOMENTS`` aggregates: the mean and sample standard deviation of ``active_vs_avg``.

    The standard deviation is forced to 0 when all changes are equal, because merging partial
    aggregates could leave floating-point error.
    """
    return [
        expr("avg(active_vs_avg) AS mean_diff"),
        expr(
            "stddev_samp(active_vs_avg) * int(min(active_vs_avg) < max(active_vs_avg)) AS stddev_diff"
        ),
    ]


def z_score(
    mean_column: str = "mean_diff", stddev_column: str = "stddev_diff"
) -> Column:
    """Return the z-score of ``active_vs_avg``, or null if the standard deviation is zero or undefined."""
    return expr(
        f"nanvl(try_divide(active_vs_avg - {mean_column}, {stddev_column}), NULL)"
    )


def cycle_moments(features_df: DataFrame, cycle_key: str) -> DataFrame:
    """Compute the ``MOMENTS`` of each cycle from rows with features."""
    return features_df.groupBy(cycle_key).agg(*change_stats_aggregates())
