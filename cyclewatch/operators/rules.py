"""The two anomaly rules, expressed as predicates over ladder row features.

The statistical rule compares a row with the rest of its cycle. The business rule compares it with
fixed thresholds for its bill type. A check on an undefined value is false, never null.

A rule with ``on_cells`` expects rows from ``parse_fine_amounts`` and is also exact for sub-cent amounts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from cyclewatch.domain import GRAND_TOTAL
from cyclewatch.operators.features import (
    FEATURES,
    MOMENTS,
    cycle_moments,
    with_features,
    z_score,
)
from cyclewatch.operators.fine_amounts import (
    compare_absolute_change_sql,
    compare_relative_change_sql,
    dollar_literal,
    share_literal,
)
from cyclewatch.operators.frames import join_lookup
from cyclewatch.session import stage

# Default thresholds for the statistical rule: magnitude of the z-score and of the relative change.
Z_SCORE_THRESHOLD = 2.5
CHANGE_THRESHOLD = 0.5

# Default thresholds for the business rule, by bill type: dollar change and relative change.
ABSOLUTE_THRESHOLDS = {"SEC": 50000, "ACR": 25000, "SUB": 50000, "ADD": 25000}
PERCENT_THRESHOLDS = {"SEC": 0.25, "ACR": 0.25, "SUB": 0.25, "ADD": 0.25}

# Exclusive lower bound of the alarm weight for each severity; all other weights are 'low'.
ALARM_BANDS = {"critical": 0.8, "high": 0.6, "medium": 0.4}

AUDIT_COLUMNS = (*FEATURES, "z_score", "is_anomaly", "anomaly_reason")


@dataclass(frozen=True)
class StatisticalRule:
    """Flags changes that exceed either threshold, drops to zero and new codes."""

    z_limit: float = Z_SCORE_THRESHOLD
    change_limit: float = CHANGE_THRESHOLD
    on_cells: bool = False

    def z_hit(self) -> Column:
        """Check whether the absolute z-score exceeds its threshold."""
        return _null_to_false(exceeds_with_tolerance(F.abs("z_score"), self.z_limit))

    def percent_hit(self) -> Column:
        """Check whether the magnitude of the relative change from the average exceeds its threshold."""
        exceeds_threshold = _null_to_false(F.abs("pct_vs_avg") > self.change_limit)
        if not self.on_cells:
            return exceeds_threshold
        return coalesce(
            expr(compare_relative_change_sql(">", share_literal(self.change_limit))),
            exceeds_threshold,
        )

    def flags_alone(self) -> Column:
        """Check whether the row is flagged regardless of the other rows in its cycle."""
        return self.percent_hit() | expr("drop_to_zero OR new_code")

    def reason(self) -> Column:
        """Return the highest-priority anomaly reason, or null if none applies."""
        return (
            when(col("new_code"), "new_code")
            .when(col("drop_to_zero"), "drop_to_zero")
            .when(self.z_hit(), "z_score")
            .when(self.percent_hit(), "percent_change")
        )


@dataclass(frozen=True)
class BusinessRule:
    """Flags changes that meet both thresholds for their bill type, grand total rows, drops to zero and new codes.

    Bill types without thresholds are never flagged.
    """

    absolute_limits: Mapping[str, float] = field(
        default_factory=ABSOLUTE_THRESHOLDS.copy
    )
    percent_limits: Mapping[str, float] = field(default_factory=PERCENT_THRESHOLDS.copy)
    type_column: str = "bill_type"
    on_cells: bool = False

    def __post_init__(self) -> None:
        bill_types = set(self.absolute_limits)
        if bill_types != set(self.percent_limits) or not all(
            name.isalnum() for name in bill_types
        ):
            raise ValueError(
                "each bill type needs both limits and a name of letters and digits"
            )

    def covers(self) -> Column:
        """Check whether thresholds are configured for the row's bill type."""
        return col(self.type_column).isin(*self.absolute_limits)

    def absolute_limit(self) -> Column:
        """Return the row's threshold in dollars."""
        return expr(self._by_type(self.absolute_limits))

    def percent_limit(self) -> Column:
        """Return the row's threshold as a fraction of its average."""
        return expr(self._by_type(self.percent_limits))

    def over_limits(self) -> Column:
        """Check whether the magnitude of the change meets or exceeds both thresholds."""
        double_predicate = meets_thresholds(
            self._by_type(self.absolute_limits), self._by_type(self.percent_limits)
        )
        if not self.on_cells:
            return double_predicate
        absolute_sql = compare_absolute_change_sql(
            ">=", self._by_type(self.absolute_limits, dollar_literal)
        )
        relative_sql = compare_relative_change_sql(
            ">=", self._by_type(self.percent_limits, share_literal)
        )
        return coalesce(expr(f"{absolute_sql} AND {relative_sql}"), double_predicate)

    def breach(self) -> Column:
        """Check whether the change meets both thresholds and the average is positive, which opens a case."""
        return self.over_limits() & expr("rolling_average > 0")

    def reason(self) -> Column:
        """Return the first matching anomaly reason, or null if the row is not flagged."""
        anomaly_reason = (
            when(self.over_limits(), "threshold")
            .when(col("billing_code") == GRAND_TOTAL, "grand_total")
            .when(col("drop_to_zero"), "drop_to_zero")
            .when(col("new_code"), "new_code")
        )
        return when(self.covers(), anomaly_reason)

    def _by_type(
        self,
        thresholds: Mapping[str, float],
        to_sql: Callable[[float], str] = "double('{}')".format,
    ) -> str:
        branches = " ".join(
            f"WHEN '{name}' THEN {to_sql(float(threshold))}"
            for name, threshold in thresholds.items()
        )
        return f"CASE {self.type_column} {branches} END"


DEFAULT_STATISTICAL_RULE = StatisticalRule()
DEFAULT_BUSINESS_RULE = BusinessRule()


def audit(
    rows: DataFrame, cycle_key: str, rule: StatisticalRule = DEFAULT_STATISTICAL_RULE
) -> DataFrame:
    """Add the ``AUDIT_COLUMNS`` (features, z-score, anomaly flag and reason) to ladder rows with numeric amounts.

    Per-cycle moments are aggregated eagerly and joined back, because a window would process each cycle
    in a single task. As long as the moments are small enough to broadcast, no input rows are shuffled.
    """
    features_df = with_features(rows)
    return apply_anomaly_rule(
        join_lookup(
            features_df, stage(cycle_moments(features_df, cycle_key)), cycle_key
        ),
        rule,
    )


def apply_anomaly_rule(
    rows: DataFrame, rule: StatisticalRule = DEFAULT_STATISTICAL_RULE
) -> DataFrame:
    """Add the z-score, anomaly flag and reason to rows with features and cycle ``MOMENTS``, then drop the moments."""
    scored_df = rows.withColumn("z_score", z_score()).withColumn(
        "anomaly_reason", rule.reason()
    )
    return scored_df.withColumn("is_anomaly", expr("anomaly_reason IS NOT NULL")).drop(
        *MOMENTS
    )


def meets_thresholds(absolute_threshold: str, relative_threshold: str) -> Column:
    """Check whether the change from the average meets both thresholds, each given as a SQL expression."""
    meets_relative = f"abs(pct_vs_avg) >= {relative_threshold} OR rolling_average = 0"
    return expr(
        f"coalesce(abs(active_vs_avg) >= {absolute_threshold} AND ({meets_relative}), false)"
    )


def exceeds_with_tolerance(value: Column, threshold: float) -> Column:
    """Check whether a value on the order of 1 exceeds a threshold by more than floating-point error."""
    return value > threshold + 1e-13


def alarm_weight() -> Column:
    """Score the month-over-month change from 0 to 1; $100,000 and 10% each contribute 0.5.

    Expects features computed with ``zero_base="zero"``.
    """
    return expr(
        "least(1, (abs(coalesce(mom_change, 0)) / 100000 + 10 * abs(pct_mom)) / 2)"
    )


def alarm_band(weight: Column) -> Column:
    """Map the alarm weight to a severity if ``has_case``, else 'normal'; boundary values go in the lower band."""
    bands = [
        when(exceeds_with_tolerance(weight, lower_bound), name)
        for name, lower_bound in ALARM_BANDS.items()
    ]
    return when(col("has_case"), coalesce(*bands, lit("low"))).otherwise("normal")


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
