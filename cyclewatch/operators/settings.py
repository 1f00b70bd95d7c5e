"""Processing settings: defaults, overrides, and the rules they configure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cyclewatch.domain import BILL_TYPES, SHEET_NAME_BY_BILL_TYPE
from cyclewatch.functions.amounts import parse_number
from cyclewatch.operators.frames import (
    create_literal_df,
    create_empty_df,
    union_by_name,
)
from cyclewatch.operators.rules import (
    ABSOLUTE_THRESHOLDS,
    CHANGE_THRESHOLD,
    PERCENT_THRESHOLDS,
    Z_SCORE_THRESHOLD,
    BusinessRule,
    StatisticalRule,
)
from cyclewatch.sources.schemas import SCHEMAS

_ABSOLUTE_SETTING = {
    bill_type: f"{bill_type.lower()}_absolute_threshold" for bill_type in BILL_TYPES
}
_PERCENT_SETTING = {
    bill_type: f"{bill_type.lower()}_percent_threshold" for bill_type in BILL_TYPES
}

# Initial settings for a new warehouse, as name -> (value, description).
DEFAULT_SETTINGS = {
    "z_score_threshold": (
        Z_SCORE_THRESHOLD,
        "Size of the z-score above which a row is flagged",
    ),
    "percent_change_threshold": (
        CHANGE_THRESHOLD,
        "Relative change above which a row is flagged",
    ),
    **{
        name: (
            ABSOLUTE_THRESHOLDS[bill_type],
            f"Change in dollars that {SHEET_NAME_BY_BILL_TYPE[bill_type]} must reach",
        )
        for bill_type, name in _ABSOLUTE_SETTING.items()
    },
    **{
        name: (
            PERCENT_THRESHOLDS[bill_type],
            f"Relative change that {SHEET_NAME_BY_BILL_TYPE[bill_type]} must reach",
        )
        for bill_type, name in _PERCENT_SETTING.items()
    },
}


def resolve_settings(spark: SparkSession, *change_dfs: DataFrame) -> DataFrame:
    """Merge setting changes into the defaults, returning one row per setting name.

    The latest change wins, ordered by ``changed_at`` (nulls first) and then ``change_id``. Defaults
    have neither, so any change overrides them. The result can be passed back in as one of ``change_dfs``.
    """
    defaults_df = create_literal_df(
        spark,
        (
            {
                "config_name": name,
                "config_value": str(value),
                "description": description,
            }
            for name, (value, description) in DEFAULT_SETTINGS.items()
        ),
    )
    return (
        union_by_name(
            [
                create_empty_df(spark, SCHEMAS["config_changes"]),
                defaults_df,
                *change_dfs,
            ]
        )
        .groupBy("config_name")
        .agg(
            expr(
                "max(struct(changed_at, change_id, config_value, description)) AS latest"
            )
        )
        .select("config_name", "latest.*")
        .withColumn("numeric_value", parse_number("config_value"))
    )


def get_setting_value(settings_df: DataFrame, name: str) -> str | None:
    """Return a setting's string value, or None if the setting does not exist."""
    row = settings_df.filter(col("config_name") == name).first()
    return row.config_value if row else None


def build_rules(settings_df: DataFrame) -> tuple[StatisticalRule, BusinessRule]:
    """Build both rules from the ten threshold settings; non-numeric values fall back to their defaults."""
    valid_df = settings_df.filter(
        col("config_name").isin(*DEFAULT_SETTINGS) & col("numeric_value").isNotNull()
    )
    thresholds = {name: value for name, (value, _) in DEFAULT_SETTINGS.items()}
    thresholds |= dict(valid_df.select("config_name", "numeric_value").collect())
    return (
        StatisticalRule(
            thresholds["z_score_threshold"], thresholds["percent_change_threshold"]
        ),
        BusinessRule(
            {
                bill_type: thresholds[name]
                for bill_type, name in _ABSOLUTE_SETTING.items()
            },
            {
                bill_type: thresholds[name]
                for bill_type, name in _PERCENT_SETTING.items()
            },
        ),
    )
