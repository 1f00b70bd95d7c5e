"""Data quality checks: integrity constraints, reconciliations, and duplicate or missing loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)

from cyclewatch.domain import (
    AMOUNT_COLUMNS,
    ANOMALY_TYPES,
    BILL_TYPES,
    CASE_STATUSES,
    CODE_KEY,
    CYCLE_PERIOD,
    GRAND_TOTAL,
    MAX_CYCLE_NUMBER,
    MONEY_TOTAL_TYPE,
    REQUIRED_FIELDS,
    SERIES_KEY,
    SEVERITIES,
)
from cyclewatch.functions.amounts import sum_money, parse_money, parse_number
from cyclewatch.functions.periods import (
    month_start_from_index,
    has_valid_month,
    month_index,
    month_start,
)
from cyclewatch.operators.frames import join_lookup, with_exists_flag, union_by_name
from cyclewatch.session import materialize
from cyclewatch.sources.warehouse import read_table

# Uniqueness constraints, as check name -> (table, key columns).
UNIQUE_KEYS = {
    "cycle_date": ("billing_cycles", CYCLE_PERIOD),
    "cycle_path": ("billing_cycles", ("file_path",)),
    "code": ("billing_codes", CODE_KEY),
    "cycle_code": ("billing_data", ("cycle_id", *CODE_KEY)),
    "case_record": ("anomaly_cases", ("record_id",)),
    "description": ("code_descriptions", CODE_KEY),
    "config_name": ("config_changes", ("config_name",)),
}

# The parent table that each key references, and the foreign keys of each child table.
PARENT_TABLE_BY_KEY = {
    "cycle_id": "billing_cycles",
    "code_id": "billing_codes",
    "record_id": "billing_data",
    "anomaly_id": "anomaly_cases",
}
FOREIGN_KEYS = {
    "billing_data": ("cycle_id", "code_id"),
    "anomaly_cases": ("cycle_id", "code_id", "record_id"),
    "analyst_notes": ("cycle_id", "anomaly_id"),
    "processing_log": ("cycle_id",),
}

# Columns copied from the parent row, keyed by (child table, foreign key).
DENORMALIZED_COLUMNS = {
    ("billing_data", "cycle_id"): CYCLE_PERIOD,
    ("billing_data", "code_id"): CODE_KEY,
    ("anomaly_cases", "record_id"): ("cycle_id", "code_id", *CODE_KEY),
}

ALLOWED_VALUES = {
    "billing_data": {
        "bill_type": BILL_TYPES,
        "bill_month": range(1, 13),
        "cycle_number": range(1, MAX_CYCLE_NUMBER + 1),
    },
    "billing_codes": {"bill_type": BILL_TYPES},
    "anomaly_cases": {
        "bill_type": BILL_TYPES,
        "severity": SEVERITIES,
        "status": CASE_STATUSES,
        "anomaly_type": ANOMALY_TYPES,
    },
}

_NOT_VOID_SQL = "status IS DISTINCT FROM 'void'"


def dq_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each delivered file's required columns.

    A single missing year, month, cycle, type or code causes the whole file to be rejected. A missing or
    unparseable active amount does not, but it is treated as a drop to zero.
    """
    required_columns = {name: col(name) for name in REQUIRED_FIELDS} | {
        "active_amount": parse_number("active_amount")
    }
    null_counts = [
        count_if(column.isNull()).alias(name)
        for name, column in required_columns.items()
    ]
    return (
        read_table(spark, data_dir, "sheet_rows")
        .groupBy("file_id")
        .agg(count("*").alias("total_rows"), *null_counts)
        .unpivot(
            ["file_id", "total_rows"],
            list(required_columns),
            "column_name",
            "missing_rows",
        )
        .filter("missing_rows > 0")
        .select("file_id", "column_name", "missing_rows", "total_rows")
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unique key violations, ignoring rows with a null in any key column.

    Returns one row per ``UNIQUE_KEYS`` entry with the number of duplicated keys, the number of surplus rows
    and the maximum row count for a single key.
    """
    return union_by_name(
        read_table(spark, data_dir, table)
        .dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(count("*").alias("copies"))
        .selectExpr(
            f"'{check_name}' AS check_name",
            "count_if(copies > 1) AS duplicate_keys",
            "coalesce(sum(copies - 1), 0) AS surplus_rows",
            "coalesce(max(copies), 0) AS largest_group",
        )
        for check_name, (table, key_columns) in UNIQUE_KEYS.items()
    )


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records, cases, notes and log events that reference a missing parent row.

    File storage does not enforce referential integrity, so ``FOREIGN_KEYS`` are checked after loading. Nulls are allowed.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in {*FOREIGN_KEYS, *PARENT_TABLE_BY_KEY.values()}
    }

    def find_orphans(table: str, foreign_key: str) -> DataFrame:
        child_df = tables[table].filter(f"{foreign_key} IS NOT NULL")
        return join_lookup(
            child_df,
            tables[PARENT_TABLE_BY_KEY[foreign_key]].select(foreign_key),
            foreign_key,
            "anti",
        ).selectExpr(
            f"'{table}' AS table_name",
            f"'{foreign_key}' AS column_name",
            f"{child_df.columns[0]} AS row_id",
            f"{foreign_key} AS missing_id",
        )

    return union_by_name(
        find_orphans(table, key)
        for table, foreign_keys in FOREIGN_KEYS.items()
        for key in foreign_keys
    )


def dq_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List denormalized values that differ from those in the parent row.

    Such a record falls under one month or code by its own columns and under another when joined on
    its foreign keys, which makes reports inconsistent.
    """

    def find_mismatches(
        table: str, foreign_key: str, columns: Sequence[str]
    ) -> DataFrame:
        child_df = read_table(spark, data_dir, table)
        parent_df = read_table(
            spark, data_dir, PARENT_TABLE_BY_KEY[foreign_key]
        ).select(foreign_key, struct(*columns).alias("parent"))
        stack_args = ", ".join(
            f"'{name}', string({name}), string(parent.{name})" for name in columns
        )
        return (
            join_lookup(child_df, parent_df, foreign_key, "inner")
            .filter(struct(*columns) != col("parent"))
            .selectExpr(
                f"'{table}' AS table_name",
                f"{child_df.columns[0]} AS row_id",
                f"'{PARENT_TABLE_BY_KEY[foreign_key]}' AS parent_table",
                f"stack({len(columns)}, {stack_args}) AS (column_name, own_value, parent_value)",
            )
            .filter("own_value != parent_value")
        )

    return union_by_name(
        find_mismatches(table, key, columns)
        for (table, key), columns in DENORMALIZED_COLUMNS.items()
    )


def dq_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each invalid type, severity, status, month or cycle number with its row count.

    Strings must match ``ALLOWED_VALUES`` exactly, because the rules and reports that filter on these
    columns would miss variants such as 'sec' or 'Open'.
    """
    return union_by_name(
        _find_invalid_values(read_table(spark, data_dir, table), table)
        for table in ALLOWED_VALUES
    )


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the prior-month amounts in each delivery with the amounts loaded for that month.

    Vendors resend five months of history with every cycle, and an unannounced restatement shifts the
    average that the rules use as a baseline. A month that was loaded twice is also reported.
    """
    monthly_totals = (
        read_table(spark, data_dir, "billing_data")
        .filter(has_valid_month())
        .groupBy(*SERIES_KEY, month_index().alias("month"))
        .agg(
            F.sum("amount_1_ago").alias("reported"),
            F.sum("active_amount").alias("billed"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    prior_month_amount = when(
        lag("month").over(series_window) == col("month") - 1,
        lag("billed").over(series_window),
    )
    return (
        monthly_totals.select(
            *SERIES_KEY,
            month_start_from_index(col("month")).alias("month_start"),
            "reported",
            prior_month_amount.alias("stored"),
        )
        .filter("reported != stored")
        .withColumn("difference", expr("reported - stored").cast(MONEY_TOTAL_TYPE))
    )


def grand_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered grand total, to the cent, with the sum of its sheet's detail rows.

    The business rule flags every total row for review; those that are ``balanced`` need no further investigation.
    """
    sheet_key = ["file_id", "sheet_name"]
    sheet_rows = read_table(spark, data_dir, "sheet_rows").withColumn(
        "amount", parse_money("active_amount")
    )
    is_total = col("billing_code").eqNullSafe(GRAND_TOTAL)
    detail_totals = (
        sheet_rows.filter(~is_total)
        .groupBy(*sheet_key)
        .agg(count("*").alias("detail_rows"), sum_money("amount").alias("detail_total"))
    )
    totals = join_lookup(sheet_rows.filter(is_total), detail_totals, sheet_key).fillna(
        0, ["detail_rows", "detail_total"]
    )
    return totals.selectExpr(
        "row_id",
        *sheet_key,
        "amount AS stated_total",
        "detail_rows",
        "detail_total",
        f"CAST(amount - detail_total AS {MONEY_TOTAL_TYPE}) AS difference",
        "amount <=> detail_total AS balanced",
    )


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles whose records duplicate those of another cycle and are double-counted in every total.

    To avoid pairwise comparison, cycles are grouped by a fingerprint of their periods, codes and
    amounts that ignores ids and row order. The original in each group is the non-void cycle with the
    lowest id. A cycle that is void or missing from ``billing_cycles`` is chosen only as a fallback.
    """
    # Include null indicators for the amounts, because the hash function skips null inputs.
    hash_columns = [
        *CYCLE_PERIOD,
        *CODE_KEY,
        *AMOUNT_COLUMNS,
        *map(isnull, AMOUNT_COLUMNS),
    ]
    digests = [
        F.sum(xxhash64(lit(salt), *hash_columns).cast("decimal(20,0)")).alias(
            f"digest_{salt}"
        )
        for salt in (1, 2)
    ]
    fingerprint_columns = ["record_count", "digest_1", "digest_2"]
    cycles = materialize(
        read_table(spark, data_dir, "billing_data")
        .groupBy("cycle_id")
        .agg(
            count("*").alias("record_count"),
            sum_money().alias("total_amount"),
            *digests,
        )
    )
    non_void_cycles = read_table(spark, data_dir, "billing_cycles").filter(
        _NOT_VOID_SQL
    )
    original_cycle_id = expr(
        "min_by(cycle_id, struct(NOT stands, cycle_id)) AS original_cycle_id"
    )
    originals = (
        with_exists_flag(cycles, non_void_cycles, "cycle_id", "stands")
        .groupBy(*fingerprint_columns)
        .agg(original_cycle_id)
    )
    duplicates = join_lookup(cycles, originals, fingerprint_columns).filter(
        "cycle_id != original_cycle_id"
    )
    return duplicates.select(
        "cycle_id", "original_cycle_id", "record_count", "total_amount"
    )


def missing_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a feed's cycle was not loaded and therefore not audited.

    A feed is identified by the directory of a cycle's file. Each of its cycle numbers is expected every
    month from its first load through the latest month of any feed. Voided loads are ignored.
    """
    cycles = read_table(spark, data_dir, "billing_cycles").filter(has_valid_month())
    loads = cycles.filter(f"file_path IS NOT NULL AND {_NOT_VOID_SQL}").select(
        regexp_extract("file_path", "(?s)^(.*)/", 1).alias("feed"),
        "cycle_number",
        month_index().alias("month"),
    )
    next_load_month = lead("month").over(
        Window.partitionBy("feed", "cycle_number").orderBy("month")
    )
    end_month_exclusive = loads.select(F.max("month") + 1).scalar()
    gaps = (
        loads.distinct()
        .withColumn("next", next_load_month)
        .withColumn("next", coalesce("next", end_month_exclusive))
    )
    return gaps.filter("next > month + 1").select(
        "feed",
        "cycle_number",
        month_start_from_index(col("month") + 1).alias("first_month"),
        month_start_from_index(col("next") - 1).alias("last_month"),
        expr("next - month - 1 AS months"),
    )


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in which a feed's scheduled cycle has no non-void load.

    A cycle is expected for every month fully covered by a single ``feed_schedules`` period, from the
    first to the last month delivered by any feed. Unlike ``missing_cycles``, this detects feeds that
    never started and does not flag those whose agreement was paused, ended or transferred.
    """
    cycles = (
        read_table(spark, data_dir, "billing_cycles")
        .filter(_NOT_VOID_SQL)
        .filter(month_start().isNotNull())
    )
    loads = cycles.select("cycle_id", "cycle_number", month_index().alias("month"))
    first_month, last_month = loads.selectExpr(
        "coalesce(min(month), 1)", "coalesce(max(month), 0)"
    ).first()
    periods = read_table(spark, data_dir, "feed_schedules").selectExpr(
        "feed_id",
        "cycle_number",
        f"greatest({first_month}L, 12 * year(valid_from) + month(valid_from) - int(day(valid_from) = 1)) AS first",
        f"least({last_month}L, 12 * year(valid_to) + month(valid_to) - 1 - int(valid_to < last_day(valid_to))) AS last",
    )
    months = explode(sequence("first", "last")).alias("month")
    expected = periods.filter("first <= last").select("feed_id", "cycle_number", months)
    delivered = loads.join(
        read_table(spark, data_dir, "cycle_feeds"), "cycle_id"
    ).select(expected.columns)
    missed = expected.distinct().join(delivered.distinct(), expected.columns, "anti")
    return missed.select(
        "feed_id",
        "cycle_number",
        month_start_from_index(col("month")).alias("month_start"),
    )


def _find_invalid_values(df: DataFrame, table: str) -> DataFrame:
    """Count the invalid values in all constrained columns of a table in a single scan."""
    invalid_value_exprs = {
        name: when(~_is_allowed(col(name), allowed_values), col(name).cast("string"))
        for name, allowed_values in ALLOWED_VALUES[table].items()
    }
    return (
        df.filter(coalesce(*invalid_value_exprs.values()).isNotNull())
        .withColumns(invalid_value_exprs)
        .unpivot([], list(invalid_value_exprs), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy(lit(table).alias("table_name"), "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def _is_allowed(value: Column, allowed_values: range | tuple[str, ...]) -> Column:
    return (
        value.between(allowed_values[0], allowed_values[-1])
        if isinstance(allowed_values, range)
        else value.isin(*allowed_values)
    )
