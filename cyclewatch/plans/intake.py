"""Pre-load validation and profiling of delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lower, trim

from cyclewatch.domain import AMOUNT_COLUMNS, CODE_KEY, CYCLE_PERIOD
from cyclewatch.functions.periods import cycle_label, month_key, month_start
from cyclewatch.operators.codes import filter_coded_rows
from cyclewatch.operators.features import parse_amounts
from cyclewatch.operators.files import newest_first, with_named_cycle
from cyclewatch.operators.frames import join_lookup, with_exists_flag
from cyclewatch.operators.ordering import first_per_key
from cyclewatch.sources.warehouse import read_table


def cycle_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cycle from each file name and flag the latest delivery for each path.

    Use this before a load to see which files would be skipped for invalid names and which have been
    redelivered.
    """
    files = read_table(spark, data_dir, "cycle_files")
    latest_files = first_per_key(files, ["file_path"], newest_first())
    return with_exists_flag(
        with_named_cycle(files), latest_files, "file_id", "is_newest"
    ).select(
        "file_id",
        "well_named",
        *CYCLE_PERIOD,
        month_start().alias("cycle_date"),
        cycle_label().alias("cycle_label"),
        month_key().alias("month_key"),
        "is_newest",
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's six amount cells as numbers and count the cells that fail to parse.

    Blank cells are treated as missing, not invalid. ``bad_cells`` counts values like '#REF!' or
    '1,204.50', where the vendor intended an amount that the audit will miss.
    """
    non_blank_count_expr = " + ".join(
        f"int(coalesce(trim({name}), '') != '')" for name in AMOUNT_COLUMNS
    )
    parsed_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in AMOUNT_COLUMNS
    )
    sheet_rows = read_table(spark, data_dir, "sheet_rows").selectExpr(
        "*", f"{non_blank_count_expr} AS filled_cells"
    )
    return parse_amounts(sheet_rows).selectExpr(
        "row_id", *AMOUNT_COLUMNS, f"filled_cells - ({parsed_count_expr}) AS bad_cells"
    )


def unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered codes missing from the code master, with row and file counts for each.

    ``known_under_other_type`` suggests an incorrect bill type rather than a new code.
    """
    master_codes = read_table(spark, data_dir, "billing_codes")
    coded_rows = filter_coded_rows(read_table(spark, data_dir, "sheet_rows"))
    unresolved = (
        join_lookup(
            coded_rows, master_codes.select(*CODE_KEY).distinct(), CODE_KEY, "anti"
        )
        .groupBy(*CODE_KEY)
        .agg(
            count("*").alias("row_count"), count_distinct("file_id").alias("file_count")
        )
    )
    return with_exists_flag(
        unresolved, master_codes, "billing_code", "known_under_other_type"
    )


def code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unresolved codes to master codes, ignoring case and leading or trailing spaces.

    A load would register such a variant as a separate code, splitting the code's history. If multiple
    master codes match, the one with the lowest id is returned.
    """
    normalized_keys = {f"folded_{name}": lower(trim(name)) for name in CODE_KEY}
    master_codes = first_per_key(
        read_table(spark, data_dir, "billing_codes").withColumns(normalized_keys),
        list(normalized_keys),
        ["code_id"],
    )
    code_lookup = master_codes.selectExpr(
        *normalized_keys,
        "code_id",
        "billing_code AS master_code",
        "bill_type AS master_type",
    )
    variants = join_lookup(
        unresolved_codes(spark, data_dir).withColumns(normalized_keys),
        code_lookup,
        list(normalized_keys),
        "inner",
    )
    return variants.select(
        *CODE_KEY, "row_count", "code_id", "master_code", "master_type"
    )
