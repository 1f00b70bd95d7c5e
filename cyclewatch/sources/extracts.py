"""Read CSV extracts of cycle sheets: one folder tree per sheet, each with its own schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cyclewatch.domain import AMOUNT_COLUMNS, CYCLE_PERIOD, SHEET_NAME_BY_BILL_TYPE
from cyclewatch.operators.frames import create_empty_df, union_by_name
from cyclewatch.sources.schemas import CSV_OPTIONS, SCHEMAS, to_ddl

REQUIRED_HEADERS = ("row_id", "file_id", *CYCLE_PERIOD, "billing_code", *AMOUNT_COLUMNS)


def read_sheet_extracts(
    spark: SparkSession, extract_dir: str, line_separator: str = "\n"
) -> DataFrame:
    """Union the extracts under ``extract_dir/<sheet name>/`` by column name into ``sheet_rows``.

    ``sheet_name`` and ``bill_type`` are derived from the folder. Empty cells and missing columns
    are null. A folder missing any of the ``REQUIRED_HEADERS`` raises ``ValueError`` before any
    row is read, and a file whose header differs from its folder's fails the scan.
    """
    declared_schema = SCHEMAS["sheet_rows"]
    options = CSV_OPTIONS | {"lineSep": line_separator, "recursiveFileLookup": "true"}
    sheet_dfs = [create_empty_df(spark, declared_schema)]
    for bill_type, sheet_name in SHEET_NAME_BY_BILL_TYPE.items():
        folder = f"{extract_dir}/{sheet_name}"
        headers = spark.read.options(**options).csv(folder).columns
        if missing := [name for name in REQUIRED_HEADERS if name not in headers]:
            raise ValueError(
                f"the extracts in {folder} lack the columns {', '.join(missing)}"
            )
        schema = to_ddl({name: declared_schema.get(name, "string") for name in headers})
        df = spark.read.options(**options).csv(
            folder, schema, enforceSchema=False, mode="FAILFAST"
        )
        sheet_dfs.append(
            df.withColumns({"sheet_name": lit(sheet_name), "bill_type": lit(bill_type)})
        )
    return union_by_name(sheet_dfs).select(*declared_schema)
