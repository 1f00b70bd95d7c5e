"""Description lookups and upserts for the billing code master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from cyclewatch.domain import CODE_KEY, DESCRIPTION_LOOKUP_TYPES
from cyclewatch.operators.frames import join_lookup


def filter_coded_rows(df: DataFrame) -> DataFrame:
    """Keep the rows where both the billing code and the bill type are non-null."""
    return df.filter("billing_code IS NOT NULL AND bill_type IS NOT NULL")


def get_code_ids(master: DataFrame) -> DataFrame:
    """Return the ``code_id`` of each billing code and bill type, taking the lowest if the master has duplicates."""
    return master.groupBy(*CODE_KEY).agg(F.min("code_id").alias("code_id"))


def with_lookup_description(
    df: DataFrame, descriptions: DataFrame, type_column: str = "bill_type"
) -> DataFrame:
    """Replace ``description`` with the lookup value for bill types that have a lookup, and make it the last column.

    Unmatched codes of those types get null; rows of other types keep their own description. Duplicate
    lookup entries are reduced to the maximum description, so the join never fans out.
    """
    lookup = (
        descriptions.filter(col("bill_type").isin(*DESCRIPTION_LOOKUP_TYPES))
        .groupBy("billing_code", col("bill_type").alias(type_column))
        .agg(F.max("description").alias("_listed"))
    )
    description = when(
        col(type_column).isin(*DESCRIPTION_LOOKUP_TYPES), col("_listed")
    ).otherwise(col("description"))
    enriched = join_lookup(df, lookup, ["billing_code", type_column]).withColumn(
        "description", description
    )
    return enriched.selectExpr(
        *(name for name in df.columns if name != "description"), "description"
    )


def with_master_description(records: DataFrame, master: DataFrame) -> DataFrame:
    """Add the master's description of each record's code as the last column, ``code_description``."""
    enriched = join_lookup(
        records,
        master.selectExpr("code_id", "description AS code_description"),
        "code_id",
    )
    return enriched.selectExpr(*records.columns, "code_description")


def merge_codes(
    master: DataFrame, source: DataFrame, id_offset: int, whole_master: bool = True
) -> DataFrame:
    """Upsert the codes in ``source`` into the master; return those codes, or the whole master, with an ``action``.

    Source rows carry their file's ``created_at`` and apply in arrival order: the latest non-empty
    description overwrites the master's. A new code takes its first-seen date from its earliest file,
    and its id is its lowest ``row_id`` plus ``id_offset``. If the master has duplicate keys, only the
    row with the lowest id is merged.
    """
    latest_description = "max(if(description != '', struct(created_at, file_id, row_id, description), NULL)).description"
    incoming = (
        filter_coded_rows(source)
        .groupBy(*CODE_KEY)
        .agg(
            (F.min("row_id") + id_offset).alias("_id"),
            expr("date(min(created_at)) AS _first_seen"),
            expr(f"{latest_description} AS _text"),
        )
    )
    upserts = incoming.join(get_code_ids(master), list(CODE_KEY), "left").withColumns(
        {"_is_new": col("code_id").isNull(), "code_id": coalesce("code_id", "_id")}
    )
    action = (
        when(col("_is_new"), "inserted")
        .when(
            expr("_text IS NOT NULL AND _text IS DISTINCT FROM description"), "updated"
        )
        .otherwise("unchanged")
    )
    merged = master.join(
        upserts, ["code_id", *CODE_KEY], "full" if whole_master else "right"
    ).withColumns(
        {
            "action": action,
            "description": coalesce("_text", "description"),
            "first_seen_date": expr("if(_is_new, _first_seen, first_seen_date)"),
        }
    )
    return merged.select(*master.columns, "action")
