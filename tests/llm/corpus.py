"""Synthetic documents and DataFrame helpers for the tests."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b\x1cc\xa0d e",
    "月額 📶 Éé ß İ",
    "x" * 5000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeiou"]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a word sequence."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def text(*parts: Sequence[str]) -> str:
    return " ".join(word for part in parts for word in part)


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with at most two partitions, using Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in (*names, "row", "row_key", "_route", "count")
        }
    )
