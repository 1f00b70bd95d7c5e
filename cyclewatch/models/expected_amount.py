"""Learn regression weights that predict the active amount from the history months."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cyclewatch.domain import AMOUNT_COLUMNS, BILL_TYPES, GRAND_TOTAL, HISTORY_COLUMNS
from cyclewatch.operators.features import with_features
from cyclewatch.operators.frames import create_literal_df, join_lookup
from cyclewatch.sources.warehouse import open_output, read_table

WEIGHT_COLUMNS = tuple(name.replace("amount", "weight") for name in HISTORY_COLUMNS)
_UNIFORM_WEIGHT = 1 / len(HISTORY_COLUMNS)

# Maximum number of partitions whose QR factors are merged by a single task or the driver.
_FAN_IN = 256


def expected_amount_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the five history weights of each bill type by least squares, and score records with no null amounts.

    Writes the weights to ``history_weights``; ``with_expected_amount`` applies them to later cycles.
    """
    records = read_table(spark, data_dir, "billing_data").dropna(
        subset=list(AMOUNT_COLUMNS)
    )
    features = with_features(
        records.where(
            col("bill_type").isin(*BILL_TYPES) & (col("billing_code") != GRAND_TOTAL)
        )
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        weights = txn.overwrite("history_weights", fit_weights(features))
    scored = with_expected_amount(features, weights.result())
    return scored.select("record_id", "bill_type", "expected_amount", "rolling_average")


def fit_weights(records: DataFrame, fan_in: int = _FAN_IN) -> DataFrame:
    """Return the least-squares weights per bill type, preferring near-uniform weights if the solution is not unique.

    The history months are nearly collinear, and the normal equations would square the condition
    number. Instead, each partition is reduced to the R factor of its QR decomposition, six rows with
    the same least-squares solution, and the factors are merged the same way (tall-skinny QR).
    """
    value_columns = [*HISTORY_COLUMNS, "active_vs_avg"]
    rows = records.selectExpr(
        "bill_type", *(f"double({name}) AS {name}" for name in value_columns)
    )

    def compute_r_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = {}
        for batch in batches:
            for bill_type, group in batch.groupby("bill_type"):
                previous_factor = factors.get(
                    bill_type, np.empty((0, len(value_columns)))
                )
                factors[bill_type] = np.linalg.qr(
                    np.vstack([previous_factor, group[value_columns]]), mode="r"
                )
        for bill_type, factor in factors.items():
            yield pd.DataFrame(factor, columns=value_columns).assign(
                bill_type=bill_type
            )

    num_partitions = rows.rdd.getNumPartitions()
    reduced = rows.mapInPandas(compute_r_factors, rows.schema)
    while num_partitions > fan_in:
        num_partitions = -(-num_partitions // fan_in)
        reduced = reduced.repartition(num_partitions, *value_columns).mapInPandas(
            compute_r_factors, rows.schema
        )
    r_factors = pd.DataFrame(reduced.collect(), columns=rows.columns)
    solutions = {
        name: _solve_weights(
            r_factors[r_factors.bill_type == name][value_columns].to_numpy(float)
        )
        for name in BILL_TYPES
    }
    return create_literal_df(
        records.sparkSession,
        (
            {"bill_type": name, **dict(zip(WEIGHT_COLUMNS, weights, strict=True))}
            for name, weights in solutions.items()
        ),
    )


def with_expected_amount(records: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``expected_amount`` to records with features, applying their bill type's weights to the history amounts."""
    corrections = " + ".join(
        f"({weight} - {_UNIFORM_WEIGHT}D) * {amount}"
        for weight, amount in zip(WEIGHT_COLUMNS, HISTORY_COLUMNS, strict=True)
    )
    joined = join_lookup(records, weights, "bill_type")
    return joined.withColumn(
        "expected_amount", expr(f"rolling_average + ({corrections})")
    ).drop(*WEIGHT_COLUMNS)


def _solve_weights(rows: np.ndarray) -> list[float]:
    """Solve for the weights as offsets from the uniform weight, scaling the columns to unit norm first."""
    history, residual = rows[:, :-1], rows[:, -1]
    scale = np.linalg.norm(history, axis=0)
    scale[scale == 0] = 1
    offsets = np.linalg.lstsq(history / scale, residual, rcond=1e-12)[0] / scale
    return (_UNIFORM_WEIGHT + offsets).tolist()
