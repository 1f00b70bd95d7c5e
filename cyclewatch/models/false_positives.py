"""Train a false-positive classifier on cases labelled by analysts."""

import logging
import math

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    exp,
    explode,
    lit,
    pmod,
    when,
)

from cyclewatch.domain import AMOUNT_COLUMNS
from cyclewatch.operators.cases import filter_records_with_cases
from cyclewatch.operators.features import with_features
from cyclewatch.operators.frames import create_literal_df, join_lookup
from cyclewatch.operators.ordering import with_running_total
from cyclewatch.session import materialize
from cyclewatch.sources.warehouse import open_output, read_table

logger = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = ("bill_type", "anomaly_type", "severity")

# Features derived from a record's amounts; nulls are filled with 0.
_NUMERIC_FEATURES = {
    "log_change": "log1p(abs(active_vs_avg))",
    "log_average": "log1p(abs(rolling_average))",
    "log_active": "log1p(abs(active_amount))",
    "relative_change": "tanh(abs(pct_vs_avg))",
    "rises": "active_vs_avg > 0",
    "has_no_change": "active_vs_avg IS NULL",
    "dropped": "drop_to_zero",
    "is_new": "new_code",
}

# Number of hash buckets per categorical feature. Even a rare value's bucket gets a coefficient;
# the fewer examples it has, the more the ridge penalty shrinks it.
_NUM_HASH_BUCKETS = 1024

# Ridge penalty strength as an equivalent number of cases, so its effect decreases as labels accumulate.
_REGULARIZATION_CASES = 50


def false_positive_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = "2024-07-01",
) -> DataFrame:
    """Predict each case's probability of being a false positive, for triage.

    Trains a logistic regression on the labelled cases created before ``test_from`` and holds out the
    later ones for evaluation. Writes the coefficients to ``false_positive_model`` and the test metrics
    to ``false_positive_quality``.
    """
    cases = build_case_features(
        read_table(spark, data_dir, "anomaly_cases"),
        read_table(spark, data_dir, "billing_data"),
    )
    is_before_cutoff = col("created_at") < lit(test_from).cast("timestamp_ntz")
    split = (
        when(col("label").isNull(), "unlabeled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    cases = materialize(cases.withColumn("split", split))
    model = train(cases.filter("split = 'train'"))
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        txn.overwrite("false_positive_model", model)
        scored = with_probability(cases, model)
        metrics = txn.overwrite(
            "false_positive_quality",
            evaluate_predictions(scored.filter("split = 'test'")),
        )
    logger.info("quality on the test cases: %s", metrics.result().first())
    return scored.select("anomaly_id", "split", "label", "probability")


def build_case_features(cases: DataFrame, records: DataFrame) -> DataFrame:
    """Build each case's categorical and numeric features; ``label`` is its review outcome, or null if undecided."""
    enriched = with_features(
        join_lookup(
            cases,
            filter_records_with_cases(cases, records).select(
                "record_id", *AMOUNT_COLUMNS
            ),
            "record_id",
        )
    )
    return enriched.selectExpr(
        "anomaly_id",
        "created_at",
        "CASE status WHEN 'false_positive' THEN 1 WHEN 'resolved' THEN 0 END AS label",
        *_CATEGORICAL_FEATURES,
        *(
            f"coalesce(double({expr}), 0) AS {name}"
            for name, expr in _NUMERIC_FEATURES.items()
        ),
    )


def train(cases: DataFrame) -> DataFrame:
    """Fit the model to labelled cases and return a ``coefficient`` per ``term`` (numeric feature or hash bucket).

    Unless both classes are present, falls back to an intercept-only model based on the smoothed class ratio.
    """
    total, num_false_positives = cases.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    coefficients = {
        "intercept": math.log(
            (num_false_positives + 1) / (total - num_false_positives + 1)
        )
    }
    if 0 < num_false_positives < total:
        cases = cases.withColumn("buckets", _hash_categories())
        vocabulary = sorted(
            row.col for row in cases.select(explode("buckets")).distinct().collect()
        )
        examples = CountVectorizerModel.from_vocabulary(
            vocabulary, "buckets", "indicators"
        ).transform(cases)
        examples = VectorAssembler(
            inputCols=["indicators", *_NUMERIC_FEATURES], outputCol="features"
        ).transform(examples)
        fitted = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARIZATION_CASES / total, tol=1e-4
        ).fit(examples)
        values = [fitted.intercept, *fitted.coefficients]
        coefficients = dict(
            zip(["intercept", *vocabulary, *_NUMERIC_FEATURES], values, strict=True)
        )
    terms = (
        {"term": term, "coefficient": round(float(value), 6)}
        for term, value in coefficients.items()
    )
    return create_literal_df(cases.sparkSession, terms)


def with_probability(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Add the false-positive ``probability`` to the output of ``build_case_features``; unseen categories are ignored."""
    coefficients = create_map(
        *(
            lit(value)
            for row in model.collect()
            for value in (row.term, row.coefficient)
        )
    )

    def get_coefficient(term: Column | str) -> Column:
        return coalesce(coefficients[term], lit(0.0))

    numeric_log_odds = sum(
        (col(name) * get_coefficient(name) for name in _NUMERIC_FEATURES),
        get_coefficient("intercept"),
    )
    log_odds = aggregate(
        _hash_categories(),
        numeric_log_odds,
        lambda acc, bucket: acc + get_coefficient(bucket),
    )
    return cases.withColumn("probability", 1 / (1 + exp(-log_odds)))


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute the class counts, exact ROC AUC and Brier score of labelled, scored cases."""
    scores = scored.groupBy("probability").agg(
        F.expr("count_if(label = 1) AS dismissed"),
        F.expr("count_if(label = 0) AS confirmed"),
        F.expr("sum(pow(probability - label, 2)) AS squared_error"),
    )
    return with_running_total(scores, ["probability"], "confirmed").selectExpr(
        "coalesce(sum(dismissed), 0) AS false_positives",
        "coalesce(sum(confirmed), 0) AS resolved",
        "try_divide(sum(dismissed * (running_total - confirmed / 2)), 1D * sum(dismissed) * sum(confirmed)) AS roc_auc",
        "sum(squared_error) / sum(dismissed + confirmed) AS brier_score",
    )


def _hash_categories() -> Column:
    return array(
        *(
            concat_ws("#", lit(name), pmod(F.hash(name), lit(_NUM_HASH_BUCKETS)))
            for name in _CATEGORICAL_FEATURES
        )
    )
