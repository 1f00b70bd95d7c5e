"""Score each record's six-month pattern against the baseline of its billing code.

The fixed rules check only the last month and treat all codes alike. This model also detects a wrong
order of magnitude, a spike in the history, drift, and gaps or credits, while accounting for the codes
where these are normal. It fits a random-effects model per signal: a code's baseline is estimated from
its own records, and the fewer it has, the more the estimate shrinks toward its bill type's baseline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from cyclewatch.domain import AMOUNT_COLUMNS, CODE_KEY, HISTORY_COLUMNS
from cyclewatch.operators.frames import join_lookup
from cyclewatch.sources.warehouse import open_output, read_table

_MAGNITUDE_SQL = (
    f"({' + '.join(f'abs({name})' for name in AMOUNT_COLUMNS)}) / {len(AMOUNT_COLUMNS)}"
)

# SQL expression per signal, evaluated after null amounts are imputed with the mean of the record's other amounts.
SIGNALS = {
    "level": "log1p(size)",
    "last_month": f"(active_amount - ({' + '.join(HISTORY_COLUMNS)}) / {len(HISTORY_COLUMNS)}) / (size + 1)",
    "history_swing": f"(greatest({', '.join(HISTORY_COLUMNS)}) - least({', '.join(HISTORY_COLUMNS)})) / (size + 1)",
    "drift": f"(({' + '.join(AMOUNT_COLUMNS[3:])}) - ({' + '.join(AMOUNT_COLUMNS[:3])})) / 3 / (size + 1)",
    "gaps": "sqrt(gaps)",
    "credits": "sqrt(credits)",
}

# Weight of the bill type's pooled variance in each code's estimate, as an equivalent number of records.
_PRIOR_RECORDS = 10

# Variance floor that keeps scores finite for codes whose signals are constant.
_MIN_VARIANCE = 1e-4


def learned_outlier_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each record by its deviation from its code's historical baseline.

    ``outlier_score`` is the root mean square of the signals' standardized deviations, so typical
    records score about 1 or less. ``main_signal`` names the signal that deviates most, and ``peers``
    counts the code's other records. Writes the per-code statistics to ``code_patterns``.
    """
    signals = _compute_signals(read_table(spark, data_dir, "billing_data"))
    moments = [
        expr(f"{function}({name}) AS {name}_{suffix}")
        for name in SIGNALS
        for function, suffix in (("avg", "mean"), ("var_pop", "variance"))
    ]
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        code_stats = txn.overwrite(
            "code_patterns",
            signals.groupBy(*CODE_KEY).agg(count("*").alias("n"), *moments),
        )
    deviations = join_lookup(
        signals, _compute_code_baselines(code_stats.result()), CODE_KEY
    ).selectExpr(
        "record_id",
        *CODE_KEY,
        "peers",
        *(f"{_squared_deviation(name)} AS {name}" for name in SIGNALS),
    )
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in SIGNALS)
    return deviations.selectExpr(
        "record_id",
        *CODE_KEY,
        f"sqrt(({' + '.join(SIGNALS)}) / {len(SIGNALS)}) AS outlier_score",
        f"CASE greatest({', '.join(SIGNALS)}) {when_clauses} END AS main_signal",
        "peers",
    )


def _compute_signals(records: DataFrame) -> DataFrame:
    def sum_over_amounts(template: str) -> str:
        return " + ".join(template.format(name) for name in AMOUNT_COLUMNS)

    keys = ("record_id", *CODE_KEY)
    return (
        records.selectExpr(
            *keys, *(f"double({name}) AS {name}" for name in AMOUNT_COLUMNS)
        )
        .selectExpr(
            "*",
            f"({sum_over_amounts('coalesce({}, 0)')}) / greatest({sum_over_amounts('int({} IS NOT NULL)')}, 1) AS typical",
            f"{sum_over_amounts('int(coalesce({}, 0) = 0)')} AS gaps",
            f"{sum_over_amounts('int(coalesce({}, 0) < 0)')} AS credits",
        )
        .selectExpr(
            *keys,
            "gaps",
            "credits",
            *(f"coalesce({name}, typical) AS {name}" for name in AMOUNT_COLUMNS),
        )
        .selectExpr("*", f"{_MAGNITUDE_SQL} AS size")
        .selectExpr(*keys, *(f"{signal} AS {name}" for name, signal in SIGNALS.items()))
    )


def _compute_type_baselines(code_stats: DataFrame) -> DataFrame:
    """Compute the mean of the code means and the between-code and within-code variances, per bill type and signal."""
    return code_stats.groupBy("bill_type").agg(
        *(
            expr(agg_expr)
            for name in SIGNALS
            for agg_expr in (
                f"avg({name}_mean) AS {name}_prior",
                f"var_pop({name}_mean) + {_MIN_VARIANCE} AS {name}_between",
                f"sum({name}_variance * n) / greatest(sum(n - 1), 1) + {_MIN_VARIANCE} AS {name}_within",
            )
        )
    )


def _compute_code_baselines(code_stats: DataFrame) -> DataFrame:
    """Shrink each code's moments toward its bill type's to produce the terms used by ``_squared_deviation``."""
    terms = [f"n / greatest(peers, 1) / (peers + {_PRIOR_RECORDS}) AS own_share"]
    for name in SIGNALS:
        mean, variance, prior, within = (
            f"{name}_{suffix}" for suffix in ("mean", "variance", "prior", "within")
        )
        prior_records = f"({within} / {name}_between)"
        uncertainty = f"(1 / (peers + {prior_records}))"
        terms += [
            mean,
            f"(n * {mean} + {prior_records} * {prior}) / (n + {prior_records}) AS {name}_centre",
            f"1 + {uncertainty} AS {name}_leverage",
            f"(n * {variance} + {_PRIOR_RECORDS} * {within}) / (peers + {_PRIOR_RECORDS})"
            f" + {uncertainty} * {within} AS {name}_spread",
        ]
    joined = join_lookup(
        code_stats, _compute_type_baselines(code_stats), "bill_type"
    ).withColumn("peers", col("n") - 1)
    return joined.selectExpr(*CODE_KEY, "peers", *terms)


def _squared_deviation(name: str) -> str:
    """Build the SQL for a signal's squared standardized deviation from its code's leave-one-out baseline.

    To keep a record from biasing its own score, the leverage cancels its influence on the centre
    and its contribution is subtracted from the variance.
    """
    variance = f"greatest({name}_spread - own_share * pow({name} - {name}_mean, 2), {_MIN_VARIANCE})"
    return f"pow(({name} - {name}_centre) * {name}_leverage, 2) / {variance}"
