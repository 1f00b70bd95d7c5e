"""Quality filters calibrated to bound the false rejection rate in every stratum.

Implements Learn then Test (Angelopoulos et al., 2021). A training split of the labelled documents
is used to propose a cutoff per rule. On the holdout split, all cutoffs are relaxed per stratum until
an exact binomial test shows that they reject at most the allowed fraction of its good documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cyclewatch.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from cyclewatch.llm.frames import materialize
from cyclewatch.llm.text_signals import SIGNALS, compute_text_signals
from cyclewatch.operators.frames import join_lookup, split_by_candidate_keys

# Each rule computes a ratio in [0, 1] and rejects documents at or above its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, n_symbols + n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "non_letters": "1 - try_divide(n_letters, word_chars)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}
# Fixed base checks, applied before the rules and not covered by the false rejection guarantee.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_CUTOFF_STEPS = 200
# Slack s moves every cutoff s / _SLACK_STEPS of the way to 1. At maximum slack the rules reject nothing.
_SLACK_STEPS = 50
# Cost of a false rejection relative to the gain from a correct rejection, for each cutoff proposal pass.
_LOSS_WEIGHTS = (1000, 5)


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.9


class Calibration(NamedTuple):
    """The proposed per-rule ``cutoffs`` and the per-stratum ``slacks`` that relax them."""

    cutoffs: dict[str, float]
    slacks: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Compute text signals, calibrate the rules on ``labels.quality`` (1 is good), and evaluate each document.

    Returns one row per input row: ``doc_id``, the ``compute_text_signals`` counts, ``base_failed``,
    ``kept``, the ``failed_rule`` if any, the ``stratum`` and its ``false_rejection_bound``.

    Null or empty text fails the base checks. Null stratum values form their own stratum. If a
    stratum has too few good holdout documents (or none) to establish the guarantee, only the base
    checks apply. Null labels are ignored, and duplicate labels resolve to the maximum. A ratio equal
    to its cutoff is rejected. Duplicate rows get the same result, other columns are ignored, and
    empty input returns no rows.
    """
    signals = materialize(_compute_signals(docs, stratum_col))
    return _apply_quality_rules(signals, _calibrate(signals, labels, guarantee)).select(
        "doc_id",
        *SIGNALS[:5],
        "base_failed",
        "kept",
        *SIGNALS[5:],
        "failed_rule",
        "stratum",
        "false_rejection_bound"
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns.

    Calibration runs first, on the signals of the labelled documents. Each document is then evaluated
    in the task that reads it, so no text is shuffled regardless of the rejection rate.
    """
    labelled, _ = split_by_candidate_keys(docs, labels.select("doc_id"), col("doc_id"))
    calibration = _calibrate(_compute_signals(labelled, stratum_col), labels, guarantee)
    signals = _compute_signals(docs, stratum_col, struct("*").alias("row"))
    return _apply_quality_rules(signals, calibration).filter("kept").select("row.*")


def propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Propose a cutoff for each rule with a positive gain.

    The first pass picks cutoffs with almost no false rejections. The second tightens them using only
    the documents that still pass, so no rule incurs false rejections to catch bad documents that
    another rule already rejects.
    """
    cutoffs: dict[str, float] = {}
    for loss_weight in _LOSS_WEIGHTS:
        cutoffs |= _select_best_cutoffs(
            labelled.filter(_worst_violation(cutoffs)["slack"] == 0), loss_weight
        )
    return cutoffs


def calibrate_slack(
    holdout: DataFrame, guarantee: FalseRejectionGuarantee
) -> DataFrame:
    """Find the minimum ``slack`` per ``stratum_key`` that meets the guarantee, and its false rejection ``bound``.

    ``holdout`` has one row per good document, with the slack required to pass in ``needs``. Slacks
    are tested from lenient to strict, stopping at the first failure. This fixed-sequence testing
    needs no multiple-testing correction. The significance level is split evenly across strata
    (Bonferroni correction), so all bounds hold simultaneously.
    """
    counts = holdout.groupBy("stratum_key", "needs").count()
    histograms = materialize(
        counts.groupBy("stratum_key").agg(
            collect_list(struct("needs", "count")).alias("cells")
        )
    )
    alpha = (1 - guarantee.confidence) / max(histograms.count(), 1)
    max_rate = guarantee.false_rejection

    def calibrate_stratum(stratum_key: int, cells: list[dict]) -> dict:
        total = sum(cell["count"] for cell in cells)
        false_rejections = [
            sum(cell["count"] for cell in cells if cell["needs"] > slack)
            for slack in range(_SLACK_STEPS)
        ]
        slack = _SLACK_STEPS
        while (
            slack
            and binomial_cdf(false_rejections[slack - 1], total, max_rate) <= alpha
        ):
            slack -= 1
        bound = (
            clopper_pearson_upper_bound(false_rejections[slack], total, alpha)
            if slack < _SLACK_STEPS
            else 0.0
        )
        return {"stratum_key": stratum_key, "slack": slack, "bound": bound}

    def calibrate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [calibrate_stratum(**row) for row in batch.to_pylist()]
            )

    return histograms.mapInArrow(
        calibrate_batches, "stratum_key bigint, slack bigint, bound double"
    )


def _compute_signals(
    docs: DataFrame, stratum_col: str, *passthrough_cols: Column
) -> DataFrame:
    signals = compute_text_signals(
        docs.select(
            "doc_id",
            col(stratum_col).cast("string").alias("stratum"),
            "text",
            *passthrough_cols
        )
    )
    return signals.withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "stratum_key": xxhash64("stratum"),
        }
    )


def _calibrate(
    signals: DataFrame, labels: DataFrame, guarantee: FalseRejectionGuarantee
) -> Calibration:
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    labelled = materialize(
        signals.filter("NOT base_failed").distinct().join(doc_labels, "doc_id")
    )
    is_train = pmod(xxhash64("doc_id"), lit(3)) == 0
    cutoffs = propose_cutoffs(labelled.filter(is_train))
    required_slack = _worst_violation(cutoffs)["slack"].alias("needs")
    holdout = labelled.filter(~is_train & col("good")).select(
        "stratum_key", required_slack
    )
    return Calibration(cutoffs, materialize(calibrate_slack(holdout, guarantee)))


def _apply_quality_rules(signals: DataFrame, calibration: Calibration) -> DataFrame:
    with_slack = join_lookup(
        signals.withColumn("breach", _worst_violation(calibration.cutoffs)),
        calibration.slacks,
        "stratum_key",
    )
    is_rejected = col("breach.slack") > coalesce("slack", lit(_SLACK_STEPS))
    return with_slack.withColumns(
        {
            "kept": ~col("base_failed") & ~is_rejected,
            "failed_rule": when(is_rejected, col("breach.rule")),
            "false_rejection_bound": coalesce("bound", lit(0.0)),
        }
    )


def _select_best_cutoffs(labelled: DataFrame, loss_weight: int) -> dict[str, float]:
    """Select the median of each rule's highest-gain cutoffs, collecting only a fixed-size histogram per rule."""
    steps = array(
        *(floor(expr(ratio_expr) * _CUTOFF_STEPS) for ratio_expr in RULES.values())
    )
    gain = when(col("good"), -loss_weight).otherwise(1).alias("gain")
    histogram = (
        labelled.select(posexplode(steps).alias("rule", "step"), gain)
        .groupBy("rule", "step")
        .sum("gain")
    )
    gains = np.zeros((len(RULES), _CUTOFF_STEPS), np.int64)
    for rule_idx, step, total in histogram.collect():
        gains[rule_idx, min(step, _CUTOFF_STEPS - 1)] += total
    cutoffs = {}
    for name, cumulative_gains in zip(
        RULES, gains[:, ::-1].cumsum(axis=1)[:, ::-1], strict=True
    ):
        if cumulative_gains.max() > 0:
            best_steps = np.flatnonzero(cumulative_gains == cumulative_gains.max())
            cutoffs[name] = int(best_steps[len(best_steps) // 2]) / _CUTOFF_STEPS
    return cutoffs


def _worst_violation(cutoffs: dict[str, float]) -> Column:
    """Return the minimum ``slack`` at which a document passes all rules, and the ``rule`` that requires it."""
    violations = [
        struct(
            lit(0).cast("bigint").alias("slack"), lit(None).cast("string").alias("rule")
        )
    ]
    for name, cutoff in cutoffs.items():
        excess = (coalesce(expr(RULES[name]), lit(-1.0)) - cutoff) / (1 - cutoff)
        slack = least(floor(excess * _SLACK_STEPS) + 1, lit(_SLACK_STEPS))
        violations.append(struct(slack.alias("slack"), lit(name).alias("rule")))
    return array_max(array(*violations))
