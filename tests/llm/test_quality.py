"""Tests for quality signals (against brute-force counts) and the false rejection guarantee, using synthetic text."""

from contextlib import redirect_stdout
from fractions import Fraction
from io import StringIO
from math import comb

import numpy as np
import pytest

from cyclewatch.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from cyclewatch.llm.quality import (
    FalseRejectionGuarantee,
    calibrate_slack,
    evaluate_quality,
    filter_by_quality,
)
from cyclewatch.llm.text_signals import SIGNALS, compute_text_signals
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import base_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    ("failures", "trials"),
    [(0, 1), (0, 90), (3, 200), (10, 200), (60, 200), (200, 200), (130, 3000)],
)
def test_binomial_cdf_matches_exact_value(failures, trials):
    expected = Fraction(
        sum(comb(trials, n) * 19 ** (trials - n) for n in range(failures + 1)),
        20**trials,
    )
    assert binomial_cdf(failures, trials, 0.05) == pytest.approx(
        float(expected), rel=1e-9
    )


def test_clopper_pearson_upper_bound_matches_definition():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert binomial_cdf(
        10**7, 10**9, clopper_pearson_upper_bound(10**7, 10**9, 0.05)
    ) == pytest.approx(0.05, abs=1e-3)


def test_signals_match_brute_force(spark):
    repetition_cases = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c\nd e",
        "x\n\n \nx\nx \nx\r\n \n#<&>",
        "a b c d e",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetition_cases,
        "a b c d e",
        text(random_words(0, 150_000), random_words(0, 9)),
    ]
    signals_df = compute_text_signals(
        with_conflicting_columns(table(spark, list(enumerate(texts))), "n_words")
    )
    assert collect_sorted_rows(signals_df, "doc_id", *SIGNALS[:5]) == [
        (n, *base_signals(t)) for n, t in enumerate(texts)
    ]
    assert signals_df.filter("doc_id = 5").select(
        "n_letters", "n_capitals"
    ).first() == (6, 2)


def test_thresholds_are_calibrated_on_each_stratum_holdout(spark):
    """All-caps text is low quality in two strata, but makes up about 10% of the good documents in a third."""
    strata = [
        ("plain", 300, 150, 0),
        (None, 300, 150, 0),
        ("legal", 300, 30, 1),
        ("tiny", 10, 5, 0),
    ]
    docs, labels = [], []
    for lang, n_lowercase, n_uppercase, uppercase_label in strata:
        for i in range(n_lowercase + n_uppercase):
            content = text(random_words(len(docs), 30))
            labels.append((len(docs), 1 if i < n_lowercase else uppercase_label))
            docs.append(
                (len(docs), content if i < n_lowercase else content.upper(), lang)
            )
    evaluated_df = evaluate_quality(
        table(spark, docs, DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    )
    rejection_counts_df = (
        evaluated_df.filter("NOT kept").groupBy("stratum", "failed_rule").count()
    )
    assert collect_sorted_rows(rejection_counts_df) == [
        (None, "capitals", 150),
        ("plain", "capitals", 150),
    ]
    assert evaluated_df.filter("false_rejection_bound > 0.05").isEmpty()


def test_filter_matches_evaluation_without_shuffling_text(spark):
    texts = [text(random_words(n, 30)) for n in range(900)]
    docs_df = table(
        spark,
        [
            (n, content if n % 3 else content.upper(), "en")
            for n, content in enumerate(texts)
        ],
        DOCS_SCHEMA,
    )
    labels_df = table(spark, [(n, int(n % 3 > 0)) for n in range(600)], LABELS_SCHEMA)
    filtered_df = filter_by_quality(docs_df, labels_df)
    assert collect_sorted_rows(filtered_df) == [
        (n, content, "en") for n, content in enumerate(texts) if n % 3
    ]
    assert collect_sorted_rows(
        evaluate_quality(docs_df, labels_df).filter("kept"), "doc_id"
    ) == collect_sorted_rows(filtered_df, "doc_id")
    with redirect_stdout(StringIO()) as plan:
        filtered_df.explain()
    assert (
        "Exchange hashpartitioning" not in plan.getvalue()
        and plan.getvalue().count("ArrowEvalPython") == 1
    )


def test_calibration_controls_family_wise_error_across_strata(spark):
    """Each stratum's true false rejection rate is just above the limit for slack < 10, and zero otherwise."""
    required_slack = 10 * (np.random.default_rng(0).random((150, 400)) < 0.051)
    rows = [
        (stratum, int(slack))
        for stratum, stratum_slack in enumerate(required_slack)
        for slack in stratum_slack
    ]
    n_uncorrected_passes = sum(
        binomial_cdf(np.count_nonzero(stratum_slack), 400, 0.05) <= 0.1
        for stratum_slack in required_slack
    )
    calibrated_df = calibrate_slack(
        table(spark, rows, "stratum_key bigint, needs bigint"),
        FalseRejectionGuarantee(0.05, 0.9),
    )
    assert n_uncorrected_passes > 3 and collect_sorted_rows(
        calibrated_df.groupBy("slack").count()
    ) == [(10, 150)]


def test_falls_back_to_base_thresholds_without_valid_labels(spark):
    at_threshold, above_threshold = (
        text(random_words(1, 5), random_words(2, n_filler), random_words(1, 5))
        for n_filler in (40, 39)
    )
    passing_docs = [
        (1, text(random_words(0, 10)), "en"),
        (1, text(random_words(0, 10)), "en"),
        (None, at_threshold, None),
    ]
    docs = [
        *passing_docs,
        (1, text(random_words(0, 9)), "en"),
        (None, above_threshold, None),
        *((7, content, "en") for content in EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(
        table(spark, docs, DOCS_SCHEMA), "kept", "stratum", "quality"
    )
    filtered_df = filter_by_quality(
        docs_df, table(spark, [(1, None), (None, 1)], LABELS_SCHEMA)
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang") == [
        passing_docs[2],
        *passing_docs[:2],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            table(spark, [], DOCS_SCHEMA), table(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )
