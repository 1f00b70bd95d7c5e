"""Validate ML models against closed-form solutions, holdout accuracy and synthetic ground truth."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from random import Random

import numpy as np
import pytest

from cyclewatch.domain import AMOUNT_COLUMNS, BILL_TYPES, HISTORY_COLUMNS
from cyclewatch.models.expected_amount import (
    WEIGHT_COLUMNS,
    expected_amount_model,
    fit_weights,
)
from cyclewatch.models.false_positives import (
    build_case_features,
    false_positive_model,
    with_probability,
)
from cyclewatch.models.outliers import learned_outlier_scores
from cyclewatch.models.root_causes import note_root_causes
from cyclewatch.models.shapes import ladder_shape_clusters
from cyclewatch.operators.features import with_features
from cyclewatch.sources.warehouse import Warehouse, read_table
from tests.awkward import awkward_tables
from tests.builders import case, note, record
from tests.helpers import assert_same_rows, collect_sorted_rows, write_tables


def amounts_by_record(spark, data_dir):
    records = (
        read_table(spark, data_dir, "billing_data").toPandas().set_index("record_id")
    )
    return records.astype(dict.fromkeys(AMOUNT_COLUMNS, float))


def roc_auc(labels, scores):
    positive = np.asarray(scores)[labels == 1, None]
    negative = np.asarray(scores)[labels == 0]
    return (positive > negative).mean() + (positive == negative).mean() / 2


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_expected_amounts_match_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = amounts_by_record(spark, data_dir).dropna(subset=AMOUNT_COLUMNS)
    valid_records = records[
        records.bill_type.isin(BILL_TYPES) & (records.billing_code != "Grand Total")
    ]
    result = expected_amount_model(spark, data_dir).toPandas().set_index("record_id")
    assert sorted(result.index) == sorted(valid_records.index)
    for _, group in valid_records.groupby("bill_type"):
        history = group[list(HISTORY_COLUMNS)].to_numpy()
        expected = history @ np.linalg.lstsq(history, group.active_amount)[0]
        np.testing.assert_allclose(
            result.expected_amount[group.index], expected, rtol=1e-9, atol=1e-6
        )


def test_regression_handles_rank_deficient_input(spark, tmp_path):
    collinear = [record(n, 1, [n + 0.1] * 5 + [2 * (n + 0.1)]) for n in range(20)]
    singletons = [
        record(20, 1, [1, 2, 3, 4, 5, 9], bill_type="ACR"),
        record(21, 1, [0] * 5 + [7], bill_type="SUB"),
    ]
    result = collect_sorted_rows(
        expected_amount_model(
            spark, write_tables(tmp_path, billing_data=collinear + singletons)
        )
    )
    assert [row[2] for row in result] == pytest.approx(
        [2 * (n + 0.1) for n in range(20)] + [9, 0]
    )


def test_multilevel_tree_aggregation_recovers_weights(spark, tmp_path):
    histories = [
        [Random(5 * n + month).randrange(1000) for month in range(5)] for n in range(60)
    ]
    records = [
        record(n, 1, [*history, 2 * history[4] - history[0]])
        for n, history in enumerate(histories)
    ]
    features = with_features(
        read_table(spark, write_tables(tmp_path, billing_data=records), "billing_data")
    )
    weights = (
        fit_weights(features.repartition(9), fan_in=2)
        .where("bill_type = 'SEC'")
        .select(*WEIGHT_COLUMNS)
        .first()
    )
    assert list(weights) == pytest.approx([-1, 0, 0, 0, 2], abs=1e-9)


def test_false_positive_model_outperforms_severity_baseline(spark, sample_dir, out_dir):
    cases = read_table(spark, sample_dir, "anomaly_cases")
    result = false_positive_model(spark, sample_dir, out_dir)
    scored = result.join(cases, "anomaly_id").toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    baseline_scores = test.severity.map(train.groupby("severity").label.mean()).fillna(
        0.5
    )
    assert len(scored) == cases.count() and scored.probability.between(0, 1).all()
    assert roc_auc(test.label, test.probability) > roc_auc(test.label, baseline_scores)

    warehouse = Warehouse(spark, out_dir)
    reported_auc = warehouse.read("false_positive_quality").first().roc_auc
    assert reported_auc == pytest.approx(
        roc_auc(test.label, test.probability), abs=1e-12
    )
    features = build_case_features(cases, read_table(spark, sample_dir, "billing_data"))
    rescored = with_probability(features, warehouse.read("false_positive_model"))
    assert_same_rows(
        collect_sorted_rows(rescored, "anomaly_id", "probability"),
        collect_sorted_rows(result, "anomaly_id", "probability"),
    )


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    tables = awkward_tables()
    relabelled_cases = [
        (
            row | {"status": "false_positive"}
            if row["created_at"] >= datetime(2024, 7, 1)
            else row
        )
        for row in tables["anomaly_cases"]
    ]
    relabelled_dir = write_tables(
        tmp_path, anomaly_cases=relabelled_cases, billing_data=tables["billing_data"]
    )
    original, relabelled = (
        false_positive_model(spark, data_dir)
        for data_dir in (awkward_dir, relabelled_dir)
    )
    assert collect_sorted_rows(
        original, "anomaly_id", "probability"
    ) == collect_sorted_rows(relabelled, "anomaly_id", "probability")
    assert (
        original.where(
            "probability IS NULL OR (label IS NULL) != (split = 'unlabeled')"
        ).count()
        == 0
    )


def test_single_class_training_data_yields_constant_score(spark, tmp_path):
    cases = [case(1, status="resolved"), case(2, status="resolved"), case(3)]
    result = false_positive_model(
        spark, write_tables(tmp_path, anomaly_cases=cases, billing_data=[])
    )
    assert [row.probability for row in result.collect()] == pytest.approx([0.25] * 3)


def test_rare_category_affects_false_positive_score(spark, tmp_path):
    common = [
        case(n, status="resolved" if n % 2 else "false_positive") for n in range(2000)
    ]
    rare = [
        case(2000 + n, status="false_positive", bill_type="EQP") for n in range(4)
    ] + [case(3000, bill_type="new")]
    scores = false_positive_model(
        spark, write_tables(tmp_path, anomaly_cases=common + rare, billing_data=[])
    )
    common_row, rare_row, unseen_row = collect_sorted_rows(
        scores.where("anomaly_id IN (0, 2000, 3000)"), "anomaly_id", "probability"
    )
    assert rare_row[1] > unseen_row[1] > common_row[1]


def assert_clustering_converged(spark, data_dir, out_dir):
    amounts = (
        amounts_by_record(spark, data_dir)[list(AMOUNT_COLUMNS)].dropna().sort_index()
    )
    amounts = amounts[amounts.abs().max(axis=1) > 0]
    result = (
        ladder_shape_clusters(spark, data_dir, out_dir).orderBy("record_id").collect()
    )
    shapes = np.array([row.shape for row in result])
    clusters = np.array([row.cluster for row in result])
    np.testing.assert_allclose(
        shapes, amounts.div(amounts.abs().max(axis=1), axis=0), atol=1e-12
    )

    centroids = (
        Warehouse(spark, out_dir).read("shape_centres").orderBy("cluster").collect()
    )
    assert len(centroids) == min(8, len(np.unique(shapes, axis=0)))
    assert {row.cluster: row.size for row in centroids} == Counter(clusters.tolist())
    distances = np.linalg.norm(
        shapes[:, None] - np.array([row.centre for row in centroids]), axis=2
    )
    np.testing.assert_allclose(
        [row.distance for row in result], distances.min(axis=1), atol=1e-12
    )
    np.testing.assert_allclose(
        distances[range(len(result)), clusters], distances.min(axis=1), atol=1e-12
    )
    next_inertia = sum(
        shapes[clusters == row.cluster].var(axis=0).sum() * row.size
        for row in centroids
    )
    assert next_inertia >= 0.99 * np.square(distances.min(axis=1)).sum()
    return result


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_shape_clustering_converges_and_is_deterministic(
    spark, request, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    result = assert_clustering_converged(spark, data_dir, out_dir)
    assert (
        result == ladder_shape_clusters(spark, data_dir).orderBy("record_id").collect()
    )


@pytest.mark.parametrize("distinct_shapes", [1, 3, 12])
def test_near_duplicate_shapes_get_distinct_centroids(
    spark, tmp_path, out_dir, distinct_shapes
):
    ladders = [
        [scale * 0.3] * 5 + [scale * (10 + n * 0.01)]
        for n in range(distinct_shapes)
        for scale in (1, 7, 11)
    ]
    records = [record(n, 1, amounts) for n, amounts in enumerate([*ladders, [0] * 6])]
    assert_clustering_converged(
        spark, write_tables(tmp_path / "data", billing_data=records), out_dir
    )


def test_outliers_are_scored_per_billing_code(spark, tmp_path):
    rng = Random(1)

    def generate_amounts(level, noise):
        return [
            round(level * rng.uniform(1 - noise, 1 + noise), 2) for _ in AMOUNT_COLUMNS
        ]

    profiles = {
        "calm": (1000, 0.02),
        "lively": (1000, 0.4),
        "large": (10**6, 0.02),
        "refunds": (-1000, 0.02),
    }
    inliers = [
        (name, generate_amounts(*profile))
        for name, profile in profiles.items()
        for _ in range(150)
    ]
    outliers = {
        "level": ("large", generate_amounts(1000, 0.02)),
        "credits": ("refunds", generate_amounts(1000, 0.02)),
        "history_swing": ("calm", [700, 1300, 1000, 1000, 1000, 1000]),
        "gaps": ("calm", [1000, None, None, 1000, 1000, 1000]),
    }
    rows = [*outliers.values(), *inliers]
    records = [
        record(n, 1, amounts, billing_code=name)
        for n, (name, amounts) in enumerate(rows)
    ]
    scores = learned_outlier_scores(spark, write_tables(tmp_path, billing_data=records))
    top_scores = scores.orderBy("outlier_score", ascending=False).limit(len(outliers))
    assert collect_sorted_rows(top_scores, "record_id", "main_signal") == list(
        enumerate(outliers)
    )


def test_every_record_gets_a_finite_outlier_score(spark, awkward_dir):
    scores = learned_outlier_scores(spark, awkward_dir).toPandas()
    assert sorted(scores.record_id) == [
        row["record_id"] for row in awkward_tables()["billing_data"]
    ]
    assert np.isfinite(scores.outlier_score).all() and scores.main_signal.notna().all()


def test_recovers_known_root_causes_and_matches_paraphrased_notes(
    spark, tmp_path, out_dir
):
    # All notes are synthetic.
    causes = {
        "meter": [
            "The meter clock drifted",
            "Meter firmware was outdated",
            "Readings doubled overnight",
        ],
        "tax": ["The tax rate changed", "Levy applied twice", "Exemption list expired"],
        "move": [
            "Kunden wurden übertragen",
            "Der Tarif ist entfallen",
            "Zuordnung fehlte",
        ],
    }
    sign_offs = [
        "",
        "Thanks for the quick help.",
        "Back on Monday!",
        "See ticket 4711.",
    ]
    rng = Random(2)
    texts = [
        (
            name,
            f"Hello team. {'. '.join(rng.sample(sentences, rng.randint(1, 2)))}. {rng.choice(sign_offs)}",
        )
        for name, sentences in causes.items()
        for _ in range(120)
    ]
    texts += [
        ("meter", "OUTDATED firmware on meter 12?"),
        ("tax", "Nothing so far.\n" * 2000 + "In the end the levy was applied twice."),
        (None, "Nobody knows."),
        (None, " 123 "),
    ]
    notes = [note(n, n if n % 2 else None, text) for n, (_, text) in enumerate(texts)]
    cases = [
        case(n, status="resolved" if name == "tax" else "false_positive")
        for n, (name, _) in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "data", analyst_notes=notes, anomaly_cases=cases)
    report = {
        row.cause_id: row
        for row in note_root_causes(spark, data_dir, out_dir).collect()
    }

    cause_ids_by_label = defaultdict(set)
    for row in Warehouse(spark, out_dir).read("note_causes").collect():
        cause_ids_by_label[texts[row.note_id][0]].add(row.cause_id)
    assert sorted(map(sorted, cause_ids_by_label.values())) == [
        [0],
        [1],
        [2],
        [3],
    ] and cause_ids_by_label[None] == {0}
    tax_cause = report[cause_ids_by_label["tax"].pop()]
    assert (tax_cause.note_count, tax_cause.case_count, tax_cause.confirmed_share) == (
        121,
        61,
        1,
    )
    assert set(tax_cause.findings.split("; ")) == {
        sentence.lower() for sentence in causes["tax"]
    }


def test_recovers_root_causes_without_repeated_sentences(spark, tmp_path, out_dir):
    # Each synthetic note shuffles a few words from one topic with filler words.
    topics = [
        "meter clock firmware readings drifted sensor outdated calibration",
        "tax levy exemption rate county surcharge statute filing",
        "refund credit outage goodwill apology voucher downtime rebate",
        "roaming partner abroad carrier late settlement clearing border",
    ]
    fillers = "the a was is we this that because after again probably seems".split()
    rng = Random(4)
    true_labels = [rng.choice([0, 0, 1, 2, 3]) for _ in range(1500)]
    note_tokens = [
        rng.sample(topics[topic].split(), 3) + rng.sample(fillers, 5)
        for topic in true_labels
    ]
    notes = [
        note(n, None, " ".join(rng.sample(tokens, len(tokens))))
        for n, tokens in enumerate(note_tokens)
    ]
    assert len({row["note"] for row in notes}) == len(notes)

    data_dir = write_tables(tmp_path / "data", analyst_notes=notes, anomaly_cases=[])
    report = {
        row.cause_id: row
        for row in note_root_causes(spark, data_dir, out_dir).collect()
    }
    assignments = {
        (true_labels[row.note_id], row.cause_id)
        for row in Warehouse(spark, out_dir).read("note_causes").collect()
    }
    assert len(assignments) == len(report) == len(topics)
    assert all(
        set(report[cause_id].key_words.split(", ")) < set(topics[topic].split())
        for topic, cause_id in assignments
    )


def test_recovers_rare_root_cause_among_many(spark, tmp_path, out_dir):
    # Synthetic notes cover 200 causes of six words each. The last cause appears in only 4 of about 5,000 notes.
    rng = Random(5)
    vocabulary = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    true_labels = [cause for cause in range(199) for _ in range(25)] + [199] * 4
    texts = [
        " ".join(rng.sample(vocabulary[6 * cause : 6 * cause + 6], 5))
        for cause in true_labels
    ]
    notes = [note(n, None, f"Checked. {text}") for n, text in enumerate(texts)]
    note_root_causes(
        spark,
        write_tables(tmp_path / "data", analyst_notes=notes, anomaly_cases=[]),
        out_dir,
    )
    assignments = {
        (true_labels[row.note_id], row.cause_id)
        for row in Warehouse(spark, out_dir).read("note_causes").collect()
    }
    assert (
        sorted(cause_id for _, cause_id in assignments) == list(range(1, 201))
        and (199, 200) in assignments
    )


def test_each_note_is_assigned_to_one_cause(spark, awkward_dir):
    report = note_root_causes(spark, awkward_dir).collect()
    assert sum(row.note_count for row in report) == len(
        awkward_tables()["analyst_notes"]
    )
