"""Tests for language identification: gradient checks and held-out accuracy on synthetic languages."""

from random import Random

import numpy as np
import pytest

from cyclewatch.llm.byte_cnn import ByteNetwork, extract_windows, train
from cyclewatch.llm.language import identify_language, train_language_model
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# The first two languages have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "open": ["ka", "to", "mi", "su"],
    "closed": ["ak", "ot", "im", "us"],
    "wide": ["да", "но", "ли", "же"],
}


def generate_text(seed, lang, n_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    data = rng.integers(97, 123, 600, np.uint8)
    offsets = np.array([0, 40, 300, 600])
    labels = np.arange(3)
    network = ByteNetwork(
        *(layer.astype(float) for layer in train(data, offsets, labels, steps=2))
    )
    windows = extract_windows(data, offsets[:-1], offsets[1:])
    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        perturbed_networks = [
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            -np.log(perturbed.probabilities(windows).diagonal()).mean()
            for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        )


def test_classifies_held_out_texts_using_all_windows(spark):
    docs = [
        (n, generate_text(n, lang, 5 + n % 90), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    invalid_docs = [(None, None, "none"), (None, "123", "digits"), (None, "kato", None)]
    model = train_language_model(
        table(spark, docs[:90] + docs[:3] + invalid_docs, DOCS_SCHEMA),
        training_documents=60,
        steps=150,
    )
    assert model.languages == sorted(SYLLABLES)
    mixed_language_text = (
        f"{generate_text(0, 'open', 2000)} {generate_text(0, 'closed', 150_000)}"
    )
    held_out = [
        *docs[90:],
        (None, mixed_language_text, "closed"),
        *((None, content, "und") for content in (None, None, "", " 12 ?! 📶")),
    ]
    predictions_df = identify_language(
        with_conflicting_columns(
            table(spark, held_out, DOCS_SCHEMA), "score", "lang_pred"
        ),
        model,
    )
    correct_df = predictions_df.filter(
        "lang_pred = lang AND if(lang = 'und', score = 0, score BETWEEN 0.5 AND 1)"
    )
    assert correct_df.count() == len(held_out)


@pytest.mark.parametrize("docs", [[], [(1, "words", None)]])
def test_language_is_undetermined_without_training_labels(spark, docs):
    docs_df = table(spark, docs, DOCS_SCHEMA)
    assert collect_sorted_rows(
        identify_language(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0)] * len(docs)
