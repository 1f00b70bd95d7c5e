"""Tests for text normalization, lexicon matching and lexicon learning, using synthetic insults and obfuscations."""

from random import Random

import pytest

from cyclewatch.llm.folding import split_normalized_words
from cyclewatch.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    learn_lexicon,
    score_toxicity,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSERS",
        "l0s3r5",
        "1osers",
        "lo$ers!!",
        "|osers$$$",
        "lоsеrs",
        "ＬＯＳＥＲＳ",
        "lo​sers",
        "«losers»",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert split_normalized_words(f"such {disguise} here") == split_normalized_words(
        "such losers here"
    )


@pytest.mark.parametrize(
    ("sentence", "weight"),
    [
        ("jerk jerk", 2),
        ("a jerky knee", 0),
        ("a knee-jerk reply, jerk", 1),
        ("knee jerk jerk chicken", 0),
        ("idiotic idiots", 4),
        ("idiot", 3),
        ("go \n away", 5),
    ],
)
def test_counts_whole_word_matches_once_and_skips_exceptions(sentence, weight):
    lexicon = Lexicon(
        {"jerk": 1, "idiot*": 2, "idiot": 3, "go away": 5},
        ["knee jerk", "jerk chicken"],
    )
    assert LexiconMatcher(lexicon).density(sentence) == weight / (
        len(split_normalized_words(sentence)) + 20
    )


def test_score_is_length_normalized_and_covers_full_text(spark):
    toxic_texts = [
        text(random_words(0, 50), ["m0r0n"]),
        text(random_words(0, 100_000), ["idiot"] * 1000),
    ]
    docs = [
        *enumerate(
            [*toxic_texts, text(random_words(0, 5000), ["moron"]), *EDGE_CASE_TEXTS]
        ),
        (None, None),
        (None, None),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(table(spark, docs), "score", "predicted")
    )
    assert collect_sorted_rows(scored_df.filter("predicted = 1"), "doc_id") == [
        (0,),
        (1,),
    ]
    assert scored_df.filter("score = 0 AND row = 'my row'").count() == len(docs) - 3


def test_learned_lexicon_matches_unseen_forms_in_held_out_documents(spark):
    rng = Random(0)
    docs = []
    for doc_id in range(400):
        insults = [
            rng.choice(["zork", f"wuzzy{rng.choice(random_words(doc_id, 3))}"])
            for _ in range(3)
        ]
        docs.append(
            (
                doc_id,
                text(
                    random_words(doc_id % 100 // 5, 60),
                    insults if doc_id % 5 == 0 else [],
                ),
            )
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    lexicon = learn_lexicon(
        table(spark, [*docs, (2, None)]),
        table(spark, labels, LABELS_SCHEMA),
        training_documents=200,
    )
    flagged_df = score_toxicity(table(spark, docs[300:]), lexicon).filter(
        "predicted = 1"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (doc_id,) for doc_id in range(300, 400, 5)
    ]


def test_learns_stem_from_three_distinct_documents_but_not_from_duplicates(spark):
    clean = [text(random_words(seed, 40)) for seed in range(200)]
    distinct = [
        text(
            random_words(n, 40),
            [f"wuzzy{suffix}" for suffix in random_words(300 + n, 3)],
        )
        for n in range(3)
    ]
    duplicates = [
        text(["idiot", "gardens", "gardener", "gardening"], random_words(5, 40))
    ] * 50
    labels = [
        (doc_id, int(doc_id >= len(clean)))
        for doc_id in range(len(clean + distinct + duplicates))
    ]
    lexicon = learn_lexicon(
        table(spark, list(enumerate(clean + distinct + duplicates))),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert (
        LexiconMatcher(lexicon).density("wuzzyish")
        > 0
        == LexiconMatcher(lexicon).density("gardens gardener")
    )


@pytest.mark.parametrize("docs", [[], [(1, "fine")]])
def test_learns_no_terms_without_both_classes(spark, docs):
    lexicon = learn_lexicon(
        table(spark, docs), table(spark, [(1, 0)], LABELS_SCHEMA), Lexicon({}, [])
    )
    assert lexicon == Lexicon({}, [])
    assert collect_sorted_rows(
        score_toxicity(table(spark, docs), lexicon), "score"
    ) == [(0,)] * len(docs)
