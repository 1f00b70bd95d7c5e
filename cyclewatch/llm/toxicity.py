"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    floor,
    log,
    log2,
    when,
    xxhash64,
)

from cyclewatch.llm.batches import slice_batches
from cyclewatch.llm.folding import split_normalized_words
from cyclewatch.llm.frames import materialize
from cyclewatch.operators.frames import limit_fan_in

# Seed lexicon of common English insults, for use without labels. A trailing * matches any suffix.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "jerk",
    "kill yourself",
    "loser*",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
)
# Harmless phrases that contain an insult.
ALLOWED_PHRASES = (
    "bastard file",
    "clean and jerk",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "losers bracket",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
MAX_TRAINING_DOCUMENTS = 100_000
MAX_LEXICON_ENTRIES = 20_000

# Smoothing term added to the word count, so one match in a very short text does not inflate the density.
_PRIOR_WORDS = 20
_STEM_LENGTHS = (4, 5, 6, 7)
# Within a document, a stem counts once per distinct word that extends it, up to this limit.
_FORMS_PER_DOCUMENT = 3
_COUNT_BATCH_BYTES = 1 << 22
# Minimum toxic-to-clean frequency ratio and minimum G statistic for a learned entry.
_MIN_LIFT = 10
_MIN_EVIDENCE = 20
_MIN_DOCUMENTS = 3
# A stem only adds false positives if one longer entry accounts for this share of its toxic occurrences.
_EXPLAINED_SHARE = 0.9
_STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, allowlisted phrases that suppress matches, and the density that scores 0.5."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: Sequence[str] = ALLOWED_PHRASES
    midpoint: float = 0.005


class LexiconMatcher:
    """Match all entries and exceptions with one automaton, using space padding to enforce word boundaries."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for entry, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions, 0.0),
        }.items():
            if phrase := " ".join(split_normalized_words(entry)):
                pattern = f" {phrase}" if entry.endswith("*") else f" {phrase} "
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str | None) -> float:
        """Return the matched weight per word, ignoring matches contained in a longer one, such as an exception."""
        if not text or not len(self._automaton):
            return 0.0
        words = split_normalized_words(text)
        matches = self._automaton.iter(f" {' '.join(words)} ")
        total_weight, max_end = 0.0, 0
        for _, neg_end, weight in sorted(
            (end - length, -end, weight) for end, (length, weight) in matches
        ):
            if -neg_end > max_end:
                total_weight = total_weight + weight
                max_end = -neg_end
        return total_weight / (len(words) + _PRIOR_WORDS)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a ``score`` between 0 and 1, and a ``predicted`` label that is 1 when the score is at least 0.5.

    The score depends only on the full ``text``, and is 0 for null or empty text. No shuffle is
    needed. All rows and columns are preserved, but existing columns with these names are overwritten.
    """
    score = 1 - lexicon.midpoint / (_match_density(lexicon) + lexicon.midpoint)
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    training_documents: int = MAX_TRAINING_DOCUMENTS,
    max_entries: int = MAX_LEXICON_ENTRIES,
) -> Lexicon:
    """Extend a lexicon with the words and stems that predict ``labels.toxic``, and calibrate its midpoint.

    Trains on the full texts of at most ``training_documents`` labelled ids, sampled by hash; this
    limit keeps the labels small enough to broadcast. The top ``max_entries`` entries by G statistic
    are added. Examples are deduplicated by text and label, keeping the smallest id, so a heavily
    duplicated toxic text cannot add all its words to the lexicon. Null labels and ids are ignored,
    and an id with several labels takes the highest. Returns ``base_lexicon`` unchanged unless there
    are both toxic and clean examples.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    sampled_labels = materialize(
        limit_fan_in(doc_labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training_documents)
    )
    texts = docs.select("doc_id", "text")
    duplicate_groups = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        xxhash64("text"), "toxic"
    )
    deduped_labels = materialize(
        duplicate_groups.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
        .distinct()
    )
    examples = texts.join(broadcast(deduped_labels), "doc_id").drop("doc_id")
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_lexicon
    top_entries = (
        _find_discriminative_entries(examples, class_counts[True], class_counts[False])
        .orderBy(desc("evidence"), "entry")
        .limit(max_entries)
    )
    lexicon = replace(
        base_lexicon,
        weights={
            **base_lexicon.weights,
            **_compute_entry_weights(top_entries.collect()),
        },
    )
    return replace(lexicon, midpoint=_select_best_midpoint(examples, lexicon))


def _match_density(lexicon: Lexicon) -> Column:
    @arrow_udf("double")
    def density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.density(text.as_py()) for text in texts], pa.float64()
            )

    return density("text")


def _find_discriminative_entries(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return the entries that indicate toxicity, with their counts in ``toxic`` and ``clean`` documents."""
    counts = examples.mapInArrow(
        _count_entries,
        "entry string, toxic bigint, clean bigint, toxic_documents bigint",
    )
    counts = counts.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    counts = counts.filter(col("toxic_documents") >= _MIN_DOCUMENTS)
    toxic, clean = col("toxic"), col("clean")

    def g_test_term(observed: Column, n_docs: int) -> Column:
        expected = (toxic + clean) * n_docs / (n_toxic + n_clean)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = g_test_term(toxic, n_toxic) + g_test_term(clean, n_clean)
    discriminative_entries = counts.filter(
        (toxic * n_clean >= _MIN_LIFT * clean * n_toxic)
        & (g_statistic >= _MIN_EVIDENCE)
    )
    return discriminative_entries.withColumn("evidence", g_statistic)


def _compute_entry_weights(entries: Sequence[Row]) -> dict[str, float]:
    """Weight each entry by the smoothed fraction of its occurrences that are in toxic documents.

    Stems are learned from longer words, so a bare stem has zero weight unless it is also an entry.
    """
    max_extension_counts: Counter = Counter()
    for row in entries:
        word = row.entry.removesuffix("*")
        for stem in (
            f"{word[:length]}*" for length in _STEM_LENGTHS if len(word) > length
        ):
            max_extension_counts[stem] = max(max_extension_counts[stem], row.toxic)
    retained_entries = [
        row
        for row in entries
        if max_extension_counts[row.entry] < _EXPLAINED_SHARE * row.toxic
    ]
    bare_stems = {row.entry.removesuffix("*"): 0.0 for row in retained_entries}
    return bare_stems | {
        row.entry: row.toxic / (row.toxic + row.clean + 2) for row in retained_entries
    }


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word and stem counts for toxic and clean documents before the shuffle."""
    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        toxic_counts, clean_counts, toxic_doc_counts = Counter(), Counter(), Counter()
        for example in batch.to_pylist():
            terms = _extract_words_and_stems(example["text"] or "")
            (toxic_counts if example["toxic"] else clean_counts).update(terms)
            if example["toxic"]:
                toxic_doc_counts.update(set(terms))
        if entries := list(toxic_counts.keys() | clean_counts.keys()):
            counts = [
                [counter.get(entry, 0) for entry in entries]
                for counter in (toxic_counts, clean_counts, toxic_doc_counts)
            ]
            yield pa.record_batch(
                [entries, *counts], ["entry", "toxic", "clean", "toxic_documents"]
            )


def _extract_words_and_stems(text: str) -> list[str]:
    """Return a text's distinct words and their stems. Stems with several suffixes repeat, as stronger evidence."""
    words = set(split_normalized_words(text))
    stem_counts = Counter(
        [
            f"{word[:length]}*"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        ]
    )
    repeated_stems = [
        stem
        for stem, count in stem_counts.items()
        if count > 1
        for _ in range(1, min(count, _FORMS_PER_DOCUMENT))
    ]
    return [*words, *stem_counts, *repeated_stems]


def _select_best_midpoint(examples: DataFrame, lexicon: Lexicon) -> float:
    """Select the density threshold with the fewest errors from a log-scale histogram, taking the median of ties."""
    bucket = floor(log2(_match_density(lexicon)) * _STEPS_PER_DOUBLING).alias("step")
    gain = when(col("toxic"), 1).otherwise(-1).alias("gain")
    gain_by_bucket = dict(
        examples.select(bucket, gain).groupBy("step").sum("gain").collect()
    )
    gain_by_bucket.pop(None, None)
    if not gain_by_bucket:
        return lexicon.midpoint
    buckets = range(
        max(gain_by_bucket) + 1, min(gain_by_bucket) - 2 * _STEPS_PER_DOUBLING, -1
    )
    cumulative_gains = np.cumsum([gain_by_bucket.get(bucket, 0) for bucket in buckets])
    best_indices = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return 2 ** (buckets[best_indices[len(best_indices) // 2]] / _STEPS_PER_DOUBLING)
