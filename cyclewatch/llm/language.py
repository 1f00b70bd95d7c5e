"""Document-level language identification with a byte-level convolutional network."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from cyclewatch.llm.batches import (
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from cyclewatch.llm.byte_cnn import STRIDE, ByteNetwork, extract_windows, train
from cyclewatch.llm.frames import materialize
from cyclewatch.operators.frames import limit_fan_in, join_lookup

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 8_000
TRAINING_STEPS = 1_200

_EXCERPT_CHARACTERS = 1024


class LanguageModel(NamedTuple):
    """Language labels and a network with one class per label; ``network`` is None if there are no labels."""

    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    labelled_docs: DataFrame,
    training_documents: int = MAX_TRAINING_DOCUMENTS,
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Collects a sample of at most ``training_documents`` rows, roughly balanced across languages. Each
    is a 1,024-character excerpt from anywhere in its text. Sampling is deterministic given the texts.
    """
    labelled_docs = labelled_docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    language_counts = materialize(labelled_docs.groupBy("lang").count())
    hash_bucket = pmod(xxhash64("text"), col("count"))
    sampled_docs = join_lookup(labelled_docs, language_counts, "lang").withColumn(
        "place", hash_bucket
    )
    sampled_docs = sampled_docs.filter(
        (col("place") * language_counts.count() < training_documents)
        & col("text").rlike(r"\p{L}")
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARACTERS, lit(0)) + 1)
        + 1
    )
    excerpts = sampled_docs.select(
        "place", "lang", substring("text", start, _EXCERPT_CHARACTERS).alias("text")
    )
    sample = (
        limit_fan_in(excerpts.distinct())
        .orderBy("place", "lang", "text")
        .limit(training_documents)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return LanguageModel(
        languages.tolist(),
        train(*flatten_strings(sample["text"].combine_chunks()), labels, steps),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, a length-weighted average over all windows of ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. No shuffle is needed. All rows and columns
    are preserved, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(model, batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    predictions = docs.withColumn("score", predict("text"))
    return predictions.withColumns(
        {"lang_pred": col("score.lang_pred"), "score": col("score.score")}
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.network and has_letter.any():
        data, offsets = flatten_strings(texts.filter(has_letter))
        n_windows = -(-np.diff(offsets) // STRIDE)
        starts = np.repeat(offsets[:-1], n_windows) + STRIDE * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        ends = np.repeat(offsets[1:], n_windows)
        lengths = np.minimum(ends - starts, STRIDE)
        weighted_probs = (
            model.network.probabilities(extract_windows(data, starts, ends))
            * lengths[:, None]
        )
        class_scores = np.add.reduceat(
            weighted_probs, lengths_to_offsets(n_windows)[:-1]
        )
        languages[has_letter] = np.array(model.languages, object)[
            class_scores.argmax(axis=1)
        ]
        scores[has_letter] = class_scores.max(axis=1) / class_scores.sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
    )
