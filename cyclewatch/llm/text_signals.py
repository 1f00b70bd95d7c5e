"""Compute the full-text statistics used by the quality rules."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cyclewatch.llm.batches import (
    interval_mask,
    lengths_to_offsets,
    slice_batches,
    sum_segments,
)
from cyclewatch.llm.words import Words, mix64, rolling_hashes

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the following counts, which are 0 for null or empty text.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: code points in those words.
    - ``n_symbols``, ``n_letters``, ``n_capitals``: characters in ``SYMBOLS``, letters and uppercase letters.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.

    Other columns are preserved, but existing columns with these names are overwritten.
    """
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for every filter on the result.
    signals_udf = arrow_udf(
        _count_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    ).asNondeterministic()
    return (
        docs.drop(*SIGNALS)
        .withColumn("text", signals_udf("text"))
        .selectExpr("* EXCEPT (text)", "text.*")
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    results = []
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        words = Words(batch["text"])
        counts = _word_counts(words) | _line_counts(words) | _character_counts(words)
        results.append(
            pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)
        )
    return pa.concat_arrays(results)


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    window_starts, offsets = words.windows(REPEAT_WINDOW)
    text_salt = np.repeat(mix64(np.arange(len(words.counts))), np.diff(offsets))
    window_hashes = (
        rolling_hashes(words.hashes(), REPEAT_WINDOW)[window_starts] ^ text_salt
    )
    order = np.argsort(window_hashes)
    duplicate_idx = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeat_starts = window_starts[
        order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ]
    in_repeat = interval_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": sum_segments(in_repeat, words.offsets),
    }


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    content = words.data.tobytes()
    lines_by_text = [
        list(filter(bytes.strip, content[start:end].split(b"\n")))
        for start, end in pairwise(words.byte_offsets)
    ]
    n_lines = np.array([len(lines) for lines in lines_by_text])
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - [len(set(lines)) for lines in lines_by_text],
    }


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    is_char_start = words.data & 0xC0 != 0x80
    offsets = lengths_to_offsets(sum_segments(is_char_start, words.byte_offsets))
    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    occurrences = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(occurrences)
    counts = {
        "word_chars": np.diff(offsets)
        - sum_segments(~words.in_word, words.byte_offsets)
    }
    for name, predicate in {
        "n_symbols": SYMBOLS.__contains__,
        "n_letters": _is_letter,
        "n_capitals": str.isupper,
    }.items():
        lookup_table = np.zeros(len(occurrences), bool)
        lookup_table[distinct_code_points] = [
            predicate(chr(code_point)) for code_point in distinct_code_points
        ]
        counts[name] = sum_segments(lookup_table.take(code_points), offsets)
    return counts


def _is_letter(character: str) -> bool:
    """Return whether ``character`` is a Unicode letter or mark, since many scripts write vowels as marks."""
    return unicodedata.category(character)[0] in "LM"
