"""Encode texts with a byte-level BPE tokenizer, encoding each distinct word only once."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cyclewatch.llm.batches import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
)
from cyclewatch.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger batches have a smaller proportion of distinct words to look up.
ENCODE_BYTES = 1 << 21

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_IDS = 8 * _MAX_CACHED_WORDS
_WORDS_PER_CALL = 256
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Words the pre-tokenizer never splits: Latin, Greek and Cyrillic letters with an optional leading space.
_UNSPLIT_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# The vocabulary maps visible Latin-1 bytes to their own characters, and all other bytes to code points from 256 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class Encoder:
    """Caching encoder that produces the same ids as the tokenizer with ``add_special_tokens=False``.

    A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the
    splits. Texts are therefore split wherever that regex is guaranteed to split, and the token ids
    of the resulting words are stored in a bounded cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_at_word_boundaries(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int64
        )
        self._words = pa.array([], pa.string())
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the offsets of the texts."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_strings(texts)
        boundaries = self._cuts(data, text_offsets)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        slots = self._slots_of(words.dictionary)
        starts = self._offsets[slots]
        indices = words.indices.to_numpy()
        lengths = (self._offsets[slots + 1] - starts).take(indices)
        ids = self._ids.take(concat_ranges(starts.take(indices), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word boundaries: where whitespace begins or ASCII letters end, but never inside an added token."""
        is_whitespace = is_space(data)
        lowercase = data | 0x20
        is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
            is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        )
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
        is_boundary[
            multibyte_ends[np.isin(data[multibyte_ends - 1], _UNICODE_SPACE_BYTES)] + 1
        ] = False
        content = data.tobytes()
        for token in self._added:
            position = -1
            while (position := content.find(token, position + 1)) >= 0:
                is_boundary[position + 1 : position + len(token)] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _slots_of(self, distinct_words: pa.StringArray) -> np.ndarray:
        while len(self._words) > _MAX_CACHED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget_rare_words()
        word_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        slots = np.full(len(distinct_words), -1)
        hit_slots = np.flatnonzero(word_indices >= 0)
        slots[word_indices[hit_slots]] = hit_slots
        self._uses[hit_slots] += 1
        misses = np.flatnonzero(slots < 0)
        is_unsplit = pc.match_substring_regex(
            distinct_words.take(misses), _UNSPLIT_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_unsplit], self._merge),
            (misses[~is_unsplit], self._split_and_merge),
        ):
            slots[indices] = np.arange(len(indices)) + len(self._words)
            words = distinct_words.take(indices)
            self._remember(words, encode(words))
        return slots

    def _merge(self, words: pa.StringArray) -> np.ndarray:
        """Pass words directly to the BPE model; pre-tokenization would take twice as long as the merges."""
        data, offsets = flatten_strings(words)
        mapped_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = [
            token.id
            for start, end in pairwise(offsets.tolist())
            for token in tokenize(mapped_text[start:end])
        ]
        return np.array(ids, "<u4")

    def _split_and_merge(self, words: pa.StringArray) -> np.ndarray:
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        return np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), "<u4"
        )

    def _remember(self, words: pa.StringArray, ids: np.ndarray) -> None:
        """Add words to the cache, using cumulative token byte lengths to find where each word's ids end."""
        ends = (
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), flatten_strings(words)[1][1:]
            )
            + 1
        )
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.concatenate([self._uses, np.ones(len(words), np.int64)])
        self._offsets = np.concatenate([self._offsets, ends + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])

    def _forget_rare_words(self) -> None:
        """Evict all but the most used third of the cache, and halve the usage counts so stale words age out."""
        retained_slots = np.sort(np.argsort(-self._uses)[: len(self._uses) // 3])
        lengths = np.diff(self._offsets)[retained_slots]
        self._words, self._uses = (
            self._words.take(retained_slots),
            self._uses[retained_slots] // 2,
        )
        self._ids, self._offsets = self._ids.take(
            concat_ranges(self._offsets[retained_slots], lengths)
        ), lengths_to_offsets(lengths)


def distribute_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer definition and return a function that tasks call to get their encoder.

    The file defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Workers retain broadcast values
    between tasks, so the encoder and its cache are reused.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_word_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    added_tokens_are_plain = all(
        token["content"].isascii()
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        model.get("type") == "BPE"
        and is_byte_level
        and added_tokens_are_plain
        and not (has_word_markers or alters_text)
    )
