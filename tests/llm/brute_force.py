"""Brute-force reference implementations of the text operators."""

import os
import re
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

Docs = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def encode_text(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def base_signals(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := sliding_windows(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def build_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def find_connected_components(docs: Docs, min_jaccard_pct: int) -> dict[int, int]:
    shingles = {doc_id: build_shingles(text) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and component[left_id] != component[right_id]
            and 100 * min_size >= min_jaccard_pct * max_size
        ):
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if 100 * intersection_size >= min_jaccard_pct * (
                min_size + max_size - intersection_size
            ):
                min_root, max_root = sorted((component[left_id], component[right_id]))
                component = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in component.items()
                }
    return component


def get_remaining_words(docs: Docs, ngram_size: int) -> list[list[str]]:
    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in sliding_windows(split_words(text), ngram_size):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    remaining_words = []
    for doc_id, text in docs:
        words = split_words(text)
        ngrams = sliding_windows(words, ngram_size) if doc_id is not None else []
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if first_doc_by_ngram[ngram] < doc_id
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        remaining_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return remaining_words


def min_bin_count(lengths: Sequence[int], capacity: int) -> int:
    @cache
    def search_min_bins(remaining: tuple[int, ...], bin_loads: tuple[int, ...]) -> int:
        if not remaining:
            return len(bin_loads)
        candidates = [
            (*bin_loads[:i], load + remaining[0], *bin_loads[i + 1 :])
            for i, load in enumerate((*bin_loads, 0))
        ]
        return min(
            search_min_bins(remaining[1:], tuple(sorted(loads)))
            for loads in candidates
            if max(loads) <= capacity
        )

    return search_min_bins(tuple(sorted(lengths, reverse=True)), ())


def alignment_score(item: Sequence[int], passage: Sequence[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1][column - 1] + (
                2 if item_word == passage_word else -1
            )
            scores[row][column] = max(
                0, diagonal, scores[row - 1][column] - 1, scores[row][column - 1] - 1
            )
    return max(map(max, scores))
