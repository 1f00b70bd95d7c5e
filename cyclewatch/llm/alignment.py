"""Smith-Waterman local alignment of word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start offset in the passage into this many low bits, with the score in the high bits.
_START_BITS = 32


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in ``passage``.

    Only one row of the scoring matrix is kept at a time. The gap penalty is linear, so a running
    maximum applies all gaps along a row at once.
    """
    score_scale = 1 << _START_BITS
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * (GAP * score_scale)
    row = zero_score_row
    best_cell = score_scale - 1
    end = 0
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        max_index = int(row.argmax())
        if row[max_index] >> _START_BITS > best_cell >> _START_BITS:
            best_cell, end = int(row[max_index]), max_index
    return best_cell >> _START_BITS, min(best_cell % score_scale, end), end
