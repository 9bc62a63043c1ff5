"""Banded Smith-Waterman local alignment of two word sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MATCH, _MISMATCH, _GAP = 3, -2, -1


class Alignment(NamedTuple):
    """A scored local alignment.

    ``pairs`` has one (template position, text position) row per matched word. Both columns are ascending.
    """

    score: int
    pairs: np.ndarray

    @property
    def matched(self) -> int:
        return len(self.pairs)

    @property
    def first(self) -> int:
        return int(self.pairs[0, 1]) if self.matched else 0

    @property
    def last(self) -> int:
        return int(self.pairs[-1, 1]) if self.matched else -1

    def stretches(self, max_gap: int) -> list[slice]:
        """Return slices of the text from ``first`` to ``last``, excluding gaps longer than ``max_gap`` words."""
        positions = self.pairs[:, 1]
        runs = np.split(positions, np.flatnonzero(np.diff(positions) - 1 > max_gap) + 1)
        return [slice(run[0], run[-1] + 1) for run in runs]


def align_in_band(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Return the best alignment where template word ``i`` can only match text words ``i + low`` to ``i + high``."""
    positions = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = np.arange(high - low + 1) * _GAP

    # Each column represents one diagonal. The first row and the last column are zero padding.
    scores = np.zeros((len(template) + 1, high - low + 2), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    best_score, pairs = int(scores[row, column]), []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                pairs.append((row, positions[row, column]))
        elif scores[row, column] == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best_score, np.array(pairs[::-1], np.int64).reshape(-1, 2))


def chain_alignments(segments: list[Alignment], gap_cap: int) -> list[Alignment]:
    """Return the best chain ending at each aligned segment, if it scores higher than the segment alone.

    All segments must come from the same template and text. Each gap is penalized for at most ``gap_cap`` words.
    """
    best_chains: list[tuple[Alignment, Alignment]] = []
    for segment in sorted(segments, key=lambda segment: segment.first):
        best = segment
        for prev, chain in reversed(best_chains):
            overlap = (
                len(np.intersect1d(prev.pairs[:, 0], segment.pairs[:, 0]))
                if prev.last < segment.first
                else 0
            )
            # A segment that mostly repeats the same template words belongs to the template's next occurrence.
            if 2 * overlap > segment.matched:
                break
            if 2 * overlap <= prev.matched:
                best = max(
                    [best, *_merge_alignments(chain.pairs, segment.pairs, gap_cap)],
                    key=lambda x: x.score,
                )
        best_chains.append((segment, best))
    return [chain for segment, chain in best_chains if chain is not segment]


def _merge_alignments(
    left: np.ndarray, right: np.ndarray, gap_cap: int
) -> Iterator[Alignment]:
    """Yield concatenations of two runs of matched pairs, trimming each side in turn to resolve any overlap."""
    for head, tail in (left, right[(right > left[-1]).all(1)]), (
        left[(left < right[0]).all(1)],
        right,
    ):
        if len(head) and len(tail):
            pairs = np.concatenate((head, tail))
            gap_words = np.minimum(np.diff(pairs, axis=0) - 1, gap_cap).sum()
            yield Alignment(int(_MATCH * len(pairs) + _GAP * gap_words), pairs)
