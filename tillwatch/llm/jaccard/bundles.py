"""Bundles: similar sets delta-encoded as one pivot set plus a small delta per member.

Only the pivot's overlaps are computed in full. Each member's overlaps are derived from those by applying its delta.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillwatch.llm.jaccard.sets import min_overlap
from tillwatch.llm.ragged import (
    lengths_to_offsets,
    contains,
    parent_indices,
    run_start_mask,
    sorted_distinct,
)

BUNDLE_SCHEMA = "struct<set_ids:array<long>,copies:array<long>,pivot:array<long>,changes:array<long>,n_changes:array<long>>"

# Shingles changed in both bundles are processed in matrix multiplications of at most this many columns.
_MAX_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Bundle:
    """Each member has ``n_changes`` consecutive ``changes``: removals if they are in the pivot, otherwise additions."""

    set_ids: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    n_changes: np.ndarray

    @classmethod
    def from_arrow(cls, scalar: pa.StructScalar) -> "Bundle":
        return cls(
            **{name: values.values.to_numpy() for name, values in scalar.items()}
        )

    def signs(self) -> np.ndarray:
        return np.where(contains(self.pivot, self.changes), -1, 1)

    def gains(self, mask: np.ndarray | bool = True) -> np.ndarray:
        """Return additions minus removals for each member, counting only the changes selected by ``mask``."""
        return np.diff(
            lengths_to_offsets(self.signs() * mask)[lengths_to_offsets(self.n_changes)]
        )

    def sizes(self) -> np.ndarray:
        return len(self.pivot) + self.gains()


def to_arrow(bundles: Sequence[Bundle]) -> pa.StructArray:
    columns = {
        field.name: [getattr(bundle, field.name) for bundle in bundles]
        for field in fields(Bundle)
    }
    return pa.record_batch(columns).to_struct_array()


def split_into_bundles(
    set_ids: np.ndarray,
    copies: np.ndarray,
    sets: Sequence[np.ndarray],
    threshold: Fraction,
) -> Iterator[tuple[bool, Bundle]]:
    """Split sets into a tight and a loose bundle, using the shingles found in a majority of them as the pivot.

    Two members share at least the pivot minus the removals of both. At threshold t that is sufficient whenever
    removed + t * added, summed over both, is at most (1 - t) * pivot size. Members that use at most half of
    this budget are *tight*: all tight members of one pivot are linked without pairwise comparison.
    """
    shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
    pivot = shingles[2 * frequencies > len(sets)]
    changes = [np.setxor1d(pivot, member, assume_unique=True) for member in sets]
    n_changes = np.array([len(delta) for delta in changes])
    n_added = (n_changes + np.array([len(member) for member in sets]) - len(pivot)) // 2
    budget_used = (
        n_changes - n_added
    ) * threshold.denominator + n_added * threshold.numerator
    is_tight = 2 * budget_used <= (threshold.denominator - threshold.numerator) * len(
        pivot
    )
    for tight in (True, False):
        members = np.flatnonzero(is_tight == tight)
        if len(members):
            member_changes = np.concatenate([changes[member] for member in members])
            yield tight, Bundle(
                set_ids[members],
                copies[members],
                pivot,
                member_changes,
                n_changes[members],
            )


def intersection_sizes(left: Bundle, right: Bundle) -> np.ndarray:
    """Compute pairwise intersection sizes between the members of two bundles, or between distinct members of one."""
    pivot_overlaps = contains(left.pivot, right.pivot).sum() + right.gains(
        contains(left.pivot, right.changes)
    )
    overlaps = pivot_overlaps + left.gains(contains(right.pivot, left.changes))[:, None]

    # Deltas were only compared with the other side's pivot, so correct for shingles that both members changed.
    left_changes = np.sort(left.changes)
    in_both = (
        ~run_start_mask(left_changes)
        if left is right
        else contains(np.sort(right.changes), left_changes)
    )
    shingles = sorted_distinct(left_changes[in_both])
    for left_deltas, right_deltas in zip(
        _delta_matrices(left, shingles), _delta_matrices(right, shingles)
    ):
        overlaps += (left_deltas @ right_deltas.T).astype(np.int64)
    return overlaps


def _delta_matrices(bundle: Bundle, shingles: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a member-by-shingle matrix for each chunk of shingles, with 1 for an addition and -1 for a removal."""
    mask = contains(shingles, bundle.changes)
    members = parent_indices(bundle.n_changes)[mask]
    signs = bundle.signs()[mask]
    chunk_ids, columns = np.divmod(
        shingles.searchsorted(bundle.changes[mask]), _MAX_MATRIX_COLUMNS
    )
    for chunk_id, start in enumerate(range(0, len(shingles), _MAX_MATRIX_COLUMNS)):
        matrix = np.zeros(
            (len(bundle.set_ids), min(_MAX_MATRIX_COLUMNS, len(shingles) - start)),
            np.float32,
        )
        in_chunk = chunk_ids == chunk_id
        matrix[members[in_chunk], columns[in_chunk]] = signs[in_chunk]
        yield matrix


def aggregate_links(left: Bundle, right: Bundle, threshold: Fraction) -> np.ndarray:
    """Aggregate the similarity links between two bundles, or within one, without emitting individual pairs.

    Returns one row per linked member: its id, the number of documents it links to, and the smallest id in its
    connected component over these links.
    """
    adjacency = intersection_sizes(left, right) >= min_overlap(
        left.sizes()[:, None], right.sizes(), threshold
    )
    if left is right:
        np.fill_diagonal(adjacency, True)
    left_labels = left.set_ids
    right_labels = right.set_ids
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], right_labels).min(axis=0),
        )
        new_left_labels = np.minimum(
            left_labels,
            np.where(adjacency, right_labels, left_labels[:, None]).min(axis=1),
        )
        if np.array_equal(new_left_labels, left_labels):
            break
        left_labels = new_left_labels

    if left is right:
        rows = np.column_stack(
            (left.set_ids, adjacency @ left.copies - left.copies, left_labels)
        )
    else:
        sides = (left.set_ids, adjacency @ right.copies, left_labels), (
            right.set_ids,
            left.copies @ adjacency,
            right_labels,
        )
        rows = np.concatenate([np.column_stack(side) for side in sides])
    return rows[rows[:, 1] > 0]
