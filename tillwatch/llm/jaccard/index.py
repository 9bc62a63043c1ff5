"""An inverted index over set prefixes that generates candidate pairs of families that may contain similar sets.

Each shingle's posting list is split into blocks by set size, and each block is sorted by the shingle's position in
the set. A late position leaves too few shingles for the required overlap, so a probe stops scanning a block at the
first entry that fails the position filter.

Posting lists store families, not sets. A family is keyed by a shingle at least as frequent as any in its prefixes, and
few shingles are very frequent, so even a shingle shared by a third of all documents has a short posting list.

Posting lists are partitioned into enough *buckets* to keep each one small. A task packs its entries for a bucket
into a single row, so Spark sorts only those rows, on a single integer key.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import rebatch_by_group
from tillwatch.llm.jaccard.sets import (
    min_overlap,
    min_similar_size,
    prefix_length,
    min_prefix_overlap,
)
from tillwatch.llm.ragged import (
    contains,
    slices_by_weight,
    concat_ranges,
    run_start_mask,
)
from tillwatch.llm.words import SLICE_BYTES, text_slices
from tillwatch.session import configured
from tillwatch.sinks.scratch import materialize

# Number of blocks or block entries that a task processes at a time.
_CHUNK_SIZE = 1 << 19

# Votes needed to become a candidate. Each hit adds this value divided by the hits required of a similar pair.
_CANDIDATE_VOTE_THRESHOLD = 1 << 20

# Approximate maximum number of entries per bucket. Each bucket is probed in a single batch.
BUCKET_ENTRIES = 1 << 17
_BUCKETS_PER_PARTITION = 32

_ENTRY_DTYPE = np.dtype(
    [("shingle", "<i8"), ("size", "<i4"), ("position", "<i4"), ("family", "<i8")]
)

# Packed rows are large, so Spark's usual row limit per Arrow batch does not effectively bound the batch size.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def find_candidate_family_pairs(
    profiles_df: DataFrame, threshold: Fraction, bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Return materialized candidate pairs (``family`` < ``other_family``) that cover every cross-family link."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in text_slices(batch["entries"])
        )
        for rows in rebatch_by_group(slices, ["bucket"]):
            yield from _probe_posting_lists(
                np.frombuffer(b"".join(rows["entries"].to_numpy(False)), _ENTRY_DTYPE),
                threshold,
            )

    prefixes_df = profiles_df.select("family", "size", "prefix")
    n_buckets = _estimate_bucket_count(profiles_df, threshold, bucket_entries)
    packed_df = prefixes_df.mapInArrow(
        lambda batches: _partition_into_buckets(
            _build_prefix_entries(batches), n_buckets
        ),
        "bucket long, entries binary",
    )
    postings_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    votes_df = postings_df.mapInArrow(
        probe, "family long, other_family long, votes long"
    )
    pairs_df = votes_df.groupBy("family", "other_family").agg(
        F.sum("votes").alias("votes")
    )
    spark = profiles_df.sparkSession
    with configured(
        spark,
        (
            {}
            if spark.conf.get(_BATCH_BYTES_CONF, None)
            else {_BATCH_BYTES_CONF: str(SLICE_BYTES)}
        ),
    ):
        return materialize(
            pairs_df.filter(F.col("votes") >= _CANDIDATE_VOTE_THRESHOLD).drop("votes")
        )


def _estimate_bucket_count(
    profiles_df: DataFrame, threshold: Fraction, bucket_entries: int
) -> int:
    """Estimate the bucket count from set sizes, with a minimum per partition to avoid skew on a small corpus."""
    n_sets, mean_size = profiles_df.agg(F.count("*"), F.ceil(F.avg("size"))).first()
    n_partitions = int(
        profiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        n_sets * prefix_length(mean_size or 0, threshold) // bucket_entries,
        _BUCKETS_PER_PARTITION * n_partitions,
    )


def _build_prefix_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Build an index entry per prefix shingle, merging those of duplicates and near-duplicates before the shuffle."""
    for batch in batches:
        for rows in slices_by_weight(
            batch["prefix"].value_lengths().to_numpy(), _CHUNK_SIZE
        ):
            chunk = batch[rows].drop_null()
            lengths = chunk["prefix"].value_lengths().to_numpy()
            entries = {
                "shingle": chunk["prefix"].flatten(),
                "size": np.repeat(chunk["size"].to_numpy(), lengths),
                "position": concat_ranges(0, lengths).astype(np.int32),
                "family": np.repeat(chunk["family"].to_numpy(), lengths),
            }
            yield _deduplicate_entries(pa.table(entries))


def _partition_into_buckets(
    tables: Iterator[pa.Table], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition each table by shingle, emitting one row of packed ``entries`` per non-empty ``bucket``."""
    for table in filter(len, tables):
        entries = np.rec.fromarrays(table.columns, _ENTRY_DTYPE)
        bucket_ids = entries["shingle"] % n_buckets
        order = bucket_ids.argsort()
        starts = np.flatnonzero(run_start_mask(bucket_ids.take(order)))
        offsets = (np.append(starts, len(order)) * _ENTRY_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.take(order))]
        packed_entries = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        yield pa.record_batch(
            {"bucket": bucket_ids[order[starts]], "entries": packed_entries}
        )


def _deduplicate_entries(entries: pa.Table) -> pa.Table:
    """Keep the entry with the lowest position per family and block, since it passes the most probes."""
    merged = entries.group_by(
        ["shingle", "size", "family"], use_threads=False
    ).aggregate([("position", "min")])
    return merged.rename_columns({"position_min": "position"}).select(
        entries.column_names
    )


def _filter_multi_family_lists(entries: np.ndarray) -> pa.Table:
    """Return the entries of the few posting lists that contain more than one family."""
    order = entries["shingle"].argsort()
    shingles = entries["shingle"].take(order)
    families = entries["family"].take(order)
    filtered = entries[
        order[
            contains(
                shingles[run_start_mask(families) & ~run_start_mask(shingles)], shingles
            )
        ]
    ]
    return pa.table({name: filtered[name] for name in _ENTRY_DTYPE.names})


def _probe_posting_lists(
    postings: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Probe each entry against the preceding entries in its posting list and sum the votes per family pair."""
    entries = _deduplicate_entries(_filter_multi_family_lists(postings)).sort_by(
        [(name, "ascending") for name in _ENTRY_DTYPE.names]
    )
    if not len(entries):
        return
    shingles, sizes, positions, families = (
        column.to_numpy().astype(np.int64) for column in entries.columns
    )

    for probes, hits in candidate_entry_pairs(
        np.cumsum(run_start_mask(shingles)), sizes, positions, threshold
    ):
        is_cross_family = families[probes] != families[hits]
        probes = probes[is_cross_family]
        hits = hits[is_cross_family]
        required_hits = np.minimum(
            min_prefix_overlap(sizes[hits]),
            min_overlap(sizes[probes], sizes[hits], threshold),
        )
        votes = {
            "family": np.minimum(families[probes], families[hits]),
            "other_family": np.maximum(families[probes], families[hits]),
            "votes": -(-_CANDIDATE_VOTE_THRESHOLD // required_hits),
        }
        totals = (
            pa.table(votes)
            .group_by(["family", "other_family"], use_threads=False)
            .aggregate([("votes", "sum")])
        )
        yield from totals.rename_columns({"votes_sum": "votes"}).to_batches()


def candidate_entry_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (entry, earlier entry) index pairs within each posting list that pass the size and position filters.

    Entries must be sorted by list id, size and position. Entries that fail the filters are never scanned.
    """
    is_block_start = run_start_mask(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    first_blocks = (list_ids << 32 | sizes)[block_starts].searchsorted(
        list_ids << 32 | min_similar_size(sizes, threshold)
    )
    block_counts = block_ids - first_blocks + 1
    position_keys = block_ids << 32 | positions

    for entry_slice in slices_by_weight(block_counts, _CHUNK_SIZE):
        probes = np.repeat(
            np.arange(entry_slice.start, entry_slice.stop), block_counts[entry_slice]
        )
        blocks = concat_ranges(first_blocks[entry_slice], block_counts[entry_slice])
        starts = block_starts[blocks]
        min_remaining = (
            min_overlap(sizes[probes], sizes[starts], threshold)
            - min_prefix_overlap(sizes[starts])
            + 1
        )
        ends = np.minimum(
            position_keys.searchsorted(
                (blocks << 32) + sizes[starts] - min_remaining, "right"
            ),
            probes,
        )
        counts = np.where(
            sizes[probes] - positions[probes] >= min_remaining, ends - starts, 0
        )
        for probe_slice in slices_by_weight(counts, _CHUNK_SIZE):
            yield np.repeat(probes[probe_slice], counts[probe_slice]), concat_ranges(
                starts[probe_slice], counts[probe_slice]
            )
