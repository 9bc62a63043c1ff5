"""Near-duplicate clustering with an exact Jaccard join, based on Wang et al., "Leveraging Set Relations" (VLDB 2017).

1. Deduplicate identical shingle sets and group likely similar sets into families (``sets``).
2. Find candidate family pairs using an index with skippable blocks (``index``).
3. Fetch the texts of those families only and store them in bounded-size bundles, where each member's result is
   derived from the pivot's (``bundles``).
4. Compare bundles pairwise, emitting one row per member rather than per matching pair. These rows carry the link
   counts and are sufficient to compute the connected components.

Each step is materialized to shared storage, so losing an executor only reruns its in-flight tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import rebatch_by_group
from tillwatch.llm.jaccard.bundles import (
    BUNDLE_SCHEMA,
    Bundle,
    split_into_bundles,
    aggregate_links,
    to_arrow,
)
from tillwatch.llm.jaccard.index import find_candidate_family_pairs
from tillwatch.llm.jaccard.sets import profile, shingle_sets
from tillwatch.llm.ragged import run_start_mask
from tillwatch.llm.tables import select_id_and_text, unique_column_name
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.sinks.scratch import materialize_and_clean_up, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Families are split into parts of about BUNDLE_SETS sets. A large set counts once per _SHINGLES_PER_SET shingles.
BUNDLE_SETS = 1024
_SHINGLES_PER_SET = 1024


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    bundle_sets: int = BUNDLE_SETS,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace with A-Z lowercased, and ``width``-word shingles are compared by 64-bit hash.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's
    connected component, including its own) and ``n_links`` (the number of other rows directly linked to it).

    A text shorter than ``width`` words is a single shingle, null or blank texts have no links, and long texts are
    not truncated. Duplicate rows are treated like any other exact copies. Rows with a null id are linked but never
    supply the component id. Other columns are ignored, and empty input returns no rows.
    """
    temp_cols = "row_key", "component"
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: _compute_row_links(docs, width, similarity, bundle_sets).drop(
            *temp_cols
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    If that row has exact duplicates, one copy is kept. Rows without words have no links, so all of them are kept.
    """
    decisions = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _dedup_decisions(
            _compute_row_links(docs, width, similarity, BUNDLE_SETS)
        ),
    )
    key = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(key, _row_key())
    key_col = F.col("row_key").alias(key)
    # The key set grows with the corpus, so use a shuffle hash join. This also avoids sorting the texts.
    deduped = keyed_docs.join(
        decisions.select(key_col).hint("shuffle_hash"), key, "left_anti"
    )
    duplicate_keys = decisions.filter("stays").select(key_col)
    if not duplicate_keys.isEmpty():
        deduped = deduped.union(
            keyed_docs.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def _dedup_decisions(row_links: DataFrame) -> DataFrame:
    """Return the keys of rows to drop, plus those of retained rows with exact duplicates (flagged ``stays``)."""
    key_counts = materialize(
        row_links.filter(F.col("n_links") > 0).groupBy("component", "row_key").count()
    )
    min_keys = key_counts.groupBy("component").agg(F.min("row_key").alias("first"))
    decisions = lookup_join(key_counts, min_keys, ["component"]).withColumn(
        "stays", F.col("row_key") == F.col("first")
    )
    return decisions.filter(~F.col("stays") | (F.col("count") > 1)).select(
        "row_key", "stays"
    )


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes rows with duplicate or null ids by text hash."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("missing"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text"),
    )


def _compute_row_links(
    docs: DataFrame, width: int, similarity: float, bundle_sets: int
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    docs = select_id_and_text(docs)
    threshold = Fraction(similarity).limit_denominator(10**6)
    profiled_docs = docs.select(
        "doc_id",
        _row_key().alias("row_key"),
        profile(docs, width, threshold).alias("set"),
    )
    profiles = materialize(profiled_docs.select("doc_id", "row_key", "set.*"))
    sets = materialize(
        profiles.filter(F.col("size") > 0)
        .groupBy("digest", "family", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    candidates = find_candidate_family_pairs(profiles, threshold)
    bundles = materialize(
        _build_bundles(_parts(sets, candidates, bundle_sets), docs, width, threshold)
    )
    links = materialize(
        _links_in_cliques(bundles).union(
            _links_by_comparison(bundles, candidates, threshold)
        )
    )

    return lookup_join(
        profiles, _assign_components(sets, links), ["digest"], "left"
    ).select(
        "doc_id",
        "row_key",
        "component",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _parts(sets: DataFrame, candidates: DataFrame, bundle_sets: int) -> DataFrame:
    """Hash each set into a ``part`` of its family, dropping sets that have nothing to be compared with."""
    weight = F.greatest(F.col("size") / _SHINGLES_PER_SET, F.lit(1.0))
    members = sets.select("family", weight.alias("weight"))
    candidate_families = candidates.select(
        F.explode(F.array("family", "other_family")), F.lit(0.0)
    )
    families = members.union(candidate_families).groupBy("family")
    families = families.agg(
        F.ceil(F.sum("weight") / bundle_sets).alias("parts"), F.count("*").alias("rows")
    )
    eligible = lookup_join(sets, families.filter(F.col("rows") > 1), ["family"])
    return eligible.select(
        "row_key",
        "family",
        F.pmod(F.xxhash64("set_id"), "parts").alias("part"),
        "set_id",
        "copies",
    )


def _build_bundles(
    parts: DataFrame, docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build the bundles for each part.

    Tight bundles with the same family and pivot share a ``team`` key; each loose bundle gets its own.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduped = (
            batch.filter(run_start_mask(batch["set_id"].to_numpy()))
            for batch in batches
        )
        for group_batch in rebatch_by_group(deduped, ["family", "part"]):
            yield _bundle_parts(
                group_batch.filter(run_start_mask(group_batch["set_id"].to_numpy())),
                width,
                threshold,
            )

    texts = (
        docs.select(_row_key().alias("row_key"), "text")
        .join(parts.hint("shuffle_hash"), "row_key")
        .drop("row_key")
    )
    partitioned = texts.repartition("family", "part").sortWithinPartitions(
        "family", "part", "set_id"
    )
    bundles = partitioned.mapInArrow(
        bundle_partition,
        f"family long, team binary, tight boolean, bundle {BUNDLE_SCHEMA}",
    )
    weight = F.size("bundle.pivot") + F.size("bundle.changes")
    return bundles.withColumn(
        "bundle_id",
        F.struct(weight.alias("weight"), F.col("bundle.set_ids")[0].alias("first")),
    )


def _bundle_parts(
    rows: pa.RecordBatch, width: int, threshold: Fraction
) -> pa.RecordBatch:
    families, parts, set_ids, copies = (
        rows[name].to_numpy() for name in ("family", "part", "set_id", "copies")
    )
    sets = shingle_sets(rows["text"], width)
    records = []
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(families, parts)), len(rows)]
    ):
        members = list(islice(sets, end - start))
        for is_tight, bundle in split_into_bundles(
            set_ids[start:end], copies[start:end], members, threshold
        ):
            team_key = (
                np.append(bundle.pivot, families[start])
                if is_tight
                else bundle.set_ids[:1]
            )
            records.append(
                (families[start], xxhash.xxh3_128_digest(team_key), is_tight, bundle)
            )
    *metadata, bundles = zip(*records)
    return pa.record_batch(
        [*map(pa.array, metadata), to_arrow(bundles)],
        ["family", "team", "tight", "bundle"],
    )


def _links_in_cliques(bundles: DataFrame) -> DataFrame:
    """Count links within each tight ``team``. Its members form a clique, so no pairwise comparison is needed."""
    members = bundles.filter("tight").select(
        "team",
        F.inline(F.arrays_zip("bundle.set_ids", "bundle.copies")).alias(
            "set_id", "copies"
        ),
    )
    cliques = members.groupBy("team").agg(
        F.sum("copies").alias("documents"), F.min("set_id").alias("reaches")
    )
    link_count = (F.col("documents") - F.col("copies")).alias("links")
    return (
        lookup_join(members, cliques, ["team"])
        .select("set_id", link_count, "reaches")
        .filter(F.col("links") > 0)
    )


def _links_by_comparison(
    bundles: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    def compare_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((0, 3), np.int64)]
            for pair in zip(batch["bundle"], batch["other_bundle"]):
                left, right = map(Bundle.from_arrow, pair)
                links.append(
                    aggregate_links(
                        left,
                        left if left.set_ids[0] == right.set_ids[0] else right,
                        threshold,
                    )
                )
            yield pa.record_batch(
                list(np.concatenate(links).T), ["set_id", "links", "reaches"]
            )

    payloads = bundles.select("bundle_id", "bundle")
    pairs = (
        _bundle_pairs(bundles, candidates)
        .join(payloads, "bundle_id")
        .join(_with_other_prefix(payloads), "other_bundle_id")
    )
    return pairs.select("bundle", "other_bundle").mapInArrow(
        compare_bundles, "set_id long, links long, reaches long"
    )


def _bundle_pairs(bundles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair bundles across candidate families and across teams within a family, and each loose bundle with itself."""
    metadata = bundles.drop("bundle")
    other_teams = _with_other_prefix(metadata.select("family", "team").distinct())
    probes = metadata.join(candidates, "family").unionByName(
        metadata.withColumn("other_family", F.col("family"))
    )
    needs_comparison = (
        (F.col("family") != F.col("other_family"))
        | (F.col("team") < F.col("other_team"))
        | ((F.col("team") == F.col("other_team")) & ~F.col("tight"))
    )
    bundle_team_pairs = lookup_join(probes, other_teams, ["other_family"]).filter(
        needs_comparison
    )
    pairs = bundle_team_pairs.join(
        _with_other_prefix(metadata.select("team", "bundle_id")), "other_team"
    )
    id_cols = "bundle_id", "other_bundle_id"
    # Bundle ids sort by weight. Put the smaller bundle first, since it is replicated for each of its pairs.
    return pairs.select(F.least(*id_cols), F.greatest(*id_cols)).toDF(*id_cols)


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``component``, ``component_id`` and ``n_links`` for each set whose documents have at least one link."""
    components = connected_components(
        links.select(F.col("set_id").alias("a"), F.col("reaches").alias("b"))
    )
    totals = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = sets.join(
        totals.join(components.withColumnRenamed("node", "set_id"), "set_id"),
        "set_id",
        "left",
    ).select(
        "digest",
        "first_id",
        F.coalesce("component", "set_id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked = materialize(joined.filter(F.col("n_links") > 0))
    return lookup_join(
        linked,
        linked.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
