"""Assign a unique surrogate to every entity in a corpus and rewrite the documents that mention them."""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.privacy.drawing import generate_surrogate, format_like_mention
from tillwatch.llm.privacy.entities import MENTION_PREFILTER, find_mentions
from tillwatch.llm.tables import unique_column_name
from tillwatch.llm.words import make_text_udf
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.sinks.scratch import materialize

# Number of surrogates proposed per entity in the first pass. It doubles on each later pass, up to the maximum.
_INITIAL_PROPOSALS = 3
_MAX_PROPOSALS = 48

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_MENTIONS_SCHEMA = "array<struct<start:int,end:int,kind:string,value:string>>"
_REPLACEMENTS_SCHEMA = "array<struct<start:int,end:int,kind:string>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data (PII) in ``text`` with realistic surrogates.

    Covers names, dates of birth, streets and their postcodes, email, IP and MAC addresses, IBANs, and phone,
    card and social security numbers.

    Each entity gets one unique surrogate across the corpus, and no surrogate equals a value detected anywhere
    in it. The result is deterministic for a given key and corpus. The ``replacements`` column lists the
    ``start``, exclusive ``end`` and ``kind`` of each surrogate in the new text, with offsets in code points.

    All rows and columns are preserved, including duplicate rows, but an existing ``replacements`` column is
    overwritten. Null, empty and PII-free texts are unchanged, and long texts are scanned in full. Empty input
    returns no rows. Only documents with mentions are materialized and shuffled; their raw PII remains in the
    shared scratch directory until the job ends.
    """
    docs = docs.drop("replacements")
    row_id_col = unique_column_name(docs, "row")
    mentions_col = unique_column_name(docs, "mentions")
    scanned = docs.withColumn(
        mentions_col,
        make_text_udf(_extract_mentions, _MENTIONS_SCHEMA)(
            F.col("text").cast("string")
        ),
    )
    pii_docs = materialize(
        scanned.filter(F.size(mentions_col) > 0).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    mentions = pii_docs.select(row_id_col, F.inline(mentions_col))
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)
    edits = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "surrogate"))
    ).alias(mentions_col)
    edits = (
        lookup_join(mentions, surrogates, ["kind", "value"])
        .groupBy(row_id_col)
        .agg(edits)
    )
    rewrite_udf = make_text_udf(
        _apply_replacements, f"struct<text:string,replacements:{_REPLACEMENTS_SCHEMA}>"
    )
    rewritten = (
        pii_docs.drop(mentions_col)
        .join(edits, row_id_col)
        .withColumn(
            mentions_col, rewrite_udf(F.col("text").cast("string"), mentions_col)
        )
    )
    rewritten = rewritten.withColumns(
        {name: F.col(mentions_col)[name] for name in ("text", "replacements")}
    ).drop(row_id_col, mentions_col)
    unchanged = (
        scanned.filter(F.size(mentions_col) == 0)
        .drop(mentions_col)
        .withColumn("replacements", F.array().cast(_REPLACEMENTS_SCHEMA))
    )
    return unchanged.union(rewritten)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that doesn't collide with any input value.

    Each pass proposes several surrogates per unassigned entity. Proposals matching a real value or an assigned
    surrogate are rejected, conflicts resolve to the earliest attempt, and each entity gets its first remaining proposal.
    """
    entities = unassigned = materialize(entities.select("kind", "value").distinct())
    assigned_dfs, attempts = [], range(0)
    for iteration in count():
        attempts = range(
            attempts.stop,
            attempts.stop + min(_INITIAL_PROPOSALS << iteration, _MAX_PROPOSALS),
        )
        proposals = unassigned.withColumn(
            "drawn", _make_proposal_udf(key, attempts)("value", "kind")
        )
        proposals = proposals.select(
            "kind", "value", F.posexplode("drawn").alias("attempt", "surrogate")
        )
        reserved = union_by_name(
            entities.select(F.col("value").alias("surrogate")),
            *(df.select("surrogate") for df in assigned_dfs),
        )
        candidates = union_by_name(proposals, reserved.withColumn("attempt", F.lit(-1)))
        earliest = candidates.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "kind", "value")).alias("bid")
        )
        accepted = earliest.select("surrogate", "bid.*").filter(F.col("attempt") >= 0)
        assignments = (
            union_by_name(unassigned, accepted)
            .groupBy("kind", "value")
            .agg(F.min_by("surrogate", "attempt").alias("surrogate"))
        )
        assignments = materialize(assignments)
        assigned_dfs.append(assignments.filter(F.col("surrogate").isNotNull()))
        unassigned = assignments.filter(F.col("surrogate").isNull()).drop("surrogate")
        if unassigned.isEmpty():
            return union_by_name(*assigned_dfs)


def _make_proposal_udf(key: bytes, attempts: range) -> Callable[..., Column]:
    def generate_proposals(values: pa.Array, kinds: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [
                [generate_surrogate(key, *entity, attempt) for attempt in attempts]
                for entity in entities
            ]
        )

    return make_text_udf(generate_proposals, "array<string>")


def _extract_mentions(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, MENTION_PREFILTER).to_pylist()
    mentions = [
        find_mentions(texts[i].as_py()) if is_candidate else []
        for i, is_candidate in enumerate(candidate_mask)
    ]
    return pa.array(
        mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
    )


def _apply_replacements(texts: pa.Array, edits: pa.Array) -> pa.Array:
    results = []
    for text, doc_edits in zip(texts.to_pylist(), edits.to_pylist()):
        segments = []
        replacements = []
        cursor = 0
        shift = 0
        for start, end, kind, surrogate in map(dict.values, doc_edits):
            formatted = format_like_mention(text[start:end], kind, surrogate)
            segments += [text[cursor:start], formatted]
            replacements.append((start + shift, start + shift + len(formatted), kind))
            cursor = end
            shift = shift + len(formatted) - (end - start)
        results.append(("".join(segments) + text[cursor:], replacements))
    return pa.array(
        results,
        pa.struct(
            [("text", pa.string()), ("replacements", pa.list_(pa.struct(_SPAN_FIELDS)))]
        ),
    )
