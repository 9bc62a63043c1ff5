"""Queries that take a session and a source, and run each operator on its full table with production settings.

Where an operator returns texts, ids or spans, the report summarizes them as counts and digests that are easy to
store and to compare between runs.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.chat import INSTRUCT, parse_turns, render_chats
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.expressions import span_texts
from tillwatch.llm.jaccard.join import jaccard_join
from tillwatch.llm.licenses.scan import scan_licenses
from tillwatch.llm.packing import pack_pieces, token_pieces
from tillwatch.llm.privacy.surrogates import replace_personal_data
from tillwatch.llm.quality.classifier import score_quality, train_quality_model
from tillwatch.llm.secret_scan import ENTROPY, RULES, scan_secrets
from tillwatch.llm.sharding import assign_shards, duplicate_group_key, stored_size
from tillwatch.llm.tables import select_id_and_text, read_corpus_table
from tillwatch.llm.tokens import tokenizer_file
from tillwatch.llm.top_k import quantize_vectors, top_k_search

TOKENIZER = "word_bpe_49k.json"
SHARDS = 24

# Spark redacts the values of settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.tillwatch.surrogate.secret"
_TEST_KEY = "for trials only"


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors_df = quantize_vectors(
        read_corpus_table(spark, source, "embeddings"), scale=1024
    )
    return top_k_search(vectors_df.filter(F.col("vec_id") % 100 == 0), vectors_df, k=10)


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace each document's personal data with surrogates, and report the replacement spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _TEST_KEY)
    if key == _TEST_KEY:
        logging.getLogger(__name__).warning(
            "Set %s, or others can recompute the surrogates.", SURROGATE_KEY_SETTING
        )
    replaced_df = replace_personal_data(
        select_id_and_text(read_corpus_table(spark, source, "documents")), key.encode()
    )
    return replaced_df.select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_replaced"),
        _format_spans(F.col("replacements")).alias("spans"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the quality model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a quality model trained without the holdout labels."""
    docs = read_corpus_table(spark, source, "documents")
    scored_df = score_quality(
        docs, train_quality_model(docs, training_labels(spark, source))
    )
    return scored_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation as one training text, with the spans that count towards the loss."""
    return render_chats(read_corpus_table(spark, source, "conversations"))


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Render conversations, then hash the turns and loss-span text parsed back from the rendered output."""
    formatted = F.col("formatted")
    loss_texts = F.transform(
        span_texts(formatted, F.col("loss_spans")),
        lambda text: INSTRUCT.unescaped(text),
    )
    chats_df = render_chats(turns_df, INSTRUCT)
    chats_df = chats_df.withColumns(
        {
            "turns": parse_turns(formatted, INSTRUCT),
            "learned": F.array_join(loss_texts, ""),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return chats_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )


def near_copy_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, source, "documents"), width=4, similarity=0.85
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, and report each one's shard, slot, size and checksum."""
    text = F.col("text")
    entries_df = select_id_and_text(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        stored_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        duplicate_group_key(text).alias("copies"),
    )
    return assign_shards(
        entries_df, SHARDS, F.col("size"), F.col("copies"), F.col("doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matched items, and a contamination flag."""
    docs, benchmark_df = (
        read_corpus_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret count per rule, a digest of the rule matches, and the spans of all findings."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        F.sha2(
            _format_spans(F.filter("secrets", lambda span: span["kind"] != ENTROPY)),
            256,
        ).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def packing_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and report each piece's position and token id checksum."""
    pieces_df = token_pieces(
        read_corpus_table(spark, source, "documents"), tokenizer_file(TOKENIZER)
    )
    return pack_pieces(
        pieces_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's primary license and its coverage, and every match as license:start:end:coverage."""

    def format_match(match: Column) -> Column:
        return F.concat_ws(
            ":",
            match["license"],
            match["start"],
            match["end"],
            F.round(match["coverage"], 3),
        )

    return scan_licenses(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "license",
        "coverage",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.transform("matches", format_match), ",").alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as a deduplicated, comma-separated list of kind:start:end."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(F.array_distinct(formatted), ",")
