"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the location of the auxiliary tables.
All stages except the last preserve the input schema, including extra columns. See the operators' docstrings for
how nulls, empty texts and duplicate rows are handled; empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import decontaminate
from tillwatch.llm.jaccard.join import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality.classifier import filter_by_quality, train_quality_model
from tillwatch.llm.queries import TOKENIZER, training_labels
from tillwatch.llm.secret_scan import redact_secrets
from tillwatch.llm.tables import read_corpus_table
from tillwatch.llm.tokens import tokenizer_file
from tillwatch.session import build_session
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. The model is trained on the source table that the labels reference."""
    model = train_quality_model(
        read_corpus_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return filter_by_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the matching spans from the rest."""
    return _rewrite_and_update_lengths(
        docs,
        partial(decontaminate, benchmark=read_corpus_table(spark, sf_dir, "benchmark")),
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker, without dropping any documents."""
    return _rewrite_and_update_lengths(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and its position in a 2048-token sequence."""
    return pack_documents(docs, tokenizer_file(TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _rewrite_and_update_lengths(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and adjust ``n_chars``, if present, by the change in each text's length."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    transformed_df = transform(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return transformed_df.withColumn("n_chars", F.col("n_chars") + text_length)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory.

    Each output is deleted once the next one is written, so at most two stage outputs are stored at a time.
    """
    return _run_stages(
        spark,
        sf_dir,
        len(STAGES),
        lambda _, build: materialize_and_clean_up(spark, build),
    )


def run_with_checkpoints(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each output to ``<target>/<stage>/attempt=<n>`` and never delete it.

    A rerun resumes after the last completed stage, so use a new target if the corpus has changed.
    """
    return _run_stages(
        spark,
        sf_dir,
        len(STAGES),
        lambda name, build: _load_or_build(Folder(spark, target) / name, build),
    )


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    num_stages: int,
    materialize: Callable[[str, Callable[[], DataFrame]], DataFrame],
) -> DataFrame:
    """Return the output of the first ``num_stages`` stages.

    Upstream stages run only if ``materialize`` invokes its build callback.
    """
    if num_stages == 0:
        return read_corpus_table(spark, sf_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    return materialize(
        name,
        lambda: stage(
            spark, _run_stages(spark, sf_dir, num_stages - 1, materialize), sf_dir
        ),
    )


def _load_or_build(folder: Folder, build: Callable[[], DataFrame]) -> DataFrame:
    """Load the latest attempt if it is complete; otherwise build, write and load a new attempt."""
    latest_attempt = max(folder.numbers("attempt"), default=0)
    attempt_dir = folder / f"attempt={latest_attempt}"
    if not attempt_dir.is_complete():
        attempt_dir = folder / f"attempt={latest_attempt + 1}"
        build().write.parquet(attempt_dir.path)
        attempt_dir.mark_complete()
    return folder.spark.read.parquet(attempt_dir.path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="a folder of tables, or catalog://<database>"
    )
    parser.add_argument(
        "--target",
        required=True,
        help="a folder for each stage's result; a rerun resumes from it",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(
        "tillwatch corpus pipeline"
    )
    run_with_checkpoints(spark, args.source, args.target).agg(
        F.count_if(F.col("start") == 0).alias("documents"),
        F.sum("length").alias("tokens"),
        (F.max("sequence_id") + 1).alias("sequences"),
    ).show()


if __name__ == "__main__":
    main()
