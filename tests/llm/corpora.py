"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' output and intermediate columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "hits",
        "secrets",
        "mentions",
        "row",
        "row_key",
        "set",
        "size",
        "score",
        "count",
        "rank",
        "block",
        "group",
    ),
    *(
        "start",
        "length",
        "kind",
        "value",
        "matches",
        "piece",
        "sharding",
        "fingerprint",
        "origin",
        "a.b",
        "a b",
    ),
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return in_order(map(tuple, df.collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def stored(source: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(source, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random lowercase words that contain no digits and may include non-ASCII characters."""
    digit_to_letter = str.maketrans("0123456789", "ogilmnétuж")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(num_words)
    )


def edge_case_documents(long_doc_words: int = 30_000) -> list[tuple]:
    """Return documents with nulls, blanks, duplicate rows and IDs, boundary IDs, unusual whitespace and very long text."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 40)
    null_id_text = random_text(rng, 30)
    return [
        *[
            (-1, None),
            (-2, ""),
            (-3, " \t\r\n\x0b\x0c"),
            (-4, "one"),
            (-5, "ONE"),
            (-6, "a b \x00 \U0001f600"),
        ],
        *[
            (-7, duplicate_text),
            (-7, duplicate_text),
            (-7, random_text(rng, 20)),
            (2**63 - 1, duplicate_text),
            (-(2**63), "﻿..."),
        ],
        *[
            (None, None),
            (None, duplicate_text),
            (None, null_id_text),
            (None, null_id_text),
            (-8, random_text(rng, long_doc_words)),
        ],
    ]
