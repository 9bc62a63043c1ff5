"""Tests for the corpus jobs CLI."""

import pytest

from tests.llm.corpora import stored
from tillwatch.llm.__main__ import main


def test_writes_output_and_fails_if_path_exists(spark, small_shop, tmp_path):
    args = [
        "formatted_chats",
        "--source",
        small_shop,
        "--output",
        str(tmp_path / "chats"),
    ]
    main(args)
    chats_df = spark.read.parquet(str(tmp_path / "chats")).filter(
        "startswith(formatted, '<s>')"
    )
    assert chats_df.count() == len(set(stored(small_shop, "conversations", "conv_id")))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)
