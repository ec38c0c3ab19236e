"""Tests that the CLI runs a corpus job and writes its complete output."""

import pytest

from reviewlens.llm.__main__ import main
from reviewlens.llm.corpus import read_table


@pytest.mark.parametrize(
    "job, table, key",
    [
        ("shard_documents", "documents", "doc_id"),
        ("formatted_chats", "conversations", "conv_id"),
    ],
)
def test_output_row_count_matches_distinct_input_keys(
    spark, sample_dir, out_dir, job, table, key
):
    main([job, "--input", sample_dir, "--output", out_dir])
    input_keys = read_table(spark, sample_dir, table).select(key).distinct()
    assert spark.read.parquet(out_dir).count() == input_keys.count() > 0
