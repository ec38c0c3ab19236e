"""Tests that materialized intermediate results are cleaned up once no longer needed."""

import pytest

from reviewlens.execution import is_materialized, materialize, run_with_cleanup
from reviewlens.files import glob_paths


def test_cleanup_keeps_only_result_and_previously_materialized_data(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def step():
        doubled_df = materialize(input_df.union(input_df))
        intermediate_files.extend(doubled_df.inputFiles())
        return materialize(doubled_df.filter("id > 0"))

    result_df = run_with_cleanup(step)
    assert (input_df.count(), result_df.count()) == (3, 4) and is_materialized(input_df)
    assert intermediate_files and not any(
        glob_paths(spark, path) for path in intermediate_files
    )


def test_rejects_unmaterialized_result(spark):
    with pytest.raises(ValueError, match="must be stored"):
        run_with_cleanup(lambda: materialize(spark.range(3)).filter("id > 0"))
