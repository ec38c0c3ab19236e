"""Tests that every job with reference SQL returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from reviewlens.jobs import JOBS
from tests.support.catalogue import read_documented_columns, get_reference_sql
from tests.support.comparing import assert_matches_sql
from tests.support.tables import Inputs


def compare(name: str, spark: SparkSession, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    assert result_df.columns == read_documented_columns()[name]


@pytest.fixture(scope="module")
def cases(
    spark, sample_dir, awkward_dir, tmp_path_factory
) -> dict[str, tuple[SparkSession, str]]:
    """Return the session and input directory for each dataset.

    The edge-case dataset runs with automatic broadcast joins disabled and a non-UTC time zone.
    """
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return {
        "sample": (spark, sample_dir),
        "awkward": (edge_case_session, awkward_dir),
        "empty": (spark, Inputs(tmp_path_factory.mktemp("empty")).path),
    }


@pytest.fixture(
    scope="module", params=[name for name in JOBS if get_reference_sql(name)]
)
def comparisons(request, cases) -> Iterator[dict[str, Future]]:
    """Run one job's comparisons concurrently, since small tables leave most cores idle."""
    with ThreadPoolExecutor() as pool:
        yield {
            dataset: pool.submit(compare, request.param, *case)
            for dataset, case in cases.items()
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
