"""Helpers for building input tables, overriding Spark config and injecting write failures."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.schemas import INPUT_SCHEMAS
from reviewlens.session import create_local_dataframe
from reviewlens.sources.formats import FileFormat


class Inputs:
    """A directory of initially empty input tables."""

    def __init__(self, data_dir: Path) -> None:
        self.path = str(data_dir)
        self.land(**dict.fromkeys(INPUT_SCHEMAS, ()))

    def land(self, **tables: Sequence[Sequence]) -> str:
        """Append one file to each named table, null-padding short rows, and return the directory."""
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            records = [dict(zip(INPUT_SCHEMAS[name].names, row)) for row in rows]
            table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))
            pq.write_table(
                table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
        return self.path


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_local_dataframe(spark, StructType.fromDDL(schema), rows)


def make_comments_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a reviews DataFrame with only a zero-based ``id`` and a comment."""
    return make_dataframe(
        spark, "id BIGINT, commentaire STRING", list(enumerate(texts))
    )


def make_search_body(*place_ids: str, name: str = "Agence") -> str:
    """Build a search response body with one result per place ID."""
    return json.dumps(
        {"results": [{"place_id": place_id, "name": name} for place_id in place_ids]}
    )


def make_lookup_body(*texts: str) -> str:
    """Build a lookup response body with one five-star review per text."""
    reviews = [
        {"author_name": "a", "rating": 5, "text": text, "time": 0} for text in texts
    ]
    return json.dumps({"result": {"name": "Agence", "reviews": reviews}})


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_while_writing(table: str, finished: bool = False) -> Iterator[None]:
    """Inject a failure into the write to ``table`` and expect the block to raise.

    The data files are always written; the success marker is written only if ``finished`` is true.
    """
    original_write = FileFormat.write

    def failing_write(
        self: FileFormat, df: DataFrame, path: str, by: str | None = None
    ) -> None:
        if f"/{table}/" not in path:
            return original_write(self, df, path, by)
        marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": finished}
        df.write.save(path, self.source, "append", by, **self.options, **marker_options)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(FileFormat, "write", failing_write)
        yield
