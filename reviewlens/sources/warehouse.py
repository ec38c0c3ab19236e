"""Storage and catalog registration for a job's output tables."""

import hashlib
import logging
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens import files
from reviewlens.session import create_local_dataframe
from reviewlens.sources.formats import PARQUET, FileFormat
from reviewlens.sources.tables import Table

log = logging.getLogger(__name__)


class Warehouse:
    """A directory of tables and the catalog database in which they are published.

    ``location`` defaults to a new directory under ``spark.checkpoint.dir``. ``database`` defaults
    to a name derived from the location, which avoids name collisions between warehouses.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or files.new_scratch_path(spark, "output")
        )
        if location is None:
            log.info("no output location was given; writing to %s", self.location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"reviewlens_{digest[:12]}"

    def path(self, name: str) -> str:
        """Return the path of the named table, model or stream checkpoint."""
        return f"{self.location}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
    ) -> Table:
        """Return a table, which may not exist yet. A given schema is enforced on every write."""
        return Table(self.spark, self.path(name), schema, file_format)

    def published(
        self, name: str, schema: StructType, initial_df: DataFrame | None = None
    ) -> Table:
        """Return a table that is republished on every write, seeded with ``initial_df`` if new."""
        publish = partial(self.publish, name, schema)
        table = Table(self.spark, self.path(name), schema, on_write=publish)
        if table.exists():
            publish()
        else:
            table.replace(
                (
                    create_local_dataframe(self.spark, schema)
                    if initial_df is None
                    else initial_df
                ),
                "initial",
            )
        return table

    def set_aside(self, name: str, df: DataFrame, tag: str | None = None) -> None:
        """Write unusable rows to a quarantine table and log their count.

        With a tag, the rows are appended idempotently; otherwise they overwrite the table.
        """
        table = self.table(f"set_aside/{name}")
        if tag and table.has(tag):
            return
        written_df = table.append(df, tag) if tag else table.replace(df)
        if n_rows := written_df.count():
            log.warning("%d rows could not be used; see %s", n_rows, table.path)

    def sql_name(self, name: str) -> str:
        """Return the qualified SQL name of a published table or view; ``/`` becomes ``_``."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name.replace('/', '_'))}"

    def publish(self, name: str, schema: StructType | None = None) -> None:
        """Create or update the catalog table so that it points to the current snapshot.

        If the schema is unchanged, only the location is updated, so dependent views keep working.
        Pass ``schema`` to skip schema inference.
        """
        table = self.table(name)
        schema = schema or table.read().schema
        location = _build_glob_pattern(table.folders())
        catalog = self.spark.catalog
        sql_name = self.sql_name(name)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {_quote_literal(self.path('managed'))}"
        )
        if catalog.tableExists(sql_name):
            if catalog.getTable(sql_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{sql_name} is a view or a managed table and is left alone"
                )
            if (
                self.spark.table(sql_name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {sql_name} SET LOCATION {_quote_literal(location)}"
                )
                return
            self.spark.sql(f"DROP TABLE {sql_name}")
        catalog.createTable(sql_name, location, "parquet", schema.toNullable())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a published table's data and schema, and return the written rows."""
        written_df = self.table(name).replace(df)
        self.publish(name, written_df.schema)
        return written_df

    def reload(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a published table's data but keep its schema; create the table if absent."""
        table = self.table(name)
        if table.exists():
            schema = table.read().schema
            df = df.select(*schema.names).to(schema)
        return self.replace(name, df)


def _build_glob_pattern(paths: list[str]) -> str:
    """Build a glob matching exactly these directories, so readers switch to them atomically."""
    if len(paths) == 1:
        return paths[0]
    common_prefix = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    return (
        common_prefix
        + "{"
        + ",".join(path.removeprefix(common_prefix) for path in paths)
        + "}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
