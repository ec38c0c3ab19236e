"""File formats, configured so that free text round-trips without loss."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from reviewlens import files
from reviewlens.session import create_local_dataframe


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options shared by its reads and writes."""

    source: str
    options: Mapping[str, str | bool | int] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write to a directory that contains no files yet, ending with a ``_SUCCESS`` marker."""
        writer = df.write.format(self.source).options(**self.options)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(path, mode="append", partitionBy=partition_by)

    def read(
        self, spark: SparkSession, schema: StructType | None, *paths: str
    ) -> DataFrame:
        """Read files or directories, inferring the schema if none is given."""
        if not paths:
            return create_local_dataframe(spark, schema)
        return spark.read.load(list(paths), self.source, schema, **self.options)


_COMMON_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": True,
    # Spark's defaults would escape quotes with a backslash, drop adjacent NULs, and trim values.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so cap the number of records per file.
    "multiLine": True,
    "maxRecordsPerFile": 1_000_000,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json")
CSV = FileFormat(
    "csv",
    {
        **_COMMON_CSV_OPTIONS,
        "lineSep": "\n",
        "timestampNTZFormat": f"{_TIMESTAMP_FORMAT}.SSSSSS",
    },
)
QUOTED_CSV = FileFormat(
    "csv", {**CSV.options, "quoteAll": True, "timestampNTZFormat": _TIMESTAMP_FORMAT}
)
# Read-only format for files from other tools: any line ending and optional fractional seconds.
EXTERNAL_CSV = FileFormat(
    "csv",
    {**_COMMON_CSV_OPTIONS, "timestampNTZFormat": f"{_TIMESTAMP_FORMAT}[.SSSSSS]"},
)


def read_csv_records(
    spark: SparkSession, path: str, csv_format: FileFormat, header: bool
) -> DataFrame:
    """Read each CSV record as its ``file_name``, ``first_field`` and raw text (``line``).

    Records may span lines, so the CSV parser is needed to find their boundaries. Given a schema
    with too few fields, it returns the raw text in the corrupt record column. A single-field
    record parses normally, so its ``line`` is the unquoted value.
    """
    reader = spark.read.options(**csv_format.options, columnNameOfCorruptRecord="line")
    return reader.csv(path, "first_field STRING, line STRING", header=header).select(
        col("_metadata.file_path").alias("file_name"),
        "first_field",
        coalesce("line", "first_field", lit("")).alias("line"),
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row of ``file_name`` and ``body``. A missing path yields no rows."""
    text_df = spark.read.text(files.glob_paths(spark, path), wholetext=True)
    return text_df.select("_metadata.file_path", "value").toDF("file_name", "body")
