"""Parsers for landed CSV files, stored as one raw record per row.

A record is accepted if it is well-formed (RFC 4180), has the field count of its schema, and every
numeric field is empty or valid. Empty fields become null and whitespace is preserved. The parsers
return all non-header records, with a ``rejection`` reason that is null for accepted records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType

from reviewlens.execution import repartition_small_input
from reviewlens.functions.dates import from_epoch_seconds
from reviewlens.functions.evaluation import evaluate_once
from reviewlens.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, layout

# Fields are listed in file order. Header names are not used; some contain spaces.
DIRECTORY_SCHEMA = layout(
    bank_name=STRING, branch_name=STRING, place_id=STRING, address=STRING
)
RATINGS_SCHEMA = layout(
    bank_name=STRING,
    address=STRING,
    place_id=STRING,
    rating=DOUBLE,
    user_ratings_total=INT,
)
WIDE_REVIEWS_SCHEMA = layout(
    bank=STRING,
    branch=STRING,
    address=STRING,
    review=STRING,
    rating=INT,
    review_date=TIMESTAMP,
)
SCHEMA_BY_LAYOUT = {
    "directory": DIRECTORY_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "reviews": WIDE_REVIEWS_SCHEMA,
}

# Used instead of from_csv, which accepts stray quotes and drops NUL characters. Possessive
# quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_directory(records: DataFrame) -> DataFrame:
    """Parse records from branch directory files."""
    return _parse(records, "directory")


def parse_ratings(records: DataFrame) -> DataFrame:
    """Parse records from published rating files, also rejecting those without a place id."""
    missing_place_reason = when(isnull("place_id"), "missing place_id")
    parsed_df = _parse(records, "ratings")
    return parsed_df.withColumn(
        "rejection", coalesce("rejection", missing_place_reason)
    )


def parse_wide_reviews(records: DataFrame) -> DataFrame:
    """Parse records from wide review files, which store dates as epoch seconds."""
    return _parse(records, "reviews")


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``record_id`` and the typed fields of each accepted record."""
    accepted_df = parsed_df.filter(isnull("rejection"))
    return accepted_df.drop("file_name", "record_no", "raw_text", "rejection")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records with their source location, raw text and rejection reason."""
    rejected_df = parsed_df.filter(isnotnull("rejection"))
    return rejected_df.select(
        "record_id", "file_name", "record_no", "raw_text", "rejection"
    )


def _parse(records: DataFrame, layout_name: str) -> DataFrame:
    schema = SCHEMA_BY_LAYOUT[layout_name]
    raw_text = col("raw_text")
    raw_values = {name: get("fields", index) for index, name in enumerate(schema.names)}
    typed_values = {
        field.name: _cast_field(raw_values[field.name], field.dataType)
        for field in schema
    }

    is_well_formed = raw_text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    rejection = when(~is_well_formed, f"not {len(schema)} well-formed fields")
    for field in schema:
        if field.dataType != STRING:
            is_invalid = isnotnull(raw_values[field.name]) & isnull(
                typed_values[field.name]
            )
            rejection = rejection.when(is_invalid, f"invalid {field.name}")

    data_rows_df = records.filter(
        (col("layout") == layout_name) & (col("record_no") != 1)
    )
    fields = regexp_extract_all(
        concat(raw_text, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    split_df = repartition_small_input(data_rows_df).withColumn(
        "fields", evaluate_once(transform(fields, _unquote_field))
    )
    return split_df.select(
        "record_id",
        *(value.alias(name) for name, value in typed_values.items()),
        "file_name",
        "record_no",
        "raw_text",
        rejection.alias("rejection"),
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field, returning null if it is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field strictly, returning null for invalid values, including `` 4`` and ``NaN``."""
    if data_type == STRING:
        return text
    if data_type == TIMESTAMP:
        return from_epoch_seconds(_cast_field(text, BIGINT))
    pattern = _DECIMAL_PATTERN if data_type == DOUBLE else _INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))
