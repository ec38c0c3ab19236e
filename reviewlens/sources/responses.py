"""Parsers for stored JSON bodies: place searches, place lookups and review history files.

Each parser adds a ``status`` column:

``missing``    the body is null
``malformed``  it is not exactly one complete JSON value matching the expected schema
``failed``     it is valid, but the service returned no result
``empty``      the result has no elements
``ok``         otherwise

Malformed bodies yield no partial results. ``body`` is retained only for the first three statuses,
so those rows can be quarantined without passing every valid body downstream.
"""

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from reviewlens.execution import repartition_small_input
from reviewlens.functions.evaluation import evaluate_once
from reviewlens.schemas import BIGINT, INT, STRING, layout

HIT_SCHEMA = layout(place_id=STRING, name=STRING, formatted_address=STRING)
REVIEW_SCHEMA = layout(author_name=STRING, rating=INT, text=STRING, time=BIGINT)
HISTORY_ENTRY_SCHEMA = layout(
    banque_id=STRING, note=INT, date_review=BIGINT, auteur=STRING, commentaire=STRING
)

SEARCH_BODY_SCHEMA = layout(results=ArrayType(HIT_SCHEMA))
LOOKUP_BODY_SCHEMA = layout(
    result=layout(
        name=STRING, formatted_address=STRING, reviews=ArrayType(REVIEW_SCHEMA)
    )
)
HISTORY_BODY_SCHEMA = ArrayType(HISTORY_ENTRY_SCHEMA)

# Generated randomly so that a body cannot spoof the sentinel.
_SENTINEL_TOKEN = secrets.token_hex(16)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def is_usable() -> Column:
    """Return a predicate matching parsed rows that contain a result, even an empty one."""
    return col("status").isin("ok", "empty")


def parse_searches(responses_df: DataFrame) -> DataFrame:
    """Parse search responses, adding ``status`` and the hits as ``elements``."""
    hits = col("document.results")
    return _with_parse_status(
        _parse_json_body(responses_df, SEARCH_BODY_SCHEMA), hits, hits
    )


def parse_lookups(responses_df: DataFrame) -> DataFrame:
    """Parse lookups, adding ``status``, ``name``, ``address`` and the reviews as ``elements``."""
    result = col("document.result")
    parsed_df = _parse_json_body(responses_df, LOOKUP_BODY_SCHEMA).withColumns(
        {"name": result["name"], "address": result["formatted_address"]}
    )
    return _with_parse_status(parsed_df, result, result["reviews"])


def parse_history(history_files_df: DataFrame) -> DataFrame:
    """Parse history files, adding ``status`` and the reviews as ``elements``."""
    entries = col("document")
    return _with_parse_status(
        _parse_json_body(history_files_df, HISTORY_BODY_SCHEMA), entries, entries
    )


def unusable(parsed_df: DataFrame) -> DataFrame:
    """Return the missing, malformed and failed rows with their original columns and status."""
    return parsed_df.filter(~is_usable()).drop("name", "address", "elements")


def _parse_json_body(df: DataFrame, schema: DataType) -> DataFrame:
    # from_json stops after the first value and would accept trailing text, so wrap the body in an
    # array between sentinels. They parse at indexes 0 and 2 only if it is one complete value.
    sentinel = lit(json.dumps(_build_sentinel(schema), separators=(",", ":")))
    wrapped_body = concat(sentinel, lit(","), "body", lit(","), sentinel)
    envelope = from_json(
        concat(lit('{"values":['), wrapped_body, lit("]}")),
        layout(values=ArrayType(schema), damage=STRING),
        _STRICT_JSON_OPTIONS,
    )
    has_start_sentinel, has_end_sentinel = (
        to_json(get("envelope.values", index)) == sentinel for index in (0, 2)
    )
    is_valid = has_start_sentinel & has_end_sentinel & isnull("envelope.damage")
    return (
        repartition_small_input(df)
        .withColumn("envelope", evaluate_once(envelope))
        .withColumn("document", when(is_valid, get("envelope.values", 1)))
        .drop("envelope")
    )


def _build_sentinel(schema: DataType) -> object:
    """Build a minimal value with the sentinel token in its first leaf, which must be a string."""
    if isinstance(schema, StructType):
        return {schema[0].name: _build_sentinel(schema[0].dataType)}
    return (
        [_build_sentinel(schema.elementType)]
        if isinstance(schema, ArrayType)
        else _SENTINEL_TOKEN
    )


def _with_parse_status(
    parsed_df: DataFrame, result: Column, elements: Column
) -> DataFrame:
    status = (
        when(isnull("body"), "missing")
        .when(isnull("document"), "malformed")
        .when(isnull(result), "failed")
        .when(size(elements) > 0, "ok")
        .otherwise("empty")
    )
    return parsed_df.withColumns(
        {
            "status": status,
            "elements": elements,
            "body": when(isnull(result), col("body")),
        }
    ).drop("document")
