"""Schemas of the input tables.

Column names are French: *banque* bank, *note* star rating, *auteur* author, *commentaire*
comment, *langue* language, *nom* name. ``banque_id`` holds a place id, so it identifies one
branch, not a bank. Timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def layout(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parents``, followed by ``columns`` as nullable fields."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


REVIEWS_SCHEMA = layout(
    id=BIGINT,
    banque_id=STRING,
    note=INT,
    date_review=TIMESTAMP,
    auteur=STRING,
    commentaire=STRING,
)
ENRICHED_REVIEWS_SCHEMA = layout(
    REVIEWS_SCHEMA, langue=STRING, sentiment=STRING, topic=STRING
)
BRANCHES_SCHEMA = layout(
    place_id=STRING,
    bank_name=STRING,
    branch_name=STRING,
    address=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
PLACES_SCHEMA = layout(id=STRING, nom=STRING, location=STRING)

INPUT_SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "enriched_reviews": ENRICHED_REVIEWS_SCHEMA,
    "branches": BRANCHES_SCHEMA,
    "places": PLACES_SCHEMA,
    "banks": layout(id=BIGINT, nom=STRING),
    "search_responses": layout(
        search_id=BIGINT,
        batch_id=BIGINT,
        bank=STRING,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "detail_responses": layout(
        detail_id=BIGINT,
        batch_id=BIGINT,
        place_id=STRING,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "history_files": layout(file_id=BIGINT, body=STRING),
    "csv_records": layout(
        record_id=BIGINT,
        file_name=STRING,
        layout=STRING,
        record_no=INT,
        raw_text=STRING,
    ),
    "lexicon": layout(term=STRING, lang=STRING, kind=STRING, valence=DOUBLE),
    "topic_labels": layout(topic=STRING, label=STRING),
    "place_queries": layout(
        query_id=BIGINT,
        query_text=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        radius_m=INT,
    ),
}
