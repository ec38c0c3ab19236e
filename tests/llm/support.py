"""Synthetic corpora and helpers for the corpus operator tests."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.tables import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "\0",
    "É\u00a0ß İ\u2028😀",
    "مرحبا 你好",
    "a\r\nb\x0bc",
]
# Small enough that a few short documents span multiple Arrow batches, and so multiple segments.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

_SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "an", "el"]


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame with a zero-based ``doc_id`` and a ``text`` column."""
    return make_dataframe(spark, "doc_id BIGINT, text STRING", list(enumerate(texts)))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with edge-case names and types, some colliding with an operator's columns."""
    extra_names = ["row", "key", "salt", "count", "dotted.name", *names]
    extra_cols = [lit(name).alias(name) for name in extra_names]
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("mapping"))


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return df.select(order_by, column).toArrow().sort_by(order_by)[column].to_pylist()


def ids(df: DataFrame) -> list[int | None]:
    """Collect the document IDs in ascending order, nulls last."""
    return df.select("doc_id").toArrow().sort_by("doc_id")["doc_id"].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
