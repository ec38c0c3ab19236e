"""Keys derived from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, md5, octet_length, sha2, unhex

from reviewlens.functions.text import null_to_empty


def surrogate_key(*columns: str) -> Column:
    """Build an MD5 surrogate key from the values joined by ``-``, treating null as ``''``."""
    return md5(
        concat_ws("-", *(null_to_empty(F.col(name).cast("string")) for name in columns))
    )


def digest(text: Column | str) -> Column:
    """Return the text's 32-byte SHA-256 digest for equality comparisons. Nulls are preserved."""
    return unhex(sha2(text, 256))


def fingerprint(*columns: str) -> Column:
    """Hash multiple columns into a single `digest`.

    Each value is length-prefixed, so null differs from ``''`` and a delimiter inside a value
    cannot be mistaken for a column boundary.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    prefixed_cols = [
        null_to_empty(concat(octet_length(col), lit(":"), col)) for col in string_cols
    ]
    return digest(concat_ws("|", *prefixed_cols))
