"""Cleaning and tokenization of multilingual text.

The JVM's shorthand regex classes for word and whitespace characters are ASCII-only and would
strip accented letters and all Arabic, so explicit Unicode classes are used instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
)

# Unicode separators and the control characters that act as whitespace.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Nesting the character classes lets the JVM match a letter in one check instead of one per member.
_WORD = r"[\p{L}[\p{N}_]]+"
_PUNCTUATION = rf"[^\p{{L}}[{WHITESPACE_CHARS}\p{{N}}_]]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Null becomes ``''``."""
    return regexp_extract(
        null_to_empty(text),
        rf"(?s)[^{WHITESPACE_CHARS}](?:.*[^{WHITESPACE_CHARS}])?",
        0,
    )


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(f"[^{WHITESPACE_CHARS}]")


def clean(text: Column | str) -> Column:
    """Lowercase and keep only letters, numbers, underscores and whitespace. Nulls are preserved."""
    return lower(regexp_replace(text, _PUNCTUATION, ""))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase words, in order, removing punctuation: L'agence becomes lagence."""
    normalized = regexp_replace(lower(null_to_empty(text)), _PUNCTUATION, "")
    return regexp_extract_all(normalized, lit(_WORD), 0)


def extract_raw_words(text: Column | str) -> Column:
    """Extract words of two or more characters verbatim, trimming surrounding ASCII punctuation."""
    # The redundant leading ranges are a fast path: common characters match in one check.
    edge = rf"[a-z[^{WHITESPACE_CHARS}\p{{Punct}}]]"
    inner = f"[!-~[^{WHITESPACE_CHARS}]]"
    return regexp_extract_all(null_to_empty(text), lit(f"{edge}{inner}*{edge}"), 0)


def count_character(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))
