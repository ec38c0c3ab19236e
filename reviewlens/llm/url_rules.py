"""URL allowlists and blocklists, matched with equi-joins regardless of list size.

Each URL is expanded into *lookup expressions*: a host suffix followed by a path prefix. A rule
matches if it equals one of them. Expressions are joined to rules on the first four bytes of their
SHA-256, matches are verified on the full digest, and the longest matching rule takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)

from reviewlens.llm.corpus import (
    ascii_lower,
    pack_columns,
    materialize_and_clean_shuffle,
    unpack_columns,
    sanitize_text,
)
from reviewlens.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# The maximum DNS label count and a common URL length limit. These apply to rules, not URLs.
_MAX_LABELS, _MAX_PATH_CHARS = 127, 2_048


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. Precedence is by rule length, then host length, then block
    over allow. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a
    null host or verdict are ignored, and a null path is treated as empty.

    Preserves all rows, including duplicates, and all columns that do not collide with the output.
    """
    host, path = (
        regexp_extract(sanitize_text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pack_columns(pages, host=ascii_lower(host), path=path)
    rules = _normalize_rules(rules)
    shapes = _collect_rule_shapes(rules)

    # Truncate to the longest host and path of any rule, so URLs sharing this key are matched once.
    max_labels, max_chars = (
        max((shape[i] for shape in shapes), default=0) for i in (0, 1)
    )
    keyed = parsed.withColumns(
        {
            "site": substring_index("host", ".", -max_labels),
            "stem": left("path", lit(max_chars)),
        }
    )
    expressions = _build_lookup_expressions(
        keyed.select("site", "stem").distinct(), shapes
    )
    expression_hashes = expressions.select(
        "site", "stem", *_hash_columns("expression", "digest", prefix_bytes)
    )
    rule_hashes = rules.select(
        "precedence", *_hash_columns("precedence.rule", "rule_digest", prefix_bytes)
    )
    best_matches = (
        join_lookup(expression_hashes, rule_hashes, "prefix", "inner")
        .filter(col("digest") == col("rule_digest"))
        .groupBy("site", "stem")
        .agg(F.max("precedence").alias("winner"))
        .select("site", "stem", "winner.rule", "winner.verdict")
    )
    with_verdicts = join_lookup(
        keyed, materialize_and_clean_shuffle(best_matches), ["site", "stem"]
    ).fillna({"verdict": default})
    return unpack_columns(with_verdicts, "host", "path", "rule", "verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules, returning each one's shape and precedence (highest wins)."""
    cleaned = rules.filter(isnotnull("host") & isnotnull("verdict")).select(
        ascii_lower(col("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    n_labels = _count_labels("host")
    n_chars = length("path")
    precedence = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").rlike(r"\A[^/?#]+\z")
        & col("path").rlike(r"\A(/[^?#]*)?\z")
        & (n_labels <= _MAX_LABELS)
        & (n_chars <= _MAX_PATH_CHARS)
    )
    error_msg = format_string(
        "not a valid URL rule: %s %s", "verdict", left(rule, lit(200))
    )
    return cleaned.distinct().select(
        precedence.alias("precedence"),
        when(is_valid, n_labels).otherwise(raise_error(error_msg)).alias("n_labels"),
        n_chars.alias("n_chars"),
    )


def _collect_rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct (host label count, path length) pairs across all rules."""
    return sorted(map(tuple, rules.select("n_labels", "n_chars").distinct().collect()))


def _build_lookup_expressions(
    url_keys: DataFrame, shapes: list[tuple[int, int]]
) -> DataFrame:
    """Explode each (``site``, ``stem``) pair into one ``expression`` per applicable rule shape."""
    shape_array = lit([list(shape) for shape in shapes]).cast("array<array<int>>")
    n_labels = col("shape")[0]
    n_chars = col("shape")[1]
    suffix = call_function("substring_index", "site", lit("."), -n_labels)
    return (
        url_keys.withColumn("shape", explode(shape_array))
        .filter((n_labels <= _count_labels("site")) & (n_chars <= length("stem")))
        .withColumn("expression", concat(suffix, left("stem", n_chars)))
    )


def _hash_columns(
    expression: str, digest_name: str, prefix_bytes: int
) -> tuple[Column, Column]:
    digest = unhex(sha2(expression, 256))
    return substring(digest, 1, prefix_bytes).alias("prefix"), digest.alias(digest_name)


def _count_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
