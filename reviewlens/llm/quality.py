"""Quality rules with risk-controlled cutoffs (Angelopoulos et al., "Learn then Test", 2021).

A third of the labelled documents is used to build a sequence of increasingly strict cutoffs. The
rest are held out to run an exact binomial test for each step in each stratum. Each stratum uses
the strictest step whose false rejection rate is shown to be within the limit.
"""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    log1p,
    map_filter,
    map_from_arrays,
    map_keys,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reviewlens.execution import repartition_small_input
from reviewlens.llm.corpus import (
    let,
    pack_columns,
    materialize_and_clean_shuffle,
    unpack_columns,
    sanitize_text,
)
from reviewlens.operators.joins import join_lookup

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule's penalty from 0 (best) to 1 (worst), as SQL over the fields of `text_counts`.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
_WINDOW_SIZE = 5
_MIN_WORDS, _MAX_REPEATED_PERCENT = 10, 20
# Grades are integer percentages and fail only above the cutoff, so this cutoff rejects nothing.
_MAX_GRADE = 100
# Bad documents a step must reject for each good document it rejects. Applied in order.
_FALSE_REJECTION_COSTS = (1_000, 100, 30, 10, 5, 2)
_N_FOLDS = 3
_TERMS_PER_BLOCK = 4_096


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null.

    - ``n_words``: words, split on ASCII whitespace; ``word_chars``: their total code points
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: uppercase letters
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return length(text) - length(regexp_replace(text, pattern, ""))

        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matching_chars(_SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def split_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(_WORD), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        return let(
            array(words, lines), lambda parts: build_counts(text, parts[0], parts[1])
        )

    return let(sanitize_text(text), split_and_count)


def compute_metrics(
    docs: DataFrame,
    stratum: str = "lang",
    text: str = "text",
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Materialize document counts and grades for `calibrate_cutoffs` and `apply_quality_rules`."""
    stratum_key = to_json(array(stratum))
    packed = pack_columns(
        repartition_small_input(docs),
        stratum=stratum_key,
        fingerprint=xxhash64(sanitize_text(text)),
    )
    with_counts = packed.select("*", inline(array(text_counts(col("row")[text]))))
    too_short = col("n_words") < _MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    percents = (
        ceil(F.round(_MAX_GRADE * expr(rule_sql), 9)) for rule_sql in rules.values()
    )
    grades = array(
        *(least(percent, lit(_MAX_GRADE)).cast("int") for percent in percents)
    )
    grades_by_rule = when(~too_short, map_from_arrays(lit(list(rules)), grades))
    return materialize_and_clean_shuffle(
        with_counts.withColumns(
            {"base_failed": too_short | too_repetitive, "grades": grades_by_rule}
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Return the per-rule ``cutoffs`` (in percent) and test statistics for each ``stratum``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). With probability ``1 - risk``, no
    stratum's cutoffs reject more than ``max_false_rejection`` of its good documents that pass the
    base rules. The risk is split across strata (Bonferroni correction). The candidate cutoffs are
    nested, so fixed-sequence testing applies and no further correction is needed.

    Strata with too few labels for this guarantee are omitted. Null labels are ignored. The tests
    need independent trials, so texts are deduplicated and count as good if any duplicate is.
    """
    labels_by_doc = labels.filter(isnotnull("quality")).groupBy("doc_id")
    candidates = metrics.filter("NOT base_failed").select(
        "row.doc_id", "stratum", "fingerprint", "grades"
    )
    doc_labels = labels_by_doc.agg(bool_or(col("quality") == 1).alias("good"))
    labelled = materialize_and_clean_shuffle(
        join_lookup(candidates, doc_labels, "doc_id", "inner")
        .groupBy("stratum", "fingerprint")
        .agg(bool_or("good").alias("good"), first("grades").alias("grades"))
    )
    is_train = pmod("fingerprint", lit(_N_FOLDS)) == 0
    nested_cutoffs = _build_nested_cutoffs(labelled.filter(is_train))

    is_rejected = size(_failed_rules(col("grades"), col("cutoffs"))) > 0
    trials = materialize_and_clean_shuffle(
        labelled.filter(~is_train & col("good"))
        .select(
            "stratum", "grades", posexplode(nested_cutoffs).alias("step", "cutoffs")
        )
        .groupBy("stratum", "step")
        .agg(count("*").alias("n_good"), count_if(is_rejected).alias("n_rejected"))
    )
    n_strata = trials.filter("step = 0").count()
    p_value = binomial_cdf(col("n_rejected"), col("n_good"), max_false_rejection)
    test_stats = struct("step", "n_good", "n_rejected", "p_value")
    return (
        trials.withColumn("p_value", p_value)
        .filter(col("p_value") * n_strata <= risk)
        .groupBy("stratum")
        .agg(F.max(test_stats).alias("strictest"))
        .select("stratum", "strictest.*")
        .withColumn("cutoffs", get(nested_cutoffs, "step"))
    )


def apply_quality_rules(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the documents with `COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``failed_rules``.

    The base rules reject texts with fewer than ten words (including null and empty texts) or with
    over 20% of their words in repeated 5-grams. Other texts are kept unless a grade is strictly
    greater than its cutoff. Strata without cutoffs use only the base rules, and null is treated as
    its own stratum. All rows are preserved, including duplicates, as are all columns whose names
    do not collide with an output column.
    """
    return unpack_columns(
        _apply_cutoffs(metrics, cutoffs),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
    )


def drop_rejected(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the documents that pass `apply_quality_rules`, with only their original columns."""
    return unpack_columns(_apply_cutoffs(metrics, cutoffs).filter("kept"))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial P(X <= ``successes``), summing term by term in log space."""
    if not 0 < probability < 1:
        raise ValueError("the chance of a success must lie between 0 and 1")

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_total = greatest(acc["total"], log_term) + log1p(
            exp(-F.abs(acc["total"] - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_block(acc: Column, start: Column) -> Column:
        end = least(start + _TERMS_PER_BLOCK - 1, successes)
        return aggregate(sequence(start, end), acc, add_term)

    log_p0 = trials * math.log1p(-probability)
    blocks = sequence(lit(1), successes, lit(_TERMS_PER_BLOCK))
    sums = aggregate(
        blocks, struct(log_p0.alias("term"), log_p0.alias("total")), add_block
    )
    return least(exp(when(successes > 0, sums["total"]).otherwise(log_p0)), lit(1.0))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams in O(n log n), by sorting so that duplicates are adjacent."""
    starts = sequence(lit(1), size(words) - _WINDOW_SIZE + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice(words, start, _WINDOW_SIZE), " ")
    )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                get(entries, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        lengths = transform(
            positions,
            lambda pos, i: least(get(positions, i + 1) - pos, lit(_WINDOW_SIZE)),
        )
        return aggregate(lengths, lit(0), lambda acc, n: acc + n)

    def count_from_windows(windows: Column) -> Column:
        entries = arrays_zip(windows.alias("window"), starts.alias("start"))
        n_covered = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(
            0
        )

    return when(size(words) > _WINDOW_SIZE, let(windows, count_from_windows)).otherwise(
        0
    )


def _build_nested_cutoffs(labelled: DataFrame) -> Column:
    """Build nested cutoffs from least to most strict, tightening one rule per step.

    Gains are computed only on documents that pass the previous step, so a rule that only rejects
    already rejected documents is never selected.
    """
    steps = [{}]
    passing_counts = _count_by_grade(labelled)
    for cost in _FALSE_REJECTION_COSTS:
        while best_cutoff := _find_best_cutoff(passing_counts, cost):
            steps.append(steps[-1] | best_cutoff)
            failed = _failed_rules(col("grades"), _to_map_column(steps[-1]))
            passing_counts = _count_by_grade(labelled.filter(size(failed) == 0))
    return array(*map(_to_map_column, steps[1:])).cast("array<map<string, int>>")


def _count_by_grade(labelled: DataFrame) -> Counter[tuple[str, int, bool]]:
    """Count documents by rule, grade and label. Collects up to about 200 rows per rule."""
    grades = labelled.select(explode("grades").alias("rule", "grade"), "good")
    return Counter(
        {row[:-1]: row[-1] for row in grades.groupBy(*grades.columns).count().collect()}
    )


def _find_best_cutoff(
    counts: Counter[tuple[str, int, bool]], cost: int
) -> dict[str, int]:
    """Return the cutoff with the highest gain, if positive after one extra false rejection.

    Ties go to the midpoint of the widest range, which leaves a margin on both sides.
    """
    candidates = []
    for rule in {rule for rule, _, _ in counts}:
        gain, cutoffs_by_gain = -cost, {}
        for grade in range(_MAX_GRADE, 0, -1):
            gain += counts[rule, grade, False] - cost * counts[rule, grade, True]
            cutoffs_by_gain.setdefault(gain, []).append(grade - 1)
        gain, cutoffs = max(cutoffs_by_gain.items())
        candidates.append((gain, len(cutoffs), rule, cutoffs[len(cutoffs) // 2]))
    gain, _, rule, cutoff = max(candidates, default=(0, 0, "", 0))
    return {rule: cutoff} if gain > 0 else {}


def _to_map_column(cutoffs: Mapping[str, int]) -> Column:
    return map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))


def _apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    failed = _failed_rules(col("grades"), col("cutoffs"))
    return (
        join_lookup(metrics, cutoffs.select("stratum", "cutoffs"), "stratum")
        .withColumn("failed_rules", coalesce(failed, array()))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def _failed_rules(grades: Column, cutoffs: Column) -> Column:
    return map_keys(map_filter(cutoffs, lambda rule, cutoff: grades[rule] > cutoff))
