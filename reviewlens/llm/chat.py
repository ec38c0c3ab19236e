"""Chat template rendering with round-trip validation.

Each turn is rendered verbatim, parsed, and compared with its source. If the text contains template
markers, the round trip fails and stricter escaping is applied until it succeeds. Ordinary text is
left unchanged, and no text can close its turn early or inject another one.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    inline,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from reviewlens.execution import repartition_small_input
from reviewlens.llm.corpus import let, materialize_and_clean_shuffle, sanitize_text
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import add_row_numbers

# Maximum turns per output row, so that a very long conversation cannot overload a single task.
TURNS_PER_PART = 1_024

# Characters are escaped as HTML numeric references, e.g. "<" becomes "&#60;".
_ESCAPE_CHARS = "&#;0123456789"


@dataclass(frozen=True)
class Template:
    """A chat template: ``begin``, then each turn's text wrapped in the two markers for its role.

    A role without its own markers is written by name between the first two markers of ``other``.
    Rendered roles and texts never contain a marker. The loss is computed on ``trained_role`` texts.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        openers = [self.other[0], *(opener for opener, _ in self.roles.values())]
        if len(set(openers)) < len(openers) or self.trained_role not in self.roles:
            raise ValueError(
                "each role, the trained one too, needs an opening marker of its own"
            )
        if any(a in b for a, b in itertools.permutations(self.markers, 2)):
            raise ValueError("no marker may be empty or part of another one")
        if any(marker[0] in _ESCAPE_CHARS for marker in self.markers):
            raise ValueError(f"no marker may start with one of {_ESCAPE_CHARS}")

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        return sorted({self.begin, *self.other, *itertools.chain(*self.roles.values())})

    @property
    def leads(self) -> list[str]:
        """The distinct first characters of the markers, sorted."""
        return sorted({marker[0] for marker in self.markers})


TEMPLATE = Template()


def render_conversations(
    turns_df: DataFrame,
    template: Template = TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``part``, ``section``, ``text``, ``loss_spans`` (the zero-based ``start``
    and the ``length`` of each training target, in code points) and ``n_escaped`` (the number of
    escaped turns). Each part covers ``turns_per_part`` turn numbers, so longer conversations span
    multiple rows. A part that exceeds this limit because of duplicate or null turn numbers is
    split into sections, numbered from 0.

    Null roles and texts become empty strings. Rows with the same turn number are all kept, ordered
    by role and text. Null turn numbers form a final, null part, and null IDs form one conversation.
    Other columns are ignored, and empty input yields empty output.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    source = struct(
        sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    source_df = turns_df.select("conv_id", part, "turn", source.alias("source"))
    sectioned_df = repartition_small_input(_assign_sections(source_df, turns_per_part))
    rendered_df = sectioned_df.select(
        "*", inline(array(_render_with_escaping(col("source"), template)))
    )

    group_keys = ["conv_id", "part", "section"]
    turn_window = Window.partitionBy(*group_keys).orderBy("turn", "source")
    length = F.length("rendered")
    end = F.sum(length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    opener, closer = template.roles[template.trained_role]
    span = struct(
        (col("start") + len(opener)).alias("start"),
        (length - len(opener) - len(closer)).alias("length"),
    )
    is_trained_role = col("source.role") == template.trained_role
    aggregated_df = (
        rendered_df.withColumn(
            "start", (len(template.begin) + end - length).cast("int")
        )
        .groupBy(*group_keys)
        .agg(
            sort_array(collect_list(struct("start", "rendered", "source"))).alias(
                "turns"
            ),
            sort_array(collect_list(when(is_trained_role, span))).alias("loss_spans"),
            count_if("escaped").alias("n_escaped"),
        )
    )

    def validate_round_trip(text: Column) -> Column:
        matches_source = parse(text, template) == col("turns.source")
        return when(matches_source, text).otherwise(
            raise_error("the template's markers run together")
        )

    concatenated = concat(lit(template.begin), array_join("turns.rendered", ""))
    text = let(concatenated, validate_round_trip).alias("text")
    return aggregated_df.select(*group_keys, text, "loss_spans", "n_escaped")


def parse(text: Column, template: Template = TEMPLATE) -> Column:
    """Parse rendered text into each turn's ``role`` and ``text``, or null if it is malformed."""
    turns = _parse_turns(substr(text, lit(len(template.begin) + 1)), template)
    return when(text.startswith(template.begin), turns)


def extract_span_texts(
    text: Column, spans: Column, template: Template = TEMPLATE
) -> Column:
    """Extract and unescape the substring for each span of a rendered text."""
    return transform(
        spans,
        lambda span: _unescape(
            substr(text, span["start"] + 1, span["length"]), template
        ),
    )


def _assign_sections(df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``section`` column, which is 0 unless the part has more than ``max_turns`` turns.

    Turns in oversized parts are numbered with a distributed sort. The input partition ID breaks
    ties, so that even exact duplicates are spread across tasks.
    """
    part_key = to_json(struct("conv_id", "part")).alias("place")
    default_section = lit(0).cast("long")
    part_sizes_df = df.groupBy("conv_id", "part").count()
    oversized_parts_df = materialize_and_clean_shuffle(
        part_sizes_df.filter(col("count") > max_turns).select(part_key)
    )
    if oversized_parts_df.isEmpty():
        return df.withColumn("section", default_section)

    keyed_df = df.select("*", part_key, spark_partition_id().alias("reader"))
    to_split_df = join_lookup(keyed_df, oversized_parts_df, "place", "inner")
    numbered_df = add_row_numbers(
        to_split_df, ["place", "turn", "source", "reader"], "number"
    )
    offsets_df = numbered_df.groupBy("place").agg(F.min("number").alias("start"))
    section = floor((col("number") - col("start")) / max_turns)
    split_df = join_lookup(numbered_df, offsets_df, "place").select(
        *df.columns, section.alias("section")
    )
    unsplit_df = join_lookup(keyed_df, oversized_parts_df, "place", "left_anti")
    return split_df.unionByName(
        unsplit_df.select(*df.columns, default_section.alias("section"))
    )


def _render_with_escaping(source: Column, template: Template) -> Column:
    """Render a turn with the least escaping that round-trips, as a ``(rendered, escaped)`` struct.

    The strictest level escapes every character that can start a marker, so it always succeeds.
    """

    def try_render(escapes: Mapping[str, str]) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            result = struct(
                rendered.alias("rendered"), lit(bool(escapes)).alias("escaped")
            )
            return when(_parse_turns(rendered, template) == array(source), result)

        role, text = (
            _replace_all(source[name], escapes.items()) for name in ("role", "text")
        )
        return let(_render_turn(role, text, template), check_round_trip)

    marker_escapes = {
        marker: _escape(marker[0]) + marker[1:] for marker in template.markers
    }
    strict_escapes = {char: _escape(char) for char in ("&", *template.leads)}
    return coalesce(*map(try_render, ({}, marker_escapes, strict_escapes)))


def _render_turn(role: Column, text: Column, template: Template) -> Column:
    opener, separator, closer = map(lit, template.other)
    known_role_cases = (
        when(role == name, concat(lit(prefix), text, lit(suffix)))
        for name, (prefix, suffix) in template.roles.items()
    )
    return coalesce(*known_role_cases, concat(opener, role, separator, text, closer))


def _parse_turns(text: Column, template: Template) -> Column:
    """Parse contiguous turns in a single left-to-right pass, without backtracking."""
    marker_pattern = "|".join(map(_regex_escape, template.markers))
    content_pattern = (
        f"(?:[^{_regex_escape(''.join(template.leads))}]++|(?!{marker_pattern}).)*+"
    )
    marker_groups = (*template.roles.values(), template.other)
    turn_pattern = "|".join(
        content_pattern.join(map(_regex_escape, markers)) for markers in marker_groups
    )

    def parse_if_full_match(matches: Column) -> Column:
        return when(
            array_join(matches, "") == text,
            transform(matches, _make_turn_parser(template)),
        )

    return let(
        regexp_extract_all(text, lit(rf"(?s)\G(?:{turn_pattern})"), 0),
        parse_if_full_match,
    )


def _make_turn_parser(template: Template) -> Callable[[Column], Column]:
    """Return a function that parses one well-formed turn into its ``role`` and ``text``."""

    def strip_markers(turn: Column, opener: str, closer: str) -> Column:
        return substr(
            turn, lit(len(opener) + 1), F.length(turn) - len(opener) - len(closer)
        )

    def unescape_fields(fields: Column) -> Column:
        role, text = (_unescape(fields[index], template) for index in (0, 1))
        return struct(role.alias("role"), text.alias("text"))

    def parse_turn(turn: Column) -> Column:
        opener, separator, closer = template.other
        known_role_cases = (
            when(
                turn.startswith(prefix),
                array(lit(name), strip_markers(turn, prefix, suffix)),
            )
            for name, (prefix, suffix) in template.roles.items()
        )
        fallback = split(
            strip_markers(turn, opener, closer), _regex_escape(separator), 2
        )
        return let(coalesce(*known_role_cases, fallback), unescape_fields)

    return parse_turn


def _escape(char: str) -> str:
    return f"&#{ord(char)};"


def _unescape(text: Column, template: Template) -> Column:
    return _replace_all(
        text, ((_escape(char), char) for char in (*template.leads, "&"))
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return functools.reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text
    )


def _regex_escape(text: str) -> str:
    """Escape text to match literally in a JVM regex, including inside a character class."""
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)
