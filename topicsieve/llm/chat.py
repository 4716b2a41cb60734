"""Lossless formatting and parsing of conversations for training, using only DataFrame operations.

Each turn is rendered, parsed back and compared with its source. A mismatch means its content conflicts with the
template, so it is rendered again with stronger escaping until it round-trips. Content without conflicts is left
unchanged. The grammar is deterministic because content never contains a control string:

    conversation = turn*
    turn         = opening content closing | role_opening content role_closing content turn_closing

In content, `&#N;` escapes the character with code point N, which is `&` or the first character of a control string.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    instr,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from topicsieve.llm.batches import sanitize_text

_INSTRUCTION_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format: a marker pair per known role, three for other roles, and reserved strings."""

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: _INSTRUCTION_MARKERS
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    reserved: tuple[str, ...] = ("<s>",)
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            not control[:1].isascii() or re.match(r"[&#;\d]|$", control)
            for control in self.controls
        ):
            raise ValueError(
                "a control string must start with an ASCII character that escapes do not use"
            )

    @property
    def controls(self) -> list[str]:
        role_markers = (marker for pair in self.markers.values() for marker in pair)
        return sorted({*role_markers, *self.other_role, *self.reserved})

    def opening(self, role: Column, escape: Callable[[Column], Column]) -> Column:
        fallback = concat(
            lit(self.other_role[0]), escape(role), lit(self.other_role[1])
        )
        return _lookup_or_default(
            role, {name: pair[0] for name, pair in self.markers.items()}, fallback
        )

    def closing(self, role: Column) -> Column:
        return _lookup_or_default(
            role,
            {name: pair[1] for name, pair in self.markers.items()},
            lit(self.other_role[2]),
        )

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Return escape functions, weakest first: none, control strings, then `&` and any character that starts one."""
        controls = {
            control: _to_char_reference(control[0]) + control[1:]
            for control in self.controls
        }
        characters = {
            character: _to_char_reference(character)
            for character in self._escaped_characters
        }
        return [
            lambda text: text,
            lambda text: _replace_all(text, controls),
            lambda text: _replace_all(text, characters),
        ]

    def unescape(self, content: Column) -> Column:
        return _replace_all(
            content,
            {
                _to_char_reference(character): character
                for character in self._escaped_characters[::-1]
            },
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's `role` and `text`, or null if it is malformed."""
        pattern = rf"\G(?:{self._turn_pattern})"
        turns = transform(
            regexp_extract_all(formatted, lit(pattern), 0),
            lambda turn: self._read_turn(turn),
        )
        return when(formatted.rlike(rf"\A(?:{self._turn_pattern})*+\z"), turns)

    def parse_turn(self, rendered: Column) -> Column:
        """Parse a rendered turn into `role` and `text`, or null if the input is not exactly one turn."""
        return when(
            rendered.rlike(rf"\A(?:{self._turn_pattern})\z"), self._read_turn(rendered)
        )

    def _read_turn(self, turn: Column) -> Column:
        role_opening, role_closing, turn_closing = self.other_role
        role_end = instr(turn, role_closing)
        role = substring(turn, len(role_opening) + 1, role_end - len(role_opening) - 1)
        prefix_len, suffix_len = role_end + len(role_closing) - 1, lit(
            len(turn_closing)
        )
        role = self.unescape(role)
        for name, (opening, closing) in self.markers.items():
            role, prefix_len, suffix_len = (
                when(turn.startswith(opening), value).otherwise(fallback)
                for value, fallback in (
                    (name, role),
                    (len(opening), prefix_len),
                    (len(closing), suffix_len),
                )
            )
        text = self.unescape(
            substring(turn, prefix_len + 1, length(turn) - prefix_len - suffix_len)
        )
        return struct(role.alias("role"), text.alias("text"))

    @property
    def _escaped_characters(self) -> list[str]:
        return ["&", *sorted({control[0] for control in self.controls})]

    @property
    def _turn_pattern(self) -> str:
        """Regex for one turn. Possessive quantifiers avoid backtracking, giving linear time and constant stack use."""
        first_chars = "".join(map(re.escape, self._escaped_characters[1:]))
        content = f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.controls))})[{first_chars}])*+"
        return "|".join(
            content.join(map(re.escape, markers))
            for markers in (*self.markers.values(), self.other_role)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `formatted` and `loss_spans`.

    Each span gives the zero-based `start` and the `length`, in code points, of a trained-role message in `formatted`.
    `n_escaped` counts the turns that needed escaping. Each `part` covers `turns_per_part` turn numbers, which limits
    task memory for very long conversations. Most have only part 0; concatenating parts in order gives the full text.

    A null role or text is treated as empty, and roles missing from the template are written by name. Turns are ordered
    by `turn` (nulls last), then by role and text. Duplicate rows are separate turns. Rows with a null `conv_id` form
    one conversation. Other columns are ignored.
    """
    source = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    role, text = col("role"), col("text")
    candidates = []
    for level, escape in enumerate(template.escapes()):
        opening = template.opening(role, escape)
        content = escape(text)
        round_trips = template.parse_turn(
            concat(opening, content, template.closing(role))
        ) == struct(role, text)
        rendered = struct(
            opening.alias("opening"),
            content.alias("content"),
            lit(level).alias("level"),
        )
        candidates.append(when(round_trips, rendered))
    rendered = source.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "role",
        coalesce(
            *candidates, raise_error("the template's control strings are ambiguous")
        ).alias("rendered"),
    )

    content = col("rendered.content")
    turn_text = concat("rendered.opening", content, template.closing(role))
    window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), role, template.unescape(content)
    )
    offset = F.sum(length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - length(turn_text)
    span = expr(
        "struct(offset + length(rendered.opening) AS start, bigint(length(rendered.content)) AS length)"
    )
    return (
        rendered.withColumn("offset", offset)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(struct("offset", turn_text.alias("whole")))).alias(
                "formatted"
            ),
            sort_array(collect_list(when(role == template.trained_role, span))).alias(
                "loss_spans"
            ),
            expr("count_if(rendered.level > 0) AS n_escaped"),
        )
        .withColumn("formatted", array_join("formatted.whole", ""))
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed `turns` and `loss_texts` (each span's unescaped text) to the output of `format_conversations`.

    `turns` is null if `formatted` is null or does not match the template's grammar.
    """
    span_texts = expr(
        "transform(loss_spans, span -> substring(formatted, int(span.start) + 1, int(span.length)))"
    )
    loss_texts = transform(span_texts, lambda content: template.unescape(content))
    return formatted.withColumns(
        {"turns": template.parse(col("formatted")), "loss_texts": loss_texts}
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )


def _lookup_or_default(
    key: Column, mapping: Mapping[str, str], default: Column
) -> Column:
    return coalesce(
        *(when(key == name, value) for name, value in mapping.items()), default
    )
