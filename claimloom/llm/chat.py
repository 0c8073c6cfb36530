"""Chat formatting: convert rows of turns into one training text per conversation, with a loss mask.

Turns are collected and sorted, consecutive turns with the same role are merged into a block, and the blocks are wrapped
in the template's markers and concatenated. Only Spark expressions are used, and the text can be parsed back into turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.expressions import chunk_array, let, null_to_empty

# Opening and closing block markers for the standard roles.
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Appending copies the array and substring scans from the start of the string, so long arrays are processed in chunks.
_CHUNK_SIZE = 128


def _build_alternation(strings: Iterable[str]) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)), key
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The control markers of a chat format. Each must be a name in angle or square brackets.

    For a role missing from ``roles``, the role name is written between the first two markers of ``other``, and the
    third closes the block. ``joiner`` separates the merged turns within a block.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    joiner: str = "[NEXT]"

    def __post_init__(self) -> None:
        for marker in self.markers:
            if not re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", marker):
                raise ValueError(
                    f"The marker {marker!r} is not a name in angle or square brackets."
                )
        if len(set(self.markers)) < len(self.markers):
            raise ValueError("Only closing markers may be shared.")

    @property
    def _closers(self) -> list[str]:
        return sorted({self.other[2], *(closer for _, closer in self.roles.values())})

    @property
    def markers(self) -> list[str]:
        openers = [opener for opener, _ in self.roles.values()]
        return [self.begin, self.joiner, *self.other[:2], *openers, *self._closers]

    @property
    def _rest_of_marker(self) -> str:
        return rf"(?=\\*+{_build_alternation(marker[1:] for marker in self.markers)})"

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the opening bracket of each marker, including already escaped markers."""
        return F.regexp_replace(text, rf"[<\[]{self._rest_of_marker}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes inserted by ``escape``."""
        return F.regexp_replace(text, rf"([<\[])\\{self._rest_of_marker}", "$1")

    def opener(self, role: Column) -> Column:
        role_marker = _map_lookup(
            role, {name: opener for name, (opener, _) in self.roles.items()}
        )
        return F.coalesce(
            role_marker,
            F.concat(F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])),
        )

    def closer(self, role: Column) -> Column:
        role_marker = _map_lookup(
            role, {name: closer for name, (_, closer) in self.roles.items()}
        )
        return F.coalesce(role_marker, F.lit(self.other[2]))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of individual, unescaped ``(role, text)`` turns."""
        role_by_opener = {opener: name for name, (opener, _) in self.roles.items()}
        custom_role_pattern = (
            f"{re.escape(self.other[0])}(.*?){re.escape(self.other[1])}"
        )
        block_pattern = F.lit(
            f"(?s)({_build_alternation(role_by_opener)}|{custom_role_pattern})(.*?){_build_alternation(self._closers)}"
        )

        def parse_block(opener: Column, body: Column) -> Column:
            custom_role = self.unescape(
                F.regexp_extract(opener, f"(?s){custom_role_pattern}", 1)
            )
            role = F.coalesce(_map_lookup(opener, role_by_opener), custom_role)
            texts = F.split(body, re.escape(self.joiner))
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        openers, bodies = (
            F.regexp_extract_all(formatted, block_pattern, group) for group in (1, 3)
        )
        return F.flatten(F.zip_with(openers, bodies, parse_block))

    def read_loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_chunk_texts(chunk: Column) -> Column:
            offset = chunk[0].start
            last_span = F.element_at(chunk, -1)

            def extract_span_texts(region: Column) -> Column:
                return F.transform(
                    chunk,
                    lambda span: self.unescape(
                        region.substr(span.start - offset + 1, span.length)
                    ),
                )

            return let(
                formatted.substr(
                    offset + 1, last_span.start + last_span.length - offset
                ),
                extract_span_texts,
            )

        return F.array_join(
            F.flatten(
                F.transform(chunk_array(spans, _CHUNK_SIZE), extract_chunk_texts)
            ),
            "",
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_closer: bool = False,
    turns_per_row: int | None = None,
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``formatted`` text and ``loss_spans`` per ``conv_id``.

    Each ``(start, length)`` span is 0-based, measured in code points, and covers the text of one ``trained_role``
    turn. With ``train_on_closer``, the closing markers of that role's blocks also get spans.

    A null text or role is treated as empty, and null ids form one conversation. Null turn numbers sort last, ties are
    broken by role and then text, and duplicate rows are kept as separate turns. Other columns are ignored, and empty
    input returns an empty DataFrame.

    Each conversation must fit in a single row. For longer ones, ``turns_per_row`` splits the conversation at
    multiples of that turn number into rows numbered by ``part``, which separate tasks can build.
    """
    group_keys = [F.col("conv_id")] + (
        [F.floor(F.col("turn") / turns_per_row).alias("part")] if turns_per_row else []
    )
    turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    chats = turns.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    key_cols = chats.columns[:-1]

    def build_segments(blocks: Column) -> Column:
        def format_block(block: Column, block_index: Column) -> Column:
            # Adjacent blocks share a role when a run of turns crosses a chunk boundary; format them as one block.
            same_as_prev, same_as_next = (
                F.get(blocks, block_index + step).role.eqNullSafe(block.role)
                for step in (-1, 1)
            )
            is_trained = block.role == trained_role

            def format_turn(text: Column, turn_index: Column) -> Column:
                prefix = F.when(
                    (turn_index > 0) | same_as_prev, template.joiner
                ).otherwise(template.opener(block.role))
                return F.array(
                    _segment(prefix), _segment(template.escape(text), is_trained)
                )

            suffix = F.when(
                ~same_as_next,
                _segment(template.closer(block.role), is_trained & train_on_closer),
            )
            return F.concat(
                F.flatten(F.transform(block.texts, format_turn)),
                F.array_compact(F.array(suffix)),
            )

        return F.concat(
            F.array(_segment(F.lit(template.begin))),
            F.flatten(F.transform(blocks, format_block)),
        )

    blocks = F.flatten(
        F.transform(chunk_array(F.col("turns"), _CHUNK_SIZE), _group_consecutive_turns)
    )
    segmented = chats.select(*key_cols, let(blocks, build_segments).alias("segments"))
    formatted = F.array_join("segments.text", "").alias("formatted")
    return segmented.select(
        *key_cols, formatted, _loss_spans(F.col("segments")).alias("loss_spans")
    )


def _segment(text: Column, is_trained: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(is_trained).alias("trained"))


def _group_consecutive_turns(turns: Column) -> Column:
    """Group consecutive turns with the same role into ``(role, texts)`` blocks."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        is_same_role = last_block.role == turn.role
        texts = F.when(
            is_same_role, F.concat(last_block.texts, F.array(turn.text))
        ).otherwise(F.array(turn.text))
        prev_blocks = F.when(
            is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
        ).otherwise(blocks)
        return F.concat(
            prev_blocks,
            F.array(F.struct(turn.role.alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _loss_spans(segments: Column) -> Column:
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")

    def make_state(offset: Column, spans: Column = empty_spans) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def merge_segment(state: Column, segment: Column) -> Column:
        span = F.struct(
            state.offset.alias("start"), F.length(segment.text).alias("length")
        )
        spans = F.when(segment.trained, F.concat(state.spans, F.array(span))).otherwise(
            state.spans
        )
        return make_state(state.offset + F.length(segment.text), spans)

    def merge_chunk(state: Column, chunk: Column) -> Column:
        chunk_state = F.aggregate(chunk, make_state(state.offset), merge_segment)
        return let(
            chunk_state,
            lambda result: make_state(
                result.offset, F.concat(state.spans, result.spans)
            ),
        )

    return F.aggregate(
        chunk_array(segments, _CHUNK_SIZE), make_state(F.lit(0)), merge_chunk
    ).spans
