"""Format conversations as training text that is guaranteed to parse back to the original turns.

The grammar is `(start role "\\n" text end "\\n")*`, where role and text contain no control strings. A
conversation is first rendered unescaped and parsed. Turns that fail to round-trip are re-rendered at
increasing escape levels until all succeed, so ordinary text is left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm.batches import rows_to_batches, iter_rows, slice_batches
from facetrank.llm.frames import null_to_empty

BLOCK_TURNS = 256

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int32(),
        "n_turns": pa.int32(),
        "n_escaped_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


class Rendering(NamedTuple):
    n_escaped_turns: int
    text: str
    loss_spans: list[tuple[int, int]]


class ChatTemplate:
    """Defines the turn delimiters, other `reserved` strings, and the roles that contribute to the training loss.

    A control string in the content is escaped by replacing its first character with a numeric character
    reference, such as `&#60;`. The same applies to newlines in a role, and to the `&` of content that
    already looks like one of these references.
    """

    def __init__(
        self,
        start: str = "<|im_start|>",
        end: str = "<|im_end|>",
        reserved: Sequence[str] = ("<|endoftext|>",),
        learned_roles: Sequence[str] = ("assistant",),
    ) -> None:
        controls = (start, end, *reserved)
        if any(
            not control or control[0].isdigit() or re.search("[&#;\n]", control)
            for control in controls
        ):
            raise ValueError(
                "A control string cannot be empty, begin with a digit, or hold &, #, ; or a line break."
            )
        if any(
            right.startswith(left[offset:])
            for left in controls
            for right in controls
            for offset in range(1, len(left))
        ):
            raise ValueError(
                "No control string may end as one begins: content could run into the marker after it."
            )
        self.start = start
        self.closing = f"{end}\n"
        self.learned_roles = frozenset(learned_roles)
        control_pattern = "|".join(map(re.escape, controls))
        reference_pattern = (
            f"&#({'|'.join(str(ord(text[0])) for text in (*controls, '&', chr(10)))});"
        )
        self._control = re.compile(control_pattern)
        self._reference = re.compile(reference_pattern)
        self._conflicts = [
            None,
            re.compile(f"(?={control_pattern})."),
            re.compile(f"(?={control_pattern}|{reference_pattern})."),
        ]

    def render(self, turns: Sequence[Turn]) -> Rendering:
        escape_levels = [0] * len(turns)
        for _ in self._conflicts:
            rendered_turns = [
                self._render_turn(turn, level)
                for turn, level in zip(turns, escape_levels)
            ]
            text, offsets = "".join(rendered_turns), [
                0,
                *accumulate(map(len, rendered_turns)),
            ]
            failed_indices = [
                i
                for i, turn in enumerate(turns)
                if self._parse_turn(text, offsets[i]) != (turn, offsets[i + 1])
            ]
            if not failed_indices:
                loss_indices = [
                    i for i, turn in enumerate(turns) if turn.role in self.learned_roles
                ]
                loss_spans = [
                    (
                        text.index("\n", offsets[i]) + 1,
                        offsets[i + 1] - len(self.closing),
                    )
                    for i in loss_indices
                ]
                return Rendering(sum(map(bool, escape_levels)), text, loss_spans)
            for i in failed_indices:
                escape_levels[i] += 1
        raise ValueError("The template's control strings cannot be escaped.")

    def parse(self, text: str) -> Iterator[Turn]:
        position = 0
        while position < len(text):
            if not (parsed := self._parse_turn(text, position)):
                raise ValueError(f"No well-formed turn at character {position}.")
            turn, position = parsed
            yield turn

    def unescape(self, content: str) -> str:
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def _render_turn(self, turn: Turn, escape_level: int) -> str:
        role, text = turn
        if escape_pattern := self._conflicts[escape_level]:
            role, text = (
                escape_pattern.sub(lambda match: f"&#{ord(match[0])};", content)
                for content in turn
            )
            role = role.replace("\n", "&#10;")
        return f"{self.start}{role}\n{text}{self.closing}"

    def _parse_turn(self, text: str, position: int) -> tuple[Turn, int] | None:
        """Return the turn starting at `position` and its end offset, or None if it is malformed."""
        body_start = position + len(self.start)
        control = self._control.search(text, body_start)
        if not (
            text.startswith(self.start, position)
            and control
            and text.startswith(self.closing, control.start())
        ):
            return None
        role, line_break, content = text[body_start : control.start()].partition("\n")
        turn = Turn(self.unescape(role), self.unescape(content))
        return (turn, control.start() + len(self.closing)) if line_break else None


def turn_block_id(turn: Column, block_turns: int = BLOCK_TURNS) -> Column:
    """Return the block id for a turn number. Null turn numbers go into a separate final block."""
    return F.coalesce(F.floor(turn / block_turns), F.lit(2**63 - 1))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
    part_chars: int = 2**22,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training examples.

    Each example has the formatted `text` and its `loss_spans`: end-exclusive code point ranges covering
    the text of the template's `learned_roles`. Most conversations produce one example. Long ones are split
    at turn boundaries, with one `block` per `block_turns` turn numbers, formatted in parallel, and a new
    `part` after `part_chars` characters. Concatenating the examples in that order gives the full conversation.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns are
    sorted by number (nulls last), then role and text, and are not deduplicated. A single turn is never split,
    regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        turn_block_id(F.col("turn"), block_turns).alias("block"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    sorted_turns = (
        rows.repartition("conv_id", "block")
        .sortWithinPartitions(rows.columns)
        .drop("turn")
    )
    return sorted_turns.mapInArrow(
        partial(_format_blocks, template, part_chars),
        from_arrow_schema(_EXAMPLE_SCHEMA),
    )


def _format_blocks(
    template: ChatTemplate, part_chars: int, batches: Iterator[pa.RecordBatch]
):
    def split_into_parts(rows: Iterator[tuple]) -> Iterator[list[Turn]]:
        buffer, size = [], 0
        for *_, role, text in rows:
            if size >= part_chars:
                yield buffer
                buffer, size = [], 0
            buffer.append(Turn(role, text))
            size += len(template.start) + len(role) + len(text) + len(template.closing)
        yield buffer

    examples = (
        (*key, part, len(turns), *template.render(turns))
        for key, rows in groupby(
            iter_rows(slice_batches(batches, "text")), key=lambda row: row[:2]
        )
        for part, turns in enumerate(split_into_parts(rows))
    )
    return rows_to_batches(examples, _EXAMPLE_SCHEMA)
