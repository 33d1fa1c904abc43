"""Render normalized turns as training text with a loss mask, escaping messages to prevent special token injection."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.chat_layouts import DEFAULT_LAYOUTS, ChatLayout, normalize_turns
from lockstep.llm.expressions import let, cumulative_sum, extract_substrings


def _markers_overlap(first: str, second: str) -> bool:
    """Check whether ``second`` is a proper substring of ``first`` or starts with a proper suffix of it."""
    return (
        first != second
        and second in first
        or any(second.startswith(first[i:]) for i in range(1, len(first)))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    special token (these three markers and the ``reserved`` strings).
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = self.controls[:3]
        if len(set(markers)) < 3 or any(
            len(token) < 2 or "\\" in token for token in self.controls
        ):
            raise ValueError(
                "markers must differ, and a control string needs two characters and no backslash"
            )
        for marker, token in product(markers, self.controls):
            if _markers_overlap(marker, token) or _markers_overlap(token, marker):
                raise ValueError(
                    f"{marker!r} and {token!r} overlap, so a text could complete one with the other"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def render(self, turns: Column) -> Column:
        """Return a struct of the rendered ``text`` and ``loss_spans``, the code point ranges of ``trained_role`` texts."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start), self.escape(turn["role"]), F.lit(self.role_end)
            )
            turn_text = F.concat(
                header, self.escape(turn["text"]), F.lit(self.turn_end)
            )
            loss_offset = F.when(turn["role"] == self.trained_role, F.length(header))
            return F.struct(turn_text.alias("whole"), loss_offset.alias("trained_from"))

        def build_loss_span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn["whole"]) + turn["trained_from"]
            return F.struct(
                start.alias("start"), (end - len(self.turn_end)).alias("end")
            )

        def concat_turns(rendered: Column) -> Column:
            spans = F.zip_with(
                rendered,
                cumulative_sum(
                    F.transform(rendered["whole"], lambda text: F.length(text))
                ),
                build_loss_span,
            )
            loss_spans = F.filter(spans, lambda span: span["start"].isNotNull())
            return F.struct(
                F.array_join(rendered["whole"], "").alias("text"),
                loss_spans.alias("loss_spans"),
            )

        return let(F.transform(turns, render_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse rendered ``text`` back into turns."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(parts[1]).alias("text")
            )

        rendered_turns = F.array_remove(F.split(text, re.escape(self.turn_end)), "")
        return F.transform(
            F.transform(
                rendered_turns, lambda turn: F.split(turn, re.escape(self.role_end))
            ),
            parse_turn,
        )

    def trained_texts(self, text: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by ``loss_spans``."""
        return F.transform(extract_substrings(text, loss_spans), self.unescape)

    def escape(self, text: Column) -> Column:
        special_token_pattern = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(text, rf"(?s)(?=\\|{special_token_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    df: DataFrame,
    column: str = "record",
    layouts: Sequence[ChatLayout] = DEFAULT_LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Apply :func:`normalize_turns` and add the rendered ``text`` and ``loss_spans`` to the ``chat`` struct.

    Both fields are null when ``turns`` is null. Turns with empty text are kept, and long texts are not truncated.
    """
    chat = F.col("chat")

    def add_rendered_fields(rendered: Column) -> Column:
        return chat.withField("text", rendered["text"]).withField(
            "loss_spans", rendered["loss_spans"]
        )

    return normalize_turns(df, column, layouts).withColumn(
        "chat", let(template.render(chat["turns"]), add_rendered_fields)
    )
