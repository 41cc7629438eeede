"""Render conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.corpus import null_as_empty
from tapledger.plans.ordered import with_position


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a message as ``start role body text end``.

    Consecutive turns with the same role are merged into one message, separated by ``joint``.

    The control strings are these delimiters plus the ``reserved`` strings of other templates. Within a text or role,
    each is escaped with a backslash after its first character, or an extra one if it already looks escaped. All
    other content is unchanged, so content cannot inject a turn and escaping is always reversible.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    joint: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings differ, have two characters or more, and hold no backslash"
            )
        for control in controls:
            if any(
                control[0] in other[1:]
                or (other != control and other.startswith(control))
                for other in controls
            ):
                raise ValueError(f"{control} could overlap with a control string")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in content."""
        return self.start, self.body, self.joint, self.end, *self.reserved

    def _opening(self) -> str:
        """Return a regex matching the first character of any control string, escaped or not."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return F.regexp_replace(text, self._opening(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, rf"({self._opening()})\\", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_role: str = "assistant",
    turns_per_part: int = 512,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` as ``(conv_id, part, n_turns, n_messages, text, loss_spans)``.

    ``loss_spans`` holds the ``(start, end)`` code point offsets of each text from ``trained_role``. Each conversation
    produces one row (part 0) unless it exceeds ``turns_per_part`` turns. Longer conversations are split into parts,
    which caps the number of turns collected per group. A message can span parts and is counted in the part where it
    starts. Concatenating the parts gives the same text regardless of where they are split.

    Null texts and roles are treated as empty strings, and text length is unlimited. Null turn numbers sort last, and
    ties are broken by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        null_as_empty("role").alias("role"),
        null_as_empty("text").alias("text"),
    )
    numbered = with_position(
        turns, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"]
    )
    turn = F.struct(
        "position",
        *[template.escape(F.col(name)).alias(name) for name in ("role", "text")],
    )
    # Replicate boundary turns to the adjacent part, so each part knows the preceding and following roles.
    index_in_part = (F.col("position") - 1) % turns_per_part
    shift = F.col("shift")
    starts_part = (index_in_part == 0) & (F.col("position") > 1)
    ends_part = index_in_part == turns_per_part - 1
    shifts = F.array(F.when(starts_part, -1), F.lit(0), F.when(ends_part, 1))
    is_continuation = F.col("role_before").eqNullSafe(F.col("messages")[0]["role"])
    segments = F.transform(
        "messages", lambda message, index: _build_segments(message, index, template)
    )
    return (
        numbered.select(
            "conv_id",
            "position",
            turn.alias("turn"),
            F.explode(F.array_compact(shifts)).alias("shift"),
        )
        .groupBy(
            "conv_id",
            (F.floor((F.col("position") - 1) / turns_per_part) + shift).alias("part"),
        )
        .agg(
            F.count_if(shift == 0).alias("n_turns"),
            F.sort_array(F.collect_list(F.when(shift == 0, F.col("turn")))).alias(
                "turns"
            ),
            F.max(F.when(shift == 1, F.col("turn.role"))).alias("role_before"),
            F.max(F.when(shift == -1, F.col("turn.role"))).alias("role_after"),
        )
        .filter("n_turns > 0")
        .withColumn("messages", _merge_consecutive_turns(F.col("turns")))
        .withColumn("segments", F.flatten(segments))
        .select(
            "conv_id",
            "part",
            "n_turns",
            (F.size("messages") - is_continuation.cast("int")).alias("n_messages"),
            F.array_join(F.transform("segments", _render_segment), "").alias("text"),
            _compute_loss_spans(F.col("segments"), trained_role).alias("loss_spans"),
        )
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role, returning an array of ``(role, texts)`` messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        last = F.get(messages, F.size(messages) - 1)
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        with_merged_turn = F.array_append(
            preceding, build_message(F.array_append(last["texts"], turn["text"]))
        )
        with_new_message = F.array_append(
            messages, build_message(F.array(turn["text"]))
        )
        return F.when(last["role"] == turn["role"], with_merged_turn).otherwise(
            with_new_message
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_segments(
    message: Column, message_index: Column, template: ChatTemplate
) -> Column:
    """Build a segment for each text in a message, holding its role, leading markup, text and trailing markup."""
    continues_from_previous = (message_index == 0) & (
        message["role"] == F.col("role_before")
    )
    continues_in_next = (message_index == F.size("messages") - 1) & (
        message["role"] == F.col("role_after")
    )
    header = F.concat(F.lit(template.start), message["role"], F.lit(template.body))
    prefix = F.when(continues_from_previous, template.joint).otherwise(header)
    suffix = F.when(continues_in_next, "").otherwise(template.end)
    return F.transform(
        message["texts"],
        lambda text, index: F.struct(
            message["role"].alias("role"),
            F.when(index == 0, prefix).otherwise(template.joint).alias("before"),
            text.alias("text"),
            F.when(index == F.size(message["texts"]) - 1, suffix)
            .otherwise("")
            .alias("after"),
        ),
    )


def _render_segment(segment: Column) -> Column:
    return F.concat(segment["before"], segment["text"], segment["after"])


def _compute_loss_spans(segments: Column, trained_role: str) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["length"] + F.length(segment["before"])
        end = start + F.length(segment["text"])
        with_new_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment["role"] == trained_role, with_new_span).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + F.length(segment["after"])).alias("length"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(segments, initial, add_segment)["spans"]


def parse_chat(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a complete formatted conversation into an array of its original ``(role, text)`` turns."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, template.body, 1)
        role = template.unescape(F.substring_index(header, template.start, -1))
        texts = F.split(
            F.substring_index(message, template.body, -1), re.escape(template.joint)
        )
        return F.transform(
            texts,
            lambda content: F.struct(
                role.alias("role"), template.unescape(content).alias("text")
            ),
        )

    messages = F.filter(
        F.split(text, re.escape(template.end)), lambda message: message != ""
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: template.unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
