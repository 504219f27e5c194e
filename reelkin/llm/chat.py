"""Format conversations as training examples that fit a token budget.

Each conversation is split into windows of whole turns using prefix sums of their token counts.
Every window starts with the system turn and repeats a few turns of history. An assistant turn is a
training target only in the first window that contains it, so it contributes to the loss once.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelkin.llm.text import split_batches, sanitize_text
from reelkin.llm.tokenizer import ID_BYTES, broadcast_encoder
from reelkin.plans.ranking import rank_large_groups
from reelkin.plans.scratch import materialize, materialize_with_count
from reelkin.plans.skew import look_up

SYSTEM, ASSISTANT = "system", "assistant"

_WINDOWS_PER_BATCH = 256
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``divider``, text, ``closing`` and a newline.

    Within a role or text, these delimiters and the ``reserved`` strings are escaped by inserting a
    backslash after their first character, in addition to any already there. Other text is unchanged.
    """

    opening: str = "[INST]"
    divider: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        for control in self._controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(f"{control!r} could not be told from text next to it.")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    @property
    def footer(self) -> str:
        return self.closing + "\n"

    def _any_control(self, pattern_template: str) -> str:
        parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self._controls
        ]
        return "|".join(
            pattern_template.format(lead=lead, rest=rest) for lead, rest in parts
        )

    def escape(self, text: Column | str) -> Column:
        return regexp_replace(text, self._any_control(r"{lead}(?=\\*+{rest})"), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        return regexp_replace(
            text, self._any_control(r"\\(?<={lead}\\)(?=\\*+{rest})"), ""
        )

    def header(self, role: Column | str) -> Column:
        return concat(lit(self.opening), self.escape(role), lit(self.divider))

    def read_turns(self, text: Column | str) -> Column:
        """Parse formatted text into an array of unescaped ``(role, text)`` structs, one per turn."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = substr(formatted_turn, lit(len(self.opening) + 1))
            parts = split(body, re.escape(self.divider), 2)
            role = self.unescape(parts[0])
            content = self.unescape(parts[1])
            return struct(role.alias("role"), content.alias("text"))

        return transform(
            array_remove(split(text, re.escape(self.footer)), ""), parse_turn
        )

    def read_targets(self, text: Column | str, loss_spans: Column | str) -> Column:
        """Extract and unescape the substrings of formatted text covered by ``loss_spans``."""
        return transform(
            loss_spans,
            lambda span: self.unescape(substr(text, span.start + 1, span.length)),
        )


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the ``tokens`` in a window and on the history it repeats from earlier turns."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def spans(
        self, token_counts: list[int], n_pinned: int, start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the turn indices ``(history_start, start, stop)`` of each window.

        Turns from ``history_start`` up to ``start`` are repeated history, and every window also
        includes the first ``n_pinned`` turns. Turns before the ``start`` argument were already
        emitted elsewhere. History is trimmed as needed to fit the window's first new turn.
        """
        prefix_sums = list(accumulate(token_counts, initial=0))
        capacity = self.tokens - prefix_sums[n_pinned]
        while start < len(token_counts):
            first_new = max(start, n_pinned)
            min_stop = min(first_new + 1, len(token_counts))
            min_offset = max(
                prefix_sums[first_new] - self.history_tokens,
                prefix_sums[min_stop] - capacity,
            )
            history_start = bisect_left(
                prefix_sums,
                min_offset,
                max(n_pinned, first_new - self.history_turns),
                first_new,
            )
            stop = max(
                min_stop,
                bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            )
            yield history_start, start, stop
            start = stop


def _build_windows(
    turns: list[dict], footer: str, budget: TokenBudget, encode: Callable[[str], bytes]
) -> Iterator[dict]:
    """Yield a segment's windows, tokenizing header, text and footer separately to align the mask."""
    turn_parts = [(turn["header"], turn["text"], footer) for turn in turns]
    encoded_turns = [[encode(part) for part in turn] for turn in turn_parts]
    token_counts = [sum(map(len, turn)) // ID_BYTES for turn in encoded_turns]
    n_pinned = int(turns[0]["role"] == SYSTEM and not turns[0]["position"])
    n_overlap = sum(turn["position"] < turn["segment"] for turn in turns)

    for history_start, start, stop in budget.spans(token_counts, n_pinned, n_overlap):
        turn_indices = [*range(n_pinned), *range(history_start, stop)]
        text_parts = [part for i in turn_indices for part in turn_parts[i]]
        token_parts = [part for i in turn_indices for part in encoded_turns[i]]
        is_target = np.zeros(len(text_parts), bool)
        is_target[1::3] = [
            i >= start and turns[i]["role"] == ASSISTANT for i in turn_indices
        ]
        offsets = list(accumulate(map(len, text_parts), initial=0))
        loss_mask = is_target.repeat([len(part) // ID_BYTES for part in token_parts])
        yield {
            "conv_id": turns[0]["conv_id"],
            "first_turn": turns[0]["segment"] + start - n_overlap,
            "n_repeated": len(turn_indices) - (stop - start),
            "text": "".join(text_parts),
            "loss_spans": [
                (offsets[i], len(text_parts[i])) for i in np.flatnonzero(is_target)
            ],
            "token_ids": np.frombuffer(b"".join(token_parts), "<i4"),
            "loss_mask": loss_mask,
            "over_budget": len(loss_mask) > budget.tokens,
        }


def _assign_segments(
    turns: DataFrame, order_by: list, segment_turns: int, history_turns: int
) -> DataFrame:
    """Split conversations into segments of ``segment_turns`` turns, each processed by one task.

    Adds ``segment``, the position of the segment's first turn. Only conversations longer than one
    segment are ranked; in the others ``position`` is 0. The system turn is replicated to every
    segment, and the last ``history_turns`` turns of each segment are copied to the next.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids, n_long = materialize_with_count(
        turn_counts.where(col("count") > segment_turns).select("conv_id")
    )
    default_columns = {"position": expr("0L"), "segment": expr("0L")}
    if not n_long:
        return turns.withColumns(default_columns)

    long_conv_df = look_up(turns, long_conv_ids, "conv_id", n_long, "left_semi")
    long_conv_df = materialize(
        long_conv_df.withColumn("row_id", monotonically_increasing_id())
    )
    max_position_expr = f"if(position = 0 AND role = '{SYSTEM}', group_size, position + {history_turns})"
    segments_expr = f"sequence(position - position % {segment_turns}, least({max_position_expr}, group_size - 1), {segment_turns})"
    segmented_df = (
        rank_large_groups(long_conv_df, ["conv_id"], [*order_by, "row_id"])
        .withColumn("position", expr("rank - 1"))
        .selectExpr(*turns.columns, "position", f"explode({segments_expr}) AS segment")
    )
    short_conv_df = look_up(turns, long_conv_ids, "conv_id", n_long, "left_anti")
    return short_conv_df.withColumns(default_columns).unionByName(segmented_df)


def format_conversations(
    turns: DataFrame,
    *,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
    segment_turns: int = 4096,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training examples, one row per window.

    Each window has ``conv_id``, the formatted ``text`` with ``loss_spans`` in code points, and
    ``token_ids`` with a ``loss_mask``. The spans and mask cover only the text of new assistant
    turns. The first ``n_repeated`` turns are repeated from earlier windows, and ``first_turn`` is
    the zero-based position of the first new turn. Turns are never truncated: if one does not fit
    alongside the system turn, its window is flagged ``over_budget``. A new window also starts
    every ``segment_turns`` turns, which bounds the number of turns a task holds in memory.

    Each input row is a turn; duplicates are kept. Turns are ordered by ``turn`` with nulls last,
    then by role and text, where null is treated as an empty string. Only a conversation's first
    turn can be its system turn. Rows with a null ``conv_id`` and any extra columns are ignored.
    """
    get_encoder = broadcast_encoder(turns.sparkSession, vocabulary)

    def build_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        windows = (
            window
            for _, segment in groupby(
                rows, lambda row: (row["conv_id"], row["segment"])
            )
            for window in _build_windows(
                list(segment), template.footer, budget, get_encoder()
            )
        )
        for window_batch in batched(windows, _WINDOWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(window_batch, _WINDOW_SCHEMA)

    turns = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    order_by = [asc_nulls_last("turn"), "role", "text"]
    return (
        _assign_segments(turns, order_by, segment_turns, budget.history_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "position", *order_by)
        .withColumns(
            {"header": template.header("role"), "text": template.escape("text")}
        )
        .drop("turn")
        .mapInArrow(build_window_batches, from_arrow_schema(_WINDOW_SCHEMA))
    )
