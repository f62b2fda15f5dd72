"""Reconstruct conversations from event logs and render them as training text.

A log has the schema given by ``EVENT_COLUMNS``. ``conv_id``, ``turn`` and ``message_id`` identify a
message, and ``seq`` orders its events. An event's ``kind`` is one of:

- ``start`` opens the message with its ``role`` and any initial ``text``;
- ``delta`` appends streamed text, unless it belongs to an abandoned ``attempt``;
- ``edit`` replaces the text;
- ``regenerate`` discards the text and begins a new ``attempt``;
- ``delete`` removes the message permanently.

Other kinds, including null, are ignored. Duplicate events are counted once, and ties on ``seq``
are broken by the remaining columns. Messages are ordered by ``turn``, then by ``message_id``; nulls
always sort last, and all rows with a null ``conv_id`` form one conversation. Null text and roles are
treated as empty, a null attempt as 0, other columns are ignored and an empty log produces no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from emberline.functions.sql import aggregate
from emberline.llm.arrays import batch_by_size, map_partitions
from emberline.llm.shuffles import is_broadcastable, skew_safe_join, settle

EVENT_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "message_id": "bigint",
    "seq": "bigint",
    "kind": "string",
    "attempt": "int",
    "role": "string",
    "text": "string",
}
TRAINED_ROLE = "assistant"
TURNS_PER_TASK = 1_000
SEGMENT_CHARS = 1 << 20


class Message(NamedTuple):
    conv_id: int | None
    turn: int | None
    message_id: int | None
    role: str
    text: str


@dataclass(frozen=True)
class Template:
    """A chat template that renders each turn as ``opening``, the role, ``separator``, the text and ``closing``.

    These markers and the ``reserved`` strings, which common tokenizers treat as control tokens,
    are escaped in roles and texts by inserting a backslash after their first character. If
    backslashes are already present there, one more is added, so that escaping is reversible. All
    other text is left unchanged.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: str) -> str:
        return re.sub(self._first_character, r"\1\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._first_character + r"\\", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns as one string, and return it with its loss spans as code point offsets."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role == TRAINED_ROLE and body:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(header + body + self.closing)
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered string."""
        for turn in formatted.split(self.opening)[1:]:
            role, _, text = turn.removesuffix(self.closing).partition(self.separator)
            yield self.unescape(role), self.unescape(text)

    @cached_property
    def _first_character(self) -> str:
        """A regex that matches the first character of a control string, escaped or not."""
        return "({})".format(
            "|".join(
                rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
                for control in self.controls
            )
        )


DEFAULT_TEMPLATE = Template()


def get_final_messages(
    events: DataFrame, turns_per_task: int = TURNS_PER_TASK
) -> DataFrame:
    """Replay the log and return the final state of each non-deleted message, with the fields of ``Message``."""
    schema = ", ".join(f"{name} {EVENT_COLUMNS[name]}" for name in Message._fields)
    return map_partitions(
        _partition_and_sort_events(events, turns_per_task).drop("stretch"),
        _replay_events,
        schema,
    )


def format_conversations(
    events: DataFrame,
    template: Template = DEFAULT_TEMPLATE,
    turns_per_task: int = TURNS_PER_TASK,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Replay a log and render it as ``formatted`` text with its ``loss_spans``, in one shuffle.

    Each conversation is one row unless it exceeds ``turns_per_task`` turns, which are then distributed across
    tasks, or ``segment_chars`` characters. It is then split into *segments* of whole turns, roughly within those
    limits and ordered by ``first_turn`` and ``first_message``. Spans are relative to the start of their segment.
    """
    render = partial(_render_segments, template=template, segment_chars=segment_chars)
    schema = (
        "conv_id bigint, first_turn bigint, first_message bigint, "
        "formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
    )
    return map_partitions(
        _partition_and_sort_events(events, turns_per_task), render, schema
    )


def compute_conversation_digests(
    segments: DataFrame, template: Template = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse rendered conversations and compute digests for auditing them against their source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. SHA-256 cannot be parallelised, so the
    segments of a conversation are streamed through a single task, one at a time.
    """
    sort_keys = map(asc_nulls_last, ("conv_id", "first_turn", "first_message"))
    sorted_segments = (
        segments.repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
        .select("conv_id", "formatted", "loss_spans")
    )
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return map_partitions(
        sorted_segments, partial(_digest_segments, template=template), schema
    )


def _partition_and_sort_events(events: DataFrame, turns_per_task: int) -> DataFrame:
    """Partition and sort the events, adding ``stretch``: a turn-range bucket that is null except in long conversations."""
    typed_events = events.select(
        *(col(name).cast(dtype) for name, dtype in EVENT_COLUMNS.items())
    )
    keyed_events = typed_events.selectExpr("*", "struct(conv_id) AS conversation")
    turn_stats_exprs = (
        "count(DISTINCT turn) AS turns",
        "double(min(turn)) AS first",
        "double(max(turn)) AS last",
    )
    long_conversations = settle(
        aggregate(keyed_events, ["conversation"], *turn_stats_exprs).filter(
            f"turns > {turns_per_task}"
        )
    )
    with_stats = skew_safe_join(
        keyed_events,
        long_conversations,
        "conversation",
        "turn",
        "left",
        is_broadcastable(long_conversations),
    )
    bucket_expr = f"floor((turn - first) / (last - first + 1) * turns / {turns_per_task}) AS stretch"
    partitioned_events = with_stats.selectExpr(*EVENT_COLUMNS, bucket_expr).repartition(
        "conv_id", "stretch"
    )
    return partitioned_events.sortWithinPartitions(*map(asc_nulls_last, EVENT_COLUMNS))


def _replay_events(events: Iterable[tuple]) -> Iterator[Message]:
    deduplicated_events = (event for event, _ in groupby(events))
    for key, message_events in groupby(deduplicated_events, lambda event: event[:3]):
        message_role = ""
        parts = []
        current_attempt = 0
        is_deleted = False
        for *_, kind, attempt, role, text in message_events:
            if kind in ("start", "regenerate"):
                parts, current_attempt = [text], attempt or 0
            elif kind == "edit":
                parts = [text]
            elif kind == "delta" and (attempt or 0) == current_attempt:
                parts.append(text)
            else:
                is_deleted |= kind == "delete"
                continue
            message_role = message_role or role or ""
        if parts and not is_deleted:
            yield Message(*key, message_role, "".join(filter(None, parts)))


def _render_segments(
    events: Iterable[tuple], template: Template, segment_chars: int
) -> Iterator[tuple]:
    markup_chars = len(template.opening + template.separator + template.closing)
    for _, bucket_events in groupby(events, lambda event: (event[0], event[-1])):
        messages = _replay_events(event[:-1] for event in bucket_events)
        for segment in batch_by_size(
            messages, lambda message: markup_chars + len(message.text), segment_chars
        ):
            yield *segment[0][:3], *template.render(
                (message.role, message.text) for message in segment
            )


def _digest_segments(segments: Iterable[tuple], template: Template) -> Iterator[tuple]:
    for conv_id, conv_segments in groupby(segments, lambda segment: segment[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in conv_segments:
            formatted_chars += len(formatted)
            for role, text in template.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = template.unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
