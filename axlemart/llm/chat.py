"""Reconstruct conversations from an event log and render them for training.

The log has the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first
three identify a message, and ``seq`` orders its events:

- ``message`` creates the message with its role and initial text;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` discards the accumulated text and restarts from the event's text;
- ``delete`` marks the message as deleted until a ``message``, ``edit`` or ``regenerate`` event restores it.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Message text is escaped by inserting a backslash
into each ``<|``, including occurrences that are already escaped. This prevents text from injecting a turn
and makes the round trip lossless. Roles are percent-encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axlemart.functions.names import ascending
from axlemart.llm.arrays import ROW_BYTES, SLICE_BYTES, rebatch_by_size

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

TRAINED_ROLE = "assistant"

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)

_PART_SCHEMA = "page bigint, part int, n_turns bigint, text string, loss_spans array<struct<start: int, stop: int>>"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """Escape every ``<|``, the prefix of all special tokens."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def _replay_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Replay one message's events and return its final role and text, or None if it ends up deleted."""
    role, chunks, is_deleted = "", [], False
    for _, duplicates in groupby(
        events, lambda event: (event.seq, event.kind, event.role, event.text)
    ):
        event = next(duplicates)
        role = role if event.role is None else event.role
        if event.kind != "delta":
            chunks, is_deleted = [], event.kind == "delete"
        chunks.append(event.text or "")
    return None if is_deleted else (role, "".join(chunks))


def _render_messages(
    messages: Iterable[tuple[str, str]], max_chars: int
) -> Iterator[dict]:
    """Apply the chat template, starting a new part after any turn that brings the length to ``max_chars`` or more."""
    turns, loss_spans, length = [], [], 0
    for role, text in messages:
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            loss_spans.append(
                {
                    "start": length + len(header),
                    "stop": length + len(header) + len(body),
                }
            )
        turns.append(header + body + TURN_END)
        length += len(turns[-1])
        if length >= max_chars:
            yield {
                "n_turns": len(turns),
                "text": "".join(turns),
                "loss_spans": loss_spans,
            }
            turns, loss_spans, length = [], [], 0
    if turns:
        yield {"n_turns": len(turns), "text": "".join(turns), "loss_spans": loss_spans}


def _map_partitions(
    sorted_df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's rows. It must yield ``conv_id`` and the columns in ``output_ddl``."""
    schema = StructType(
        [sorted_df.schema["conv_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", column_names)
        buffer = []
        buffer_size = 0
        rows = (
            row
            for batch in rebatch_by_size(batches)
            for row in map(make_row, *batch.to_pydict().values())
        )
        for result in func(rows):
            buffer.append(result)
            buffer_size += ROW_BYTES + len(result.get("text", ""))
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    column_names = sorted_df.columns
    return sorted_df.mapInArrow(process_partition, schema)


def format_conversations(
    events: DataFrame, turns_per_page: int = 512, max_chars: int = 1 << 20
) -> DataFrame:
    """Return the rendered ``text`` of each conversation, with ``n_turns`` and the ``loss_spans`` to train on.

    The spans cover exactly the assistant's text, as zero-based code point offsets with an exclusive
    ``stop``. A typical conversation produces one row. A very large one is split by turn into pages, which
    are rebuilt in parallel, and by length into parts. Concatenate by ``page`` and ``part`` to reassemble it.

    Nulls sort last, and null IDs are treated as regular key values. A null text or role is treated as empty.
    Redelivered events are deduplicated, and ties on ``seq`` are broken by ``EVENT_KINDS`` order, then by
    text. Unknown event kinds are ignored. A conversation with no remaining messages produces no rows.
    """

    def rebuild_conversations(sorted_events: Iterator[tuple]) -> Iterator[dict]:
        for (conv_id, page), page_events in groupby(
            sorted_events, lambda event: (event.conv_id, event.page)
        ):
            messages = (
                _replay_events(message_events)
                for _, message_events in groupby(
                    page_events, lambda event: (event.turn, event.message_id)
                )
            )
            for part_idx, part in enumerate(
                _render_messages(filter(None, messages), max_chars)
            ):
                yield {"conv_id": conv_id, "page": page, "part": part_idx, **part}

    valid_events = events.where(col("kind").isin(*EVENT_KINDS)).selectExpr(
        "conv_id",
        f"turn DIV {turns_per_page:d} AS page",
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        "text",
    )
    kind_order = array_position(lit(list(EVENT_KINDS)), col("kind"))
    sort_keys = [
        *ascending(["conv_id", "turn", "message_id", "seq"]),
        kind_order,
        *ascending(["text", "role"]),
    ]
    return _map_partitions(
        valid_events.repartition("conv_id", "page").sortWithinPartitions(*sort_keys),
        rebuild_conversations,
        _PART_SCHEMA,
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and checksum the training input for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each role and text, both newline-terminated;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``.
    Partial SHA-256 digests cannot be merged, so a conversation's parts stream through one task in order.
    """

    def compute_digests(parts: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, conv_parts in groupby(parts, lambda part: part.conv_id):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for part in conv_parts:
                for role, text in _TURN_PATTERN.findall(part.text):
                    turns_hash.update(f"{unquote(role)}\n{unescape(text)}\n".encode())
                    counts["n_turns"] += 1
                for span in part.loss_spans:
                    loss_text = unescape(part.text[span["start"] : span["stop"]])
                    loss_hash.update(loss_text.encode())
                    counts["loss_chars"] += len(loss_text)
                counts["formatted_chars"] += len(part.text)
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **counts,
            }

    parts = formatted.select(
        "conv_id", "page", "part", "text", "loss_spans"
    ).repartition("conv_id")
    return _map_partitions(
        parts.sortWithinPartitions(*ascending(["conv_id", "page", "part"])),
        compute_digests,
        _DIGEST_SCHEMA,
    )
