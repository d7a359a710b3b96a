"""Reconstruct conversations from event logs and render them as training text.

The event schema is ``conv_id, turn, message_id, seq, kind, role, text``. The first three columns
identify the message, and ``seq`` orders that message's events. ``kind`` is one of:

* ``message``: starts the message, with any initial text;
* ``delta``: appends streamed text;
* ``edit``: replaces the text;
* ``regenerate``: discards the current response and starts a new one;
* ``delete``: deletes the message.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, a ``<`` followed
by zero or more backslashes and a ``|`` is escaped with an extra backslash. This prevents marker
injection, leaves ordinary text unchanged, and is reversible.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")
TURNS_PER_BLOCK = 256
CHARS_PER_PART = 1 << 20

_ESCAPED_MARKER = re.compile(r"<\\(\\*+)\|")
_ESCAPED_IN_ROLE = re.compile(r"\\([\\n])")


def turn_block_index(turns_per_block: int = TURNS_PER_BLOCK) -> Column:
    """Return the block index of a row's ``turn``. Null and negative turns map to block 0."""
    return greatest(floor(col("turn") / turns_per_block), lit(0)).alias("block")


def replay_events(
    events_df: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Return the final state of each message as ``conv_id, block, turn, seq, role, text``.

    Events are partitioned by conversation and ``block`` of turns, which splits long conversations,
    and rendering reuses this shuffle. A message takes the text of its last non-delta event plus any
    later deltas, its latest non-null role, and the ``seq`` of its first event.

    Redelivered events are deduplicated, and events with a null or unknown kind are ignored. A null
    text or role becomes an empty string. A null ``turn`` or ``seq`` sorts first, ties are broken by
    ``EVENT_KINDS`` order and then by text, and null IDs are treated as ordinary keys. Other columns
    are ignored.
    """
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind")).alias("precedence")
    event = struct("seq", precedence, "kind", "text", "role")
    block = turn_block_index(turns_per_block)
    message_events_df = (
        events_df.where(col("kind").isin(*EVENT_KINDS))
        .select("conv_id", block, "turn", "message_id", event.alias("event"))
        .repartition("conv_id", "block")
        .groupBy("conv_id", "block", "turn", "message_id")
        .agg(sort_array(collect_set("event")).alias("events"))
    )
    reset_indices = transform(
        "events", lambda event, index: when(event["kind"] != "delta", index)
    )
    active_events = F.slice(
        "events", coalesce(array_max(reset_indices), lit(0)) + 1, size("events")
    )
    role = coalesce(try_element_at(array_compact("events.role"), lit(-1)), lit(""))
    return message_events_df.where(active_events[0]["kind"] != "delete").select(
        "conv_id",
        "block",
        "turn",
        col("events")[0]["seq"].alias("seq"),
        role.alias("role"),
        array_join(active_events["text"], "").alias("text"),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _escape_role(role: Column) -> Column:
    """Escape markers, plus backslashes and newlines so that the role stays on one line."""
    escaped = replace(role, lit("\\"), lit("\\\\"))
    return _escape(replace(escaped, lit("\n"), lit("\\n")))


def render_messages(
    messages_df: DataFrame, chars_per_part: int = CHARS_PER_PART
) -> DataFrame:
    """Render replayed messages as transcripts: ``conv_id, block, part, text, loss_spans``.

    Most conversations fit in one row. Longer ones are split at turn boundaries to limit row size;
    concatenate their texts in ``block, part`` order to get the full transcript. ``loss_spans``
    holds the zero-based ``start`` and ``end`` code point offsets of each assistant text in the row.
    Messages within a turn are ordered by ``seq``, role and text.
    """
    header = concat(lit(TURN_START), _escape_role(col("role")), lit("\n"))
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "seq", "role", "body"
    )
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_length = length("header") + length("body") + len(TURN_END)
    body_start = col("offset") + length("header")
    rendered_turn = struct(
        "offset",
        concat("header", "body", lit(TURN_END)).alias("text"),
        when(col("role") == TRAINED_ROLE, body_start).alias("start"),
        (body_start + length("body")).alias("end"),
    )
    parts_df = (
        messages_df.withColumns({"header": header, "body": _escape(col("text"))})
        .withColumn("offset", F.sum(turn_length).over(cumulative_window) - turn_length)
        .groupBy(
            "conv_id", "block", floor(col("offset") / chars_per_part).alias("part")
        )
        .agg(
            sort_array(collect_list(rendered_turn)).alias("turns"),
            F.min("offset").alias("origin"),
        )
    )

    def to_loss_span(turn: Column) -> Column:
        return struct(
            *[(turn[field] - col("origin")).alias(field) for field in ("start", "end")]
        )

    loss_spans = transform(
        F.filter("turns", lambda turn: turn["start"].isNotNull()), to_loss_span
    )
    text = array_join("turns.text", "").alias("text")
    return parts_df.select(
        "conv_id", "block", "part", text, loss_spans.alias("loss_spans")
    )


def format_conversations(events_df: DataFrame) -> DataFrame:
    """Replay an event log and render it as transcripts. An empty log produces no rows."""
    return render_messages(replay_events(events_df))


def unescape(text: str) -> str:
    """Reverse the marker escaping applied during rendering."""
    return _ESCAPED_MARKER.sub(r"<\1|", text)


def parse_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a rendered transcript."""
    for turn in transcript.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(TURN_END).partition("\n")
        role = _ESCAPED_IN_ROLE.sub(
            lambda match: match[1].replace("n", "\n"), unescape(role)
        )
        yield role, unescape(text)
