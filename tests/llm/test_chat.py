"""Tests for chat formatting. All chat turns in this file are synthetic."""

import random

from newstide.llm.chat import (
    replay_events,
    format_conversations,
    parse_turns,
    render_messages,
    unescape,
)
from tests.llm.support import (
    get_executed_plan,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\\\\",
    "n",
    "\n",
    "$1",
    "😀",
    "ok",
]


def get_loss_span_texts(part):
    return [unescape(part.text[span.start : span.end]) for span in part.loss_spans]


def test_replays_and_renders_events_with_one_shuffle(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 0, 10, 2, "edit", None, "Hello"),
        (1, 1, 11, 3, "message", "assistant", None),
        (1, 1, 11, 4, "delta", None, "Go away"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "Hi "),
        (1, 1, 11, 6, "delta", None, "Hi "),
        (1, 1, 11, 7, "delta", None, "<|there"),
        (1, 1, 11, 8, "typing", None, "ignored"),
        (1, 2, 12, 9, "message", "user", "oops"),
        (1, 2, 12, 10, "delete", None, None),
    ]
    formatted_df = format_conversations(table(spark, events[::-1], EVENTS_SCHEMA))
    assert get_executed_plan(formatted_df).count("Exchange") == 1
    (part,) = formatted_df.collect()
    assert part.text == (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi <\\|there<|im_end|>\n"
    )
    assert get_loss_span_texts(part) == ["Hi <|there"]


def test_shuffled_events_match_sequential_replay(spread_spark):
    rng, events, state = random.Random(1), [], {}
    for seq in range(3000):
        conv_id = rng.randrange(5)
        turn = rng.randrange(60)
        kind = rng.choice(["message", "edit", "regenerate", "delete"] + ["delta"] * 8)
        text, previous_text = rng.choice(FRAGMENTS), state.get((conv_id, turn), "")
        events.append((conv_id, turn, 0, seq, kind, "user", text))
        if kind == "delta":
            state[conv_id, turn] = (
                None if previous_text is None else previous_text + text
            )
        else:
            state[conv_id, turn] = None if kind == "delete" else text
    messages_df = replay_events(
        table(spread_spark, rng.sample(events, len(events)), EVENTS_SCHEMA), 16
    )
    expected = [(*key, text) for key, text in state.items() if text is not None]
    assert to_sorted_tuples(
        messages_df.select("conv_id", "turn", "text")
    ) == to_sorted_tuples(expected)


def test_long_adversarial_conversation_is_split_and_round_trips(spark):
    rng = random.Random(2)

    def adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    turns = [
        (rng.choice(["assistant", "user", adversarial_text()]), adversarial_text())
        for _ in range(1000)
    ]
    turns[500] = ("assistant", "<" + "\\" * 200_000 + "|")
    events = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)
    ]
    parts = render_messages(
        replay_events(table(spark, events, EVENTS_SCHEMA), 100), chars_per_part=2000
    )
    parts = parts.orderBy("block", "part").collect()
    assert len({part.block for part in parts}) == 10 < len(parts)
    assert [turn for part in parts for turn in parse_turns(part.text)] == turns
    loss_texts = [text for part in parts for text in get_loss_span_texts(part)]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_handles_nulls_ties_and_conflicting_columns(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 0, 1, 5, "message", "user", "b"),
        (None, 0, 2, 5, "message", "user", "a"),
        (None, 0, 3, 5, "message", "user", "a"),
        (None, 1, 4, 6, "delta", "assistant", "z"),
        (None, 1, 4, 6, "message", "assistant", "y"),
        (None, 2, 5, 7, None, "user", "no kind"),
    ]
    events_df = with_conflicting_columns(
        table(spark, events, EVENTS_SCHEMA), "block", "event", "part", "offset"
    )
    (part,) = format_conversations(events_df).collect()
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "yz"),
    ]
    assert list(parse_turns(part.text)) == expected
    assert format_conversations(events_df.limit(0)).count() == 0
