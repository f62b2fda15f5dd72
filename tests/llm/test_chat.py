"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from emberline.llm.chat import (
    DEFAULT_TEMPLATE,
    EVENT_COLUMNS,
    compute_conversation_digests,
    get_final_messages,
    format_conversations,
)
from tests.llm.corpus import to_multiset, prose, table, add_colliding_columns

EVENT_LOG = [
    (1, 0, 1, 1, "start", None, "user", "Helo"),
    (1, 0, 1, 9, "edit", None, None, "Hello </s>"),
    (1, 1, 2, 2, "start", 0, "assistant", None),
    (1, 1, 2, 3, "delta", 0, None, "A poor"),
    (1, 1, 2, 4, "regenerate", 1, None, None),
    (1, 1, 2, 5, "delta", 1, None, "A good"),
    (1, 1, 2, 5, "delta", 1, None, "A good"),
    (1, 1, 2, 6, "delta", 0, None, " late reply"),
    (1, 1, 2, 7, "delta", 1, None, " answer"),
    (1, 1, 2, 7, "delta", 1, None, "."),
    (1, 1, 2, 8, "rating", 1, None, "five stars"),
    (1, 2, 3, 10, "start", 0, "user", "withdrawn"),
    (1, 2, 3, 11, "delete", 0, None, None),
    (1, 2, 3, 12, "delta", 0, None, " for good"),
    (1, 3, 4, 13, None, None, None, "no kind"),
    (None, None, None, None, "start", None, None, None),
]
TEXT_FRAGMENTS = [*DEFAULT_TEMPLATE.controls, *"<[\\/|\n😀", "s>", "INST]", "|im_end|>"]
adversarial_text = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def make_events_df(spark, rows):
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    return add_colliding_columns(
        table(spark, shuffled_rows, ", ".join(map(" ".join, EVENT_COLUMNS.items())))
    )


def test_final_messages_apply_deltas_edits_and_regenerations(spark):
    expected = [
        (1, 0, 1, "user", "Hello </s>"),
        (1, 1, 2, "assistant", "A good answer."),
        (None, None, None, "", ""),
    ]
    assert to_multiset(
        get_final_messages(make_events_df(spark, EVENT_LOG))
    ) == to_multiset(expected)


def test_renders_conversation_with_loss_span_over_assistant_reply(spark):
    row = (
        format_conversations(make_events_df(spark, EVENT_LOG))
        .filter("conv_id = 1")
        .first()
    )
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>Hello <\\/s><|im_end|><|im_start|>assistant<|im_sep|>A good answer.<|im_end|>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "A good answer."
    ]


@given(st.lists(st.tuples(adversarial_text | st.just("assistant"), adversarial_text)))
def test_control_strings_are_escaped_and_round_trip(turns):
    template = DEFAULT_TEMPLATE
    formatted, spans = template.render(turns)
    assert list(template.parse(formatted)) == turns
    assert not any(control in formatted for control in template.reserved)
    assistant_replies = [text for role, text in turns if role == "assistant" and text]
    assert [
        template.unescape(formatted[start:end]) for start, end in spans
    ] == assistant_replies


def test_ordinary_backslashes_and_brackets_are_not_escaped():
    assert DEFAULT_TEMPLATE.escape(r"a[\i] < \\b <s") == r"a[\i] < \\b <s"


def test_long_conversation_is_split_across_partitions_and_reassembled_in_order(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [
        (turn, ("user", "assistant")[turn % 2], prose(turn, 5) + "[INST]")
        for turn in range(-20, 500)
    ]
    turns += [(499, "assistant", prose(1, 50_000)), (None, "assistant", "last")]
    events = [
        (7, turn, message_id, 0, "start", 0, role, text)
        for message_id, (turn, role, text) in enumerate(turns)
    ]
    segments_df = format_conversations(
        make_events_df(spark, events), turns_per_task=16, segment_chars=400
    )
    assert len(to_multiset(segments_df.selectExpr("spark_partition_id()"))) > 2

    transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    formatted_length = len(DEFAULT_TEMPLATE.render(turn[1:] for turn in turns)[0])
    assert to_multiset(compute_conversation_digests(segments_df)) == to_multiset(
        [(7, len(turns), digests[0], len(loss_text), digests[1], formatted_length)]
    )


def test_short_conversation_is_one_row_regardless_of_turn_numbering(spark):
    numberings = [(-1, 0), (999, 1000), (-(2**63), 2**63 - 1), (5, None)]
    events = [
        (conv_id, turn, 0, 0, "start", 0, "user", "hi")
        for conv_id, turns in enumerate(numberings)
        for turn in turns
    ]
    expected_text = DEFAULT_TEMPLATE.render([("user", "hi")] * 2)[0]
    assert to_multiset(
        format_conversations(make_events_df(spark, events)).select(
            "conv_id", "formatted"
        )
    ) == to_multiset(enumerate([expected_text] * 4))


def test_random_event_log_matches_sequential_replay(spark):
    rng = random.Random(1)
    kinds = ["start", "delta", "delta", "delta", "edit", "regenerate", "other"]
    events = [
        (
            rng.randrange(30),
            rng.randrange(6),
            0,
            seq,
            "delete" if seq % 97 == 0 else rng.choice(kinds),
        )
        + (rng.randrange(2), "assistant", f"<{seq}>")
        for seq in range(1500)
    ]
    texts, attempts = {}, {}
    for *key, _, kind, attempt, _, text in events:
        key = tuple(key)
        if kind in ("start", "regenerate"):
            attempts[key] = attempt
        if kind in ("start", "regenerate", "edit"):
            texts[key] = text
        elif kind == "delta" and attempt == attempts.get(key, 0):
            texts[key] = texts.get(key, "") + text
    active_keys = texts.keys() - {event[:3] for event in events if event[4] == "delete"}
    assert to_multiset(
        get_final_messages(make_events_df(spark, events), turns_per_task=2)
    ) == to_multiset((*key, "assistant", texts[key]) for key in active_keys)


def test_empty_event_log_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_events_df(spark, []))
        ).collect()
        == []
    )
