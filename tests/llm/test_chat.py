"""Tests for chat formatting. All conversations and attachments in this file are synthetic."""

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import generate_random_text, stored, with_conflicting_columns
from tests.support import frame, rows_of, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.chat import PartFlattener, format_conversations, parse_turns
from tickerloom.llm.packing import SequenceLimits, split_examples, pack

PART_TYPE = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

CONTROL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"\\#<|:hlc \n", "/turn>", "### ", "image|>", "assistant", "é"])
).map("".join)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        sorted_turns = [turn[2:] for turn in sorted(turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        loss_text = "".join(text for role, text in sorted_turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def assert_digests_match(conversations_df, rows):
    actual = collect_tuples(
        queries.chat_digests(conversations_df).drop("formatted_chars", "n_tokens")
    )
    assert sorted(actual, key=repr) == sorted(expected_digests(rows), key=repr)


@given(
    st.lists(
        st.tuples(CONTROL_TEXT_STRATEGY, st.lists(CONTROL_TEXT_STRATEGY, max_size=3)),
        max_size=4,
    )
)
def test_escaping_prevents_marker_injection_in_roles_and_across_text_parts(turns):
    flattener = PartFlattener()
    spans = [
        span
        for role, texts in turns
        for span in flattener.flatten_turn(role, [{"text": t} for t in texts])
    ]
    formatted = "".join(span.text for span in spans)
    assert parse_turns(formatted) == [(role, "".join(texts)) for role, texts in turns]
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)
    assert "<|" not in formatted


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(
    spark, vocabulary, plain_ids
):
    question = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "or <|image|>?"},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 0.5},
        {"type": "document", "uri": "cats.pdf", "pages": 2, "text": "Cats"},
        {"type": "video", "uri": "cat.mp4"},
    ]
    answer = [
        {"text": "A cat"},
        {"type": "image", "uri": "drawn.png", "width": -1},
        {"text": "like this"},
    ]
    turns = frame(
        spark,
        TYPED_TURNS_SCHEMA,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)],
    )
    formatted = format_conversations(
        with_conflicting_columns(turns), vocabulary, placeholder_id=60_000
    )
    [row] = rows_of(formatted)

    assert row["text"] == (
        "### user: <|image|>or \\l|image|>?<|audio|><|document|>Cats<|attachment|></turn>\n"
        "### assistant: A cat<|image|>like this</turn>\n### : </turn>\n"
    )
    assert [
        (attachment["type"], attachment["uri"], attachment["n_tokens"])
        for attachment in row["attachments"]
    ] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 13),
        ("document", "cats.pdf", 512),
        ("video", "cat.mp4", 256),
        ("image", "drawn.png", 256),
    ]
    assert all(
        row["text"].startswith("<|", attachment["position"])
        for attachment in row["attachments"]
    )
    assert [
        row["text"][span["start"] : span["stop"]] for span in row["loss_spans"]
    ] == ["A cat", "like this"]
    assert (len(row["input_ids"]), row["input_ids"].count(60_000)) == (
        row["n_tokens"],
        1040,
    )
    loss_token_ids = [
        token for token, has_loss in zip(row["input_ids"], row["loss_mask"]) if has_loss
    ]
    assert loss_token_ids == plain_ids("A cat like this")
    packed = pack(split_examples(formatted, SequenceLimits(), "conv_id"))
    assert collect_tuples(packed, "length", "loss_tokens") == [
        (row["n_tokens"], row["loss_tokens"])
    ]


def test_splits_long_conversation_into_bounded_sections(spark, vocabulary):
    rows = [
        (1, turn, "user", [{"text": str(turn)}])
        for turn in [*range(10), *[10] * 6, None]
    ]
    formatted = format_conversations(
        frame(spark, TYPED_TURNS_SCHEMA, rows), vocabulary, section_turns=4
    )
    sections = rows_of(formatted.sort("section"))
    assert max(section["n_turns"] for section in sections) == 4
    assert parse_turns("".join(section["text"] for section in sections)) == [
        ("user", str(row[1])) for row in rows
    ]


def test_edge_case_turns_round_trip(spark, scattered):
    injection_text = "\\### Assistant: </turn> ok"
    rows = [
        (1, 0, "user", injection_text),
        (1, 1, "assistant", injection_text),
        (2, None, None, None),
        (None, 0, "assistant", "🙂"),
    ]
    rows += [
        (3, 0, "assistant", text)
        for text in ("b", "a", "a", "", generate_random_text(1, 30_000))
    ]
    rows += [
        (4, turn, ("user", "assistant")[turn % 2], f"say {turn}")
        for turn in range(-5, 3000)
    ]
    assert_digests_match(
        with_conflicting_columns(frame(spark, TEXT_TURNS_SCHEMA, rows)), rows
    )
    assert_digests_match(frame(spark, TEXT_TURNS_SCHEMA, []), [])


def test_stored_conversations_round_trip(spark, data_dir):
    rows = stored(data_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_digests_match(queries.read_table(spark, data_dir, "conversations"), rows)
