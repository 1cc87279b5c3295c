"""Tests for quote parsing and thread reconstruction. All messages are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from tablewatch.frames import create_local_df
from tablewatch.llm import quotations
from tests.llm.support import random_text, uses_python_udf, count_plan_nodes_reading


def messages(spark, rows):
    df = create_local_df(
        spark, rows, "message_id long, sent_at long, role string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in ("order", "body", "turn", "parent_id", "first")}
    )


def quote_lines(text: str, prefix: str = "> ") -> str:
    return "\n".join(prefix + line for line in text.split("\n"))


def collect_threaded_messages(spark, rows) -> dict:
    return {
        row.message_id: row
        for row in quotations.build_threads(messages(spark, rows)).collect()
    }


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles are not merged into one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_parses_quote_levels_regardless_of_marker_spacing(spark):
    text = "Ann wrote:\r\n> Bo wrote:\r\n>> old\r\n> > words\r\n>\r\n > newer\r\n\r\n"
    text += "mine, 2 > 1  \r\n  indented\r\n>>>\r\nlast"
    parsed_df = quotations.parse_messages(
        messages(spark, [(1, 1, "user", text), (2, 2, "user", "OLD, words!")])
    )
    reply, original = parsed_df.orderBy("message_id").collect()
    assert [passage.level for passage in reply.passages] == [2, 1, 0, 0]
    assert reply.body == "mine, 2 > 1\n  indented\n\nlast"
    assert reply.passages[0].digest == original.passages[0].digest
    assert not uses_python_udf(parsed_df)
    assert not uses_python_udf(
        quotations.split_passages(messages(spark, [(1, 1, "user", text)]))
    )


def test_bodies_with_unique_ids_are_shuffled_only_to_group_by_conversation(spark):
    rows = [(1, 1, "user", "ping"), (2, 2, "assistant", "> ping\npong")]
    threads_df = quotations.build_threads(messages(spark, rows))
    assert (
        not {"Exchange", "Sort"} & count_plan_nodes_reading(threads_df, "body").keys()
    )
    assert (
        count_plan_nodes_reading(threads_df.repartition("conversation_id"), "body")[
            "Exchange"
        ]
        == 1
    )


def test_strips_quotes_before_deduplicating_by_message_id(spark):
    parsed_df = quotations.parse_messages(
        messages(spark, [(1, 1, "user", "> a\nsecond"), (1, 1, "user", "> b\nfirst")])
    )
    assert (
        count_plan_nodes_reading(parsed_df, "body")["Sort"]
        and not count_plan_nodes_reading(parsed_df, "text")["Sort"]
    )
    assert [row.body for row in parsed_df.collect()] == ["first"]


def test_reconstructs_random_threads_from_rewrapped_quotes(spark):
    rng = random.Random(3)
    texts = {}
    expected = {}
    answered_ids = set()
    for message_id in range(250):
        body = "\n\n".join(
            random_text(10 * message_id + part, 25) for part in range(rng.randint(1, 3))
        )
        parent_id = (
            rng.choice(
                [None, message_id - 1, message_id - 1, rng.randrange(message_id)]
            )
            if message_id
            else None
        )
        texts[message_id], expected[message_id] = body, (parent_id, message_id, 0, body)
        if parent_id is not None:
            excerpt = textwrap.fill(
                rng.choice(expected[parent_id][3].split("\n\n")), 40
            ).upper()
            quote = quote_lines(
                rng.choice([texts[parent_id], excerpt]), rng.choice([">", "> "])
            )
            texts[message_id] = rng.choice(
                [f"Someone wrote:\n{quote}\n{body}", f"{body}\n\n{quote}"]
            )
            if parent_id not in answered_ids:
                expected[message_id] = (
                    parent_id,
                    expected[parent_id][1],
                    expected[parent_id][2] + 1,
                    body,
                )
            answered_ids.add(parent_id)
    actual = collect_threaded_messages(
        spark,
        [(message_id, message_id, "user", text) for message_id, text in texts.items()],
    )
    assert {
        key: (row.parent_id, row.conversation_id, row.turn, row.body)
        for key, row in actual.items()
    } == expected


def test_nested_quotes_disambiguate_identical_bodies_and_skip_missing_parent(spark):
    rows = [
        (1, 1, "user", "Is it up?"),
        (2, 2, "user", "Is it fast?"),
        (3, 3, "assistant", "> Is it up?\nYes."),
        (4, 4, "assistant", "> Is it fast?\nYes."),
        (5, 5, "user", ">> Is it fast?\n> Yes.\nGood."),
        (7, 7, "user", ">> Good.\n> A message that was lost.\nThanks."),
        (8, 0, "user", "> Good.\nSent before what it quotes."),
    ]
    parent_ids = {
        key: row.parent_id
        for key, row in collect_threaded_messages(spark, rows).items()
    }
    assert parent_ids == {1: None, 2: None, 3: 1, 4: 2, 5: 4, 7: 5, 8: None}


def test_preserves_conversations_sharing_first_turn_or_all_turns(spark):
    chats = [
        ["Hi", "Yes?", "Help"],
        ["Hi", "Hello", "Bye"],
        *[["Hi", "Welcome", "Thanks", "Sure"]] * 3,
    ]
    rows = []
    for chat_index, turns in enumerate(chats):
        text = ""
        for turn, body in enumerate(turns):
            text = f"{quote_lines(text)}\n{body}"
            rows.append((10 * chat_index + turn, turn, "user", text))
    actual = (
        quotations.format_chats(messages(spark, rows), "%s: %s;")
        .orderBy("conversation_id")
        .collect()
    )
    assert [row.chat for row in actual] == [
        "".join(f"user: {body};" for body in turns) for turns in chats
    ]


def test_parent_is_earliest_unanswered_match_with_fallback_to_latest(spark, many_tasks):
    rng = random.Random(5)
    rows = []
    expected = {}
    unanswered_ids = []
    latest_id = None
    for message_id in range(300):
        if rng.random() < 0.45:
            rows.append(
                (message_id, message_id, "user", f"> lost question {message_id}\nYes.")
            )
            unanswered_ids.append(message_id)
            expected[message_id], latest_id = None, message_id
        else:
            rows.append(
                (message_id, message_id, "assistant", f"> Yes.\nanswer {message_id}")
            )
            expected[message_id] = (
                unanswered_ids.pop(0) if unanswered_ids else latest_id
            )
    assert {
        key: row.parent_id
        for key, row in collect_threaded_messages(spark, rows).items()
    } == expected


def test_handles_nulls_ties_duplicates_and_huge_texts(spark):
    huge_text = "\n".join(random_text(line, 5) for line in range(20_000))
    rows = [
        (None, 1, "user", "no id"),
        (1, None, None, None),
        (2, 5, "user", ""),
        (3, 5, "user", "> pong\nping"),
        (4, 5, "user", "> ping\npong"),
        (4, 5, "user", "> ping\npong"),
        (4, 6, "user", "a later row with the same id"),
        (5, None, "user", huge_text),
        (6, 1, "user", quote_lines(huge_text)),
    ]
    actual = {
        key: (row.parent_id, row.role, row.body)
        for key, row in collect_threaded_messages(spark, rows).items()
    }
    expected = {
        1: (None, ""),
        2: (None, ""),
        3: (None, "ping"),
        4: (3, "pong"),
        5: (None, huge_text),
        6: (5, ""),
    }
    assert actual == {
        key: (parent_id, "user", body) for key, (parent_id, body) in expected.items()
    }


def test_splits_long_conversation_into_parts_in_reply_order(spark):
    rows = [
        (100 - turn, turn, "ab"[turn % 2], f"> turn {turn - 1}\nturn {turn}")
        for turn in range(2, 39)
    ]
    parts = (
        quotations.format_chats(messages(spark, rows), "%s: %s;", turns_per_row=16)
        .orderBy("part")
        .collect()
    )
    assert [(row.conversation_id, row.replies_to, row.n_turns) for row in parts] == [
        (98, None, 16),
        (98, 83, 16),
        (98, 67, 5),
    ]
    assert "".join(row.chat for row in parts) == "".join(
        f"{'ab'[turn % 2]}: turn {turn};" for turn in range(2, 39)
    )


def test_empty_input_produces_no_chats(spark):
    assert quotations.format_chats(messages(spark, [])).collect() == []
