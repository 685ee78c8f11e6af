"""Tests for chat log processing, using a pure-Python replay as the reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.chat import (
    ChatTemplate,
    digest_chats,
    events_from_turns,
    replay_events,
    format_chats,
    compute_transcript_digests,
)
from tallyloom.llm.jobs import conversation_digests
from tests.llm.support import get_physical_plan
from tests.support import assert_rows_equal, write_table

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def replay(events):
    conversations = defaultdict(dict)
    for conv_id, _, turn, kind, role, text in sorted(set(events)):
        turns = conversations[conv_id]
        if kind == "regenerate":
            turns = conversations[conv_id] = {
                index: message for index, message in turns.items() if index < turn
            }
        turns[turn] = (
            role,
            turns.get(turn, ("", ""))[1] + text if kind == "delta" else text,
        )
    return [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in turns.items()
    ]


def compute_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


def test_deltas_edits_and_regenerations_produce_final_text_and_loss_mask(table):
    events = [
        (1, 0, 0, "message", "user", "Hi?"),
        (1, 1, 1, "message", "assistant", "Go"),
        (1, 2, 1, "delta", None, " away"),
        (1, 3, 2, "message", "user", "Rude"),
        (1, 4, 1, "regenerate", None, None),
        (1, 6, 1, "delta", None, "lo"),
        (1, 5, 1, "delta", None, "Hel"),
        (1, 5, 1, "delta", None, "Hel"),
        (1, 7, 0, "edit", None, "Hi!"),
        (1, 8, 0, "typing", None, "ignored"),
        (1, 9, 0, None, None, "ignored"),
        (None, None, None, "delta", None, "lost"),
    ]
    expected = [
        (
            1,
            0,
            "<turn>user<text>Hi!</turn>\n<turn>assistant<text>Hello</turn>\n",
            [(48, 5)],
        ),
        (None, (2**63 - 1) // 256, "<turn><text>lost</turn>\n", []),
    ]
    assert_rows_equal(
        format_chats(table(events, EVENTS_SCHEMA).withColumn("part", F.lit("clashes"))),
        expected,
    )


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_replay_events_matches_sequential_replay_on_random_logs(
    table, many_partitions, turns_per_part
):
    rng, events = random.Random(1), []
    for seq in range(900):
        kind = rng.choices(["message", "delta", "edit", "regenerate"], [9, 30, 4, 1])[0]
        turn = rng.randrange(20)
        events.append(
            (
                rng.randrange(6),
                seq,
                turn,
                kind,
                ["user", "assistant"][turn % 2],
                f"<{seq}>",
            )
        )
    events_df = table(rng.sample(events + events[:200], 1100), EVENTS_SCHEMA)
    assert_rows_equal(
        replay_events(events_df, turns_per_part).drop("part"), replay(events)
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|body|>", "<|end|>")]
)
def test_adversarial_texts_round_trip(table, template):
    rng = random.Random(2)
    fragments = [
        *vars(template).values(),
        "\\",
        "\\\\",
        "<",
        "\n",
        "\r\n",
        "$1",
        "😀",
        "<\\/turn>",
        " ",
        "### Assistant:",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(300)
    ]
    turns = [
        (rng.choice(["assistant", "user", text]), text)
        for text in [*adversarial_texts, "long " * 200_000]
    ]
    events_df = events_from_turns(
        table([(4, index, *turn) for index, turn in enumerate(turns)], TURNS_SCHEMA)
    )
    formatted_df = format_chats(events_df, template, turns_per_part=16).cache()
    transcript = "".join(part.text for part in formatted_df.orderBy("part").collect())
    assert (
        transcript.count(template.opening)
        == transcript.count(template.closing)
        == len(turns)
    )
    assert_rows_equal(
        compute_transcript_digests(formatted_df, template),
        [(4, *compute_digests(turns), len(transcript))],
    )


def test_events_from_turns_preserves_every_row(table):
    rows = [
        (1, None, "user", "z"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
        (1, 5, "assistant", "a"),
    ]
    rows += [(1, -2, None, None), (None, 0, "assistant", None)]
    ordered_turns = [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", "b"),
        ("user", "z"),
    ]
    events_df = events_from_turns(
        table(rows, TURNS_SCHEMA).withColumn("given", F.lit("clashes"))
    )
    result_df = compute_transcript_digests(format_chats(events_df)).drop(
        "formatted_chars"
    )
    assert_rows_equal(
        result_df,
        [
            (1, *compute_digests(ordered_turns)),
            (None, *compute_digests([("assistant", "")])),
        ],
    )


def test_digests_are_independent_of_part_size_and_turn_numbering(table):
    turn_numbers = {
        1: [0, 1],
        2: range(7),
        3: [1, 2],
        4: [0, 0, 2],
        5: [0, 5, 9, 11, None],
        None: range(4),
    }
    turns = {
        conv_id: [("assistant", f"{conv_id} é😀\\ {i}") for i in range(len(numbers))]
        for conv_id, numbers in turn_numbers.items()
    }
    rows = [
        (conv_id, number, *turn)
        for conv_id in turn_numbers
        for number, turn in zip(turn_numbers[conv_id], turns[conv_id])
    ]
    events_df = events_from_turns(table(rows[::-1], TURNS_SCHEMA))
    renumbered = [
        (conv_id, i, text)
        for conv_id, messages in turns.items()
        for i, (_, text) in enumerate(messages)
    ]
    assert_rows_equal(events_df.select("conv_id", "turn", "text"), renumbered)
    result = digest_chats(events_df, turns_per_part=3).collect()
    assert_rows_equal(
        [row[:-1] for row in result],
        [(conv_id, *compute_digests(messages)) for conv_id, messages in turns.items()],
    )
    assert_rows_equal(compute_transcript_digests(format_chats(events_df)), result)


def test_already_numbered_turns_are_not_shuffled_or_materialized(spark, tmp_path):
    write_table(
        tmp_path, "turns", TURNS_SCHEMA, [(1, 1, "assistant", "b"), (1, 0, "user", "a")]
    )
    events_df = events_from_turns(spark.read.parquet(f"{tmp_path}/turns.parquet"))
    assert "partitioning" not in get_physical_plan(events_df) and any(
        "turns.parquet" in file for file in events_df.inputFiles()
    )


def test_format_chats_shuffles_text_once(table):
    plan = get_physical_plan(
        format_chats(
            table([(1, 0, 0, "message", "user", "a")] * 2, EVENTS_SCHEMA).repartition(2)
        )
    )
    assert plan.count("REPARTITION_BY_COL") == 1
    assert (
        "Exchange" not in plan[: plan.index("REPARTITION_BY_COL")].rpartition("\n")[0]
    )


def test_empty_input_returns_no_rows(table):
    assert compute_transcript_digests(
        format_chats(events_from_turns(table([], TURNS_SCHEMA)))
    ).isEmpty()


@pytest.mark.parametrize("markers", [("##",), ("<a", "<ab"), ("<a>", "\\b"), ("[",)])
def test_template_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_conversation_digests_job_hashes_transcript_and_loss_text(spark, tmp_path):
    turns = [
        (1, 1, "assistant", "</turn> é"),
        (1, 0, "user", None),
        (1, 2, "assistant", "ok"),
    ]
    texts = ("user\n\nassistant\n</turn> é\nassistant\nok\n", "</turn> éok")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    )
    digests_df = conversation_digests(
        spark, write_table(tmp_path, "conversations", TURNS_SCHEMA, turns)
    )
    assert_rows_equal(
        digests_df.drop("formatted_chars"), [(1, 3, transcript_digest, 11, loss_digest)]
    )
