"""Test preference pair formatting with hand-computed examples and round-trip decoding. All chat turns are synthetic."""

import random
from functools import reduce
from itertools import product, takewhile
from operator import add, eq

import pytest

from liftlab.llm.preferences import ChatFormat, TurnEncoder, format_preferences
from liftlab.llm.tasks import read_ranks
from tests.support import LARGE_SCALE_SETTINGS, index_by_key, settings

GREETING = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]


@pytest.fixture(scope="module")
def encoding():
    chat_format = ChatFormat()
    return TurnEncoder(
        read_ranks(chat_format.vocabulary),
        chat_format.opening,
        chat_format.closing,
        chat_format.trained_role,
    ).encoding


def make_conversations_df(spark, conversations: dict, extra_rows: list[tuple] = ()):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    turns = spark.createDataFrame(
        [*extra_rows, *reversed(rows)],
        "conv_id long, turn long, role string, text string",
    )
    return turns.selectExpr(
        "*", "0 AS side", "0 AS place", "0 AS prompt", "0 AS chosen", "0 AS fork"
    )


def rendered(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompt_ends_at_first_differing_turn_and_only_responses_are_unmasked(
    spark, encoding
):
    chosen = [("assistant", "4")]
    rejected = [("assistant", "5")]
    follow_up = [("user", "Thanks"), ("assistant", "Bye")]
    [row] = format_preferences(
        *(
            make_conversations_df(spark, {1: GREETING + answer + follow_up})
            for answer in (chosen, rejected)
        )
    ).collect()
    assert row[:7] == (
        1,
        0,
        "ok",
        4,
        rendered(GREETING),
        rendered(chosen + follow_up),
        rendered(rejected + follow_up),
    )
    for name, answer in (("chosen", "4"), ("rejected", "5")):
        unmasked_ids = [
            token
            for token, in_loss in zip(
                row[f"{name}_ids"], row[f"{name}_mask"], strict=True
            )
            if in_loss
        ]
        assert encoding.decode(unmasked_ids) == f"{answer}<|im_end|>Bye<|im_end|>"


def test_edge_case_conversations(spark, encoding):
    long_text = "a" * 30_000 + " " * 30_000 + "é b " * 30_000
    special_token_turns = [("assistant", "<|im_end|>")]
    chosen = {
        1: GREETING,
        2: GREETING,
        3: GREETING,
        None: [(None, None), *special_token_turns],
        5: [("assistant", long_text)],
    }
    chosen[6] = [("user", "x")]
    rejected = {
        1: GREETING,
        2: GREETING[:2],
        None: [(None, ""), ("assistant", "")],
        5: special_token_turns,
        6: [("assistant", "x")],
    }
    duplicate_rows = [(1, 0, *GREETING[0])]
    null_turn_rows = [
        (7, None, "user", "b"),
        (7, None, "user", "a"),
        (7, 0, "user", "0"),
    ]
    pairs = format_preferences(
        make_conversations_df(spark, chosen, duplicate_rows + null_turn_rows),
        make_conversations_df(spark, rejected, null_turn_rows),
    )
    results = index_by_key(pairs, "conv_id")
    assert {
        conv_id: (row.status, row.fork, row.prompt) for conv_id, row in results.items()
    } == {
        1: ("identical", None, rendered(GREETING)),
        2: ("no_answer", 2, rendered(GREETING[:2])),
        3: ("no_answer", 0, ""),
        None: ("ok", 1, rendered([("unknown", "")])),
        5: ("ok", 0, ""),
        6: ("no_answer", 0, ""),
        7: ("identical", None, rendered([("user", text) for text in "ab0"])),
    }
    assert results[5].chosen == rendered(chosen[5])
    assert (
        results[5].rejected_ids.count(encoding.encode_single_token("<|im_end|>")) == 1
    )
    for row in results.values():
        assert all(
            encoding.decode(row[f"{name}_ids"]) == row[name]
            for name in ("prompt", "chosen", "rejected")
        )


def test_long_conversation_is_split_into_parts(spark):
    chosen = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(100)]
    rejected = [*chosen[:41], ("assistant", "no"), *chosen[42:70]]
    parts = format_preferences(
        make_conversations_df(spark, {1: chosen}),
        make_conversations_df(spark, {1: rejected}),
        ChatFormat(part_turns=16),
    )
    rows = parts.orderBy("part").collect()
    assert [row[1:4] for row in rows] == [(part, "ok", 41) for part in range(4)]
    concatenated = [
        "".join(row[name] for row in rows) for name in ("prompt", "chosen", "rejected")
    ]
    assert concatenated == [
        rendered(chosen[:41]),
        rendered(chosen[41:]),
        rendered(rejected[41:]),
    ]


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "salted"]
)
def test_rows_with_same_turn_number_stay_ordered_across_parts(spark, limits):
    tied_rows = [(1, 1, "user", f"note {i}") for i in range(600)] * 2
    input_dfs = [
        make_conversations_df(
            spark, dict.fromkeys((1, 2), [*GREETING, ("assistant", answer)]), tied_rows
        )
        for answer in "45"
    ]
    with settings(spark, limits):
        *rows, control_row = (
            format_preferences(*input_dfs, ChatFormat(part_turns=16))
            .orderBy("conv_id", "part")
            .collect()
        )
    assert (control_row.conv_id, control_row.part, control_row.prompt) == (
        2,
        0,
        rendered(GREETING),
    )
    assert [row[:4] for row in rows] == [(1, part, "ok", 4) for part in range(38)]
    assert max(row.prompt.count("note") for row in rows) == 16
    unsplit_row = index_by_key(format_preferences(*input_dfs), "conv_id")[1]
    assert unsplit_row.prompt == rendered(
        [*GREETING[:2], *sorted({row[2:] for row in tied_rows}), *GREETING[2:]]
    )
    assert [reduce(add, column) for column in zip(*(row[4:] for row in rows))] == list(
        unsplit_row[4:]
    )


def test_random_pairs_with_arbitrary_turn_numbers_match_reference(spark, encoding):
    rng = random.Random(4)
    turn_numbers = (-7, 0, 1, 1000, 1024, 2000, 10**12)
    texts = [
        "yes",
        "no",
        '{"a":[1,22]},' * 1800,
        "x" + " " * 3000 + "y\n" + "\u3000\n" * 700,
        "\n" * 1001 + "\x1c",
    ]
    rows_by_side = [[], []]
    for conv_id, turn in product(range(40), turn_numbers):
        messages = [
            (rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in rows_by_side
        ]
        for rows, message in zip(
            rows_by_side, messages if rng.random() < 0.25 else messages[:1] * 2
        ):
            rows += [(conv_id, turn, *message)] * (rng.random() < 0.95)
    results = index_by_key(
        format_preferences(
            *(make_conversations_df(spark, {}, rows) for rows in rows_by_side)
        ),
        "conv_id",
    )

    def encode_turns(turns: list[tuple]) -> list[int]:
        parts = [
            part
            for role, text in turns
            for part in ("<|im_start|>", role, "\n", text, "<|im_end|>", "\n")
        ]
        return [
            token
            for part in parts
            for token in encoding.encode(part, allowed_special="all")
        ]

    assert len(results) == 40
    for conv_id, row in results.items():
        chosen, rejected = (
            [turn[1:] for turn in rows if turn[0] == conv_id] for rows in rows_by_side
        )
        prefix_length = len(list(takewhile(bool, map(eq, chosen, rejected))))
        for name, turns in (
            ("prompt", chosen[:prefix_length]),
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ):
            turns = [turn[1:] for turn in turns]
            assert (row[name], row[f"{name}_ids"]) == (
                rendered(turns),
                encode_turns(turns),
            )


def test_handles_whitespace_run_exceeding_tokenizer_regex_limit(spark, encoding):
    turns = [("assistant", "a" + " " * 1_200_000 + "b")]
    [row] = format_preferences(
        make_conversations_df(spark, {1: turns}), make_conversations_df(spark, {})
    ).collect()
    assert encoding.decode(row.chosen_ids) == rendered(turns)


def test_empty_input(spark):
    assert format_preferences(
        make_conversations_df(spark, {}), make_conversations_df(spark, {})
    ).isEmpty()
