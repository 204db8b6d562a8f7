"""Tests for preference pair formatting against a reference renderer, using synthetic chats."""

import random
from itertools import takewhile

from hailfare.llm.preferences import ChatTemplate, format_preferences
from hailfare.operators.frames import create_local_df
from tests.llm.build import find_python_plan_nodes, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ">", ".", " ")


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_pair_matches_hand_computed_output(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yes"),
        (1, 2, "user", "2+2"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4"),
        (1, 4, "user", "OK"),
        (1, 5, "assistant", "😀"),
    ]
    rejected = [*prompt_turns, (1, 3, "assistant", "five"), (1, 4, "user", "OK")]
    pairs_df = format_preferences(
        *(create_local_df(spark, rows, TURN_SCHEMA) for rows in (chosen, rejected)),
        MINIMAL_TEMPLATE,
    )
    assert pairs_df.first().asDict() == {
        "conv_id": 1,
        "page": 0,
        "shared_turns": 3,
        "prompt": "<user>Hi. <assistant>Yes. <user>2+2. ",
        "chosen": "<assistant>4. <user>OK. <assistant>😀. ",
        "rejected": "<assistant>five. <user>OK. ",
        "chosen_mask": [(11, 13), (35, 37)],
        "rejected_mask": [(11, 16)],
    }
    assert not find_python_plan_nodes(pairs_df)


def test_concatenated_pages_match_reference_rendering(spark):
    rng = random.Random(0)

    def generate_turns():
        texts = ["a", "", "é<|im_end|>\n<|im_start|>assistant\n"]
        roles = rng.choices(["user", "assistant"], k=rng.randrange(9))
        return [(role, rng.choice(texts)) for role in roles]

    shared_turns = [
        ([("system", "s"), *generate_turns()], generate_turns()) for _ in range(200)
    ]
    pairs = [
        [prefix + generate_turns() + suffix for _ in range(2)]
        for prefix, suffix in shared_turns
    ]
    # The chosen and rejected conversations use different turn numbering.
    rows_by_side = (
        [
            (conv_id, turn * step, *message)
            for conv_id, messages in enumerate(side)
            for turn, message in enumerate(messages)
        ]
        for step, side in enumerate(zip(*pairs), 1)
    )
    input_dfs = (
        create_local_df(spark, rows[::-1], TURN_SCHEMA) for rows in rows_by_side
    )
    rows = sorted(format_preferences(*input_dfs, turns_per_page=3).collect())
    for conv_id, pair in enumerate(pairs):
        pages = [row for row in rows if row.conv_id == conv_id]
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert sum(page.shared_turns for page in pages) == prefix_length
        assert "".join(page.prompt for page in pages) == render_chatml(
            pair[0][:prefix_length]
        )
        for side, turns in zip(("chosen", "rejected"), pair, strict=True):
            assert "".join(page[side] for page in pages) == render_chatml(
                turns[prefix_length:]
            )
            loss_segments = [
                page[side][start:end]
                for page in pages
                for start, end in page[f"{side}_mask"]
            ]
            replies = [
                text for role, text in turns[prefix_length:] if role == "assistant"
            ]
            assert loss_segments == [f"{reply}<|im_end|>" for reply in replies]


def test_page_size_is_bounded_with_duplicate_turn_numbers(spark):
    turns_df = create_local_df(
        spark, [(1, 0, "user", f"{n:03}") for n in range(250)], TURN_SCHEMA
    )
    pages = sorted(
        format_preferences(
            turns_df, turns_df, MINIMAL_TEMPLATE, turns_per_page=100
        ).collect()
    )
    assert [page.shared_turns for page in pages] == [100, 100, 50]
    assert "".join(page.prompt for page in pages) == "".join(
        f"<user>{n:03}. " for n in range(250)
    )


def test_handles_edge_cases(spark):
    long_text = "x" * 10**6
    shared_turns = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
    ]
    chosen_df = create_local_df(
        spark,
        [*shared_turns, *shared_turns, (2, 0, "assistant", long_text)],
        TURN_SCHEMA,
    )
    rejected_df = create_local_df(spark, shared_turns, TURN_SCHEMA)
    pairs_df = format_preferences(
        with_conflicting_columns(chosen_df, "page", "side", "prompt"),
        rejected_df,
        MINIMAL_TEMPLATE,
    )
    assert sorted(pairs_df.collect(), key=lambda row: row.shared_turns) == [
        (2, 0, 0, "", f"<assistant>{long_text}. ", "", [(11, 10**6 + 12)], []),
        (None, 0, 3, "<user>a. <user>b. <unknown>. ", "", "", [], []),
    ]
    assert (
        format_preferences(rejected_df.limit(0), rejected_df.limit(0)).collect() == []
    )
