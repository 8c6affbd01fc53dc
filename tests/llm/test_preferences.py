"""Tests for preference pair formatting against brute force. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from os.path import commonprefix

import pytest

from leadlake.llm.preferences import ChatTemplate, format_preferences
from leadlake.session import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import collect_rows, collect_tuples

TURN_SCHEMA = "conv_id long, turn int, role string, text string, is_chosen boolean"
SHORT_TEMPLATE = ChatTemplate(start="[", after_role=":", end="]")


def format_pair(spark, chosen: list[tuple], rejected: list[tuple], **options):
    turns = [(*turn, True) for turn in chosen] + [(*turn, False) for turn in rejected]
    conversations_df = with_clashing_columns(create_local_df(spark, turns, TURN_SCHEMA))
    return format_preferences(conversations_df, **options)


def get_loss_mask_texts(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_prompt_is_rendered_once_and_loss_mask_covers_only_assistant_turns(
    spark, capsys
):
    prompt = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    chosen = [(1, 2, "assistant", "4 \U0001f600"), (1, 3, "user", "Sure?")]
    chosen += [(1, 4, "assistant", "Yes")]
    pairs_df = format_pair(spark, prompt + chosen, [*prompt, (1, 2, "assistant", "5")])
    (row,) = collect_rows(pairs_df)
    assert row["prompt"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row["rejected"] == "<|im_start|>assistant\n5<|im_end|>\n"
    assert get_loss_mask_texts(row, "chosen") == [
        "4 \U0001f600<|im_end|>\n",
        "Yes<|im_end|>\n",
    ]
    assert (row["prompt_turns"], row["trainable"]) == (2, True)
    pairs_df.explain()
    assert not re.search("Python|Arrow|Window", capsys.readouterr().out)


@pytest.mark.parametrize("turns_per_row", [3, 1024])
def test_concatenated_parts_reconstruct_full_pair(spark, turns_per_row):
    rng = random.Random(turns_per_row)
    turns_by_side = {"chosen": [], "rejected": []}
    expected = {}
    for conv_id, n_turns in enumerate([400, *rng.choices(range(1, 12), k=80)]):
        roles = rng.choices(["user", "assistant"], k=n_turns)
        chosen = [
            (conv_id, n, role, rng.choice(["", "]", "\xe9"]))
            for n, role in enumerate(roles)
        ]
        rejected = [
            turn if rng.random() < 0.85 else (*turn[:3], "worse") for turn in chosen
        ]
        rejected = rejected[: rng.choice([n_turns, rng.randrange(n_turns)])]
        pair = dict(zip(turns_by_side, rng.sample([chosen, rejected], 2), strict=True))
        prefix_len = len(commonprefix(list(pair.values())))
        expected[conv_id, "prompt"] = "".join(
            f"[{r}:{t}]" for *_, r, t in chosen[:prefix_len]
        )
        for side, turns in pair.items():
            turns_by_side[side] += turns
            expected[conv_id, side] = "".join(
                f"[{r}:{t}]" for *_, r, t in turns[prefix_len:]
            )
            responses = (
                f"{text}]"
                for *_, role, text in turns[prefix_len:]
                if role == "assistant"
            )
            expected[conv_id, f"{side}_mask"] = "".join(responses)

    shuffled = (rng.sample(turns, len(turns)) for turns in turns_by_side.values())
    pairs_df = format_pair(
        spark, *shuffled, template=SHORT_TEMPLATE, turns_per_row=turns_per_row
    )
    actual = defaultdict(str)
    for row in sorted(collect_rows(pairs_df), key=lambda row: row["part"]):
        actual[row["conv_id"], "prompt"] += row["prompt"]
        for side in turns_by_side:
            actual[row["conv_id"], side] += row[side]
            actual[row["conv_id"], f"{side}_mask"] += "".join(
                get_loss_mask_texts(row, side)
            )
    assert actual == expected


def test_multipart_prompt_ends_at_first_divergence_with_sliced_joins(
    spark, sliced_joins
):
    chosen = [(1, n, "user", "a") for n in range(30)]
    rejected = [(1, n, "user", "b" if n == 4 else "a") for n in range(30)]
    pairs_df = format_pair(spark, chosen, rejected, turns_per_row=3)
    assert collect_tuples(pairs_df, "part", "prompt_turns") == list(
        enumerate([3, 1] + [0] * 8)
    )


@pytest.mark.parametrize("number", [None, 7])
def test_splits_turns_with_same_turn_number_across_parts(spark, sliced_joins, number):
    texts = [f"{n:02}" for n in range(20)] + [f"{'long ' * 20}{n}" for n in range(20)]
    chosen = [(1, number, "user", text) for text in texts] * 2 + [(2, 0, "user", "a")]
    rejected = [turn for turn in chosen if turn[3] != "11"]
    *parts, other_conv_row = collect_tuples(
        format_pair(spark, chosen, rejected, template=SHORT_TEMPLATE, turns_per_row=8),
        *("conv_id", "part", "prompt", "chosen", "rejected"),
    )
    assert other_conv_row == (2, 0, "[user:a]", "", "")
    assert [
        (prompt + chosen_text).count("[") for _, _, prompt, chosen_text, _ in parts
    ] == [8] * 5

    unsplit_df = format_pair(spark, chosen, rejected, template=SHORT_TEMPLATE)
    concatenated = tuple("".join(strings) for strings in list(zip(*parts))[2:])
    assert concatenated == collect_tuples(unsplit_df, "prompt", "chosen", "rejected")[0]
    assert concatenated[0] == "".join(f"[user:{text}]" for text in texts[:11])


def test_only_single_part_pairs_are_trainable_regardless_of_turn_numbering(spark):
    def make_turns(response: str) -> list[tuple]:
        turn_numbers = {1: (1_000, 2_000), 2: (-1, 0), 3: (0, 1, 2)}
        user_turns = [
            (conv_id, n, "user", "Q")
            for conv_id, numbers in turn_numbers.items()
            for n in numbers[:-1]
        ]
        return user_turns + [
            (conv_id, numbers[-1], "assistant", response)
            for conv_id, numbers in turn_numbers.items()
        ]

    pairs_df = format_pair(
        spark,
        make_turns("good"),
        make_turns("bad"),
        template=SHORT_TEMPLATE,
        turns_per_row=2,
    )
    assert collect_tuples(
        pairs_df, "conv_id", "part", "n_parts", "prompt", "trainable"
    ) == [
        (1, 0, 1, "[user:Q]", True),
        (2, 0, 1, "[user:Q]", True),
        (3, 0, 2, "[user:Q][user:Q]", False),
        (3, 1, 2, "", False),
    ]


def test_handles_null_duplicate_and_very_long_turns(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        (2, 0, "assistant", long_text),
    ]
    chosen += [(3, 0, "user", "b"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    rejected = [(1, 0, "user", ""), (3, 0, "user", "a")]
    pairs_df = format_pair(spark, chosen, rejected, template=SHORT_TEMPLATE)
    assert collect_tuples(
        pairs_df, "conv_id", "prompt", "chosen", "rejected", "trainable"
    ) == [
        (1, "[user:]", "", "", False),
        (2, "", f"[assistant:{long_text}]", "", False),
        (3, "[user:a]", "[user:b]", "", False),
    ]


def test_drops_turns_with_null_is_chosen(spark):
    turns = [
        (1, 0, "user", "a", True),
        (1, 1, "user", "b", None),
        (2, 0, "user", "c", None),
    ]
    pairs_df = format_preferences(
        create_local_df(spark, turns, TURN_SCHEMA), SHORT_TEMPLATE
    )
    assert collect_tuples(pairs_df, "conv_id", "chosen", "rejected") == [
        (1, "[user:a]", "")
    ]


def test_empty_input_returns_no_pairs(spark):
    assert collect_tuples(format_pair(spark, [], [])) == []
