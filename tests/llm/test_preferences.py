"""Test preference pairs against a turn-by-turn reference rendering. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from airside.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import assert_no_python_or_cartesian, table
from tests.support import collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, part string"
BRACKET_TEMPLATE = ChatTemplate("[", "]", ";", "bot")


def render_turns(turns):
    return "".join(f"[{role}]{text};" for role, text in turns)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, role, text, "own")
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    return table(spark, rows[::-1], TURNS_SCHEMA)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_prompt_and_masked_completions_reconstruct_conversations(spark, turns_per_part):
    rng = random.Random(1)
    messages = [
        (role, text) for role in ("user", "bot") for text in ("", "né 🙂", "[bot]x;")
    ]
    prefixes = [rng.choices(messages, k=rng.randint(0, 9)) for _ in range(150)]
    conversations_by_side = {
        side: [
            prefix + rng.choices(messages, k=rng.randint(0, 5)) for prefix in prefixes
        ]
        for side in ("chosen", "rejected")
    }
    conversations_by_side["chosen"][0].append(("bot", "long " * 200_000))
    turns_dfs = (
        make_turns_df(spark, conversations)
        for conversations in conversations_by_side.values()
    )
    pairs_df = format_preferences(*turns_dfs, BRACKET_TEMPLATE, turns_per_part)
    assert_no_python_or_cartesian(pairs_df)

    rows = pairs_df.orderBy("part").collect()
    for conv_id, pair in enumerate(zip(*conversations_by_side.values())):
        parts, prompt_turns = [
            row for row in rows if row.conv_id == conv_id
        ], commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render_turns(prompt_turns)
        assert sum(part.n_prompt_turns for part in parts) == len(prompt_turns)
        for side, turns in zip(conversations_by_side, pair):
            completion_turns = turns[len(prompt_turns) :]
            assert "".join(part[side] for part in parts) == render_turns(
                completion_turns
            )
            loss_spans = [
                part[side][start:stop]
                for part in parts
                for start, stop in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text};" for role, text in completion_turns if role == "bot"
            ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    prompt_rows = [(None, None, None, "first", None), (None, 0, "user", None, None)]
    chosen_rows = [
        *prompt_rows,
        *prompt_rows,
        (None, 1, "bot", "b", None),
        (None, 1, "bot", "a", None),
    ]
    pairs_df = format_preferences(
        table(spark, chosen_rows, TURNS_SCHEMA),
        table(spark, prompt_rows, TURNS_SCHEMA),
        BRACKET_TEMPLATE,
    )
    actual = collect_rows(
        pairs_df, "conv_id", "prompt", "chosen", "rejected", "rejected_mask"
    )
    assert actual == [(None, "[]first;[user];", "[bot]a;[bot]b;", "", [])]


def test_empty_input_returns_no_pairs(spark):
    assert not format_preferences(
        table(spark, [], TURNS_SCHEMA), table(spark, [], TURNS_SCHEMA)
    ).collect()
