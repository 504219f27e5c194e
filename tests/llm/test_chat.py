"""Tests of chat formatting. All chat turns are synthetic."""

import os
from itertools import compress, groupby, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm.chat import TokenBudget, ChatTemplate, format_conversations
from reelkin.llm.tokenizer import DEFAULT_VOCABULARY
from tests.llm.corpora import generate_text, table

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, segment STRING, header STRING"
TEMPLATE = ChatTemplate()


def collect_windows(spark, turns: list[tuple], **options) -> dict[int, list]:
    windows = format_conversations(table(spark, TURNS_SCHEMA, turns), **options).select(
        "*",
        TEMPLATE.read_turns("text").alias("turns"),
        TEMPLATE.read_targets("text", "loss_spans").alias("targets"),
    )
    sorted_rows = sorted(
        windows.collect(), key=lambda row: (row.conv_id, row.first_turn)
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(sorted_rows, lambda row: row.conv_id)
    }


def get_new_turns(windows: list) -> list[tuple]:
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


@pytest.mark.parametrize("segment_turns", [4096, 7])
def test_windows_fit_budget_keep_system_turn_and_target_each_answer_once(
    spark, segment_turns
):
    messages = [("system", "Be brief.")]
    messages += [
        (("user", "assistant")[n % 2], generate_text(n, 1 + n % 5) + " \U0001f600")
        for n in range(30)
    ]
    turns = [(1, n, *turn) for n, turn in enumerate(messages)][::-1] + [
        (2, 0, "user", "Hello")
    ]
    budget = TokenBudget(tokens=120, history_turns=2, history_tokens=60)
    actual = collect_windows(spark, turns, budget=budget, segment_turns=segment_turns)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )

    assert get_new_turns(actual[1]) == messages and get_new_turns(actual[2]) == [
        ("user", "Hello")
    ]
    answers = [text for role, text in messages if role == "assistant"]
    assert [text for window in actual[1] for text in window.targets] == answers
    for window in actual[1]:
        assert len(window.token_ids) <= 120 and not window.over_budget
        assert tokenizer.decode(window.token_ids) == window.text
        target_text = tokenizer.decode(
            list(compress(window.token_ids, window.loss_mask))
        )
        assert target_text == "".join(window.targets)
    for window in actual[1][1:]:
        history = messages[
            window.first_turn - window.n_repeated + 1 : window.first_turn
        ]
        assert [tuple(turn) for turn in window.turns[: window.n_repeated]] == [
            messages[0],
            *history,
        ]
        assert 1 <= len(history) <= 2


@given(st.lists(st.integers(1, 60), min_size=1), st.booleans(), st.integers(0, 3))
def test_spans_cover_all_turns_and_exceed_budget_only_for_single_turn(
    sizes, has_system_turn, history_turns
):
    n_pinned = int(has_system_turn)
    spans = list(TokenBudget(50, history_turns, 20).spans(sizes, n_pinned, 0))
    assert [i for _, start, stop in spans for i in range(start, stop)] == list(
        range(len(sizes))
    )
    for history_start, start, stop in spans:
        n_tokens = sum(sizes[:n_pinned] + sizes[history_start:stop])
        assert n_tokens <= 50 or stop - history_start <= 1
        assert stop == len(sizes) or n_tokens + sizes[stop] > 50
        assert (
            start - history_start <= history_turns
            and sum(sizes[history_start:start]) <= 20
        )


def test_control_strings_are_escaped_reversibly(spark):
    parts = [
        "</s>",
        "[INST]",
        "[/INST]",
        "<\\/s>",
        "[\\\\INST]",
        "\\",
        "<",
        "/s>",
        "[",
        "\n",
        "$0",
    ]
    texts = ["".join(combination) for combination in product(parts, repeat=3)]
    turns = [
        (1, n, text if n % 2 else "assistant", text) for n, text in enumerate(texts)
    ]
    actual = collect_windows(spark, [*turns, (2, 0, "user", r"a[i] < b \n </s>")])
    assert get_new_turns(actual[1]) == [turn[2:] for turn in turns]
    assert [text for window in actual[1] for text in window.targets] == texts[::2]
    for window, marker in product(actual[1], parts[:3]):
        assert window.text.count(marker) == len(window.turns)
    assert actual[2][0].text == "[INST]user[/INST]a[i] < b \\n <\\/s></s>\n"


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    long_text = generate_text(0, 20_000)
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "twice"),
        (1, 1, "user", "twice"),
        (1, 1, "assistant", long_text),
        (2, 0, "system", ""),
        (None, 0, "user", "lost"),
    ]
    actual = collect_windows(spark, turns)
    assert {conv_id: get_new_turns(windows) for conv_id, windows in actual.items()} == {
        1: [
            ("", ""),
            ("assistant", long_text),
            ("user", "twice"),
            ("user", "twice"),
            ("user", "last"),
        ],
        2: [("system", "")],
    }
    assert [window.over_budget for window in actual[1]] == [False, True, False]
    assert collect_windows(spark, []) == {}


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="could not be told"):
        ChatTemplate(opening="<<turn>>")
