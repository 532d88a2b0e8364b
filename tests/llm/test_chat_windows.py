import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hexloom.llm.chat_windows import ChatTemplate, build_chat_windows, parse_windows
from tests.llm.corpora import generate_text, table, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BUDGET, HISTORY = 160, 50


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Generate synthetic conversations in turn order, with control strings and backslashes in the text."""
    rng, rows = random.Random(0), []
    fragments = [
        "<|im_end|>",
        "<\\|im_start|>",
        "</s>",
        "[INST]",
        "[\\\\INST]",
        "<",
        "\\",
        "\n",
        "😀",
        "word ",
        "word ",
    ]
    for conv_id in [*range(40), None]:
        roles = rng.choices(
            ["user", "assistant", "system", None], [5, 5, 1, 1], k=rng.randrange(30)
        )
        for i, role in enumerate(["system"] * rng.randrange(2) + roles):
            rows.append(
                (
                    conv_id,
                    2 * i,
                    role,
                    "".join(rng.choices(fragments, k=rng.choice([0, 2, 5, 20]))),
                )
            )
    return rows + [
        (50, 0, "system", "alone"),
        (51, 0, "system", generate_text(rng, 100)),
        (51, 1, "user", None),
        (51, 2, "assistant", "fine"),
        (52, 0, "<|im_sep|>", "hello"),
        (52, 1, "assistant", generate_text(rng, 30_000)),
        (52, 2, "assistant", "twice"),
        (52, 2, "assistant", "twice"),
        (52, 2, "user", "tied"),
        (52, None, "assistant", "unnumbered"),
    ]


def collect_windows_by_conversation(spark, turns: list[tuple], **options) -> dict:
    turns_df = with_conflicting_columns(table(spark, turns[::-1], SCHEMA))
    windows_df = parse_windows(
        build_chat_windows(
            turns_df, BUDGET, HISTORY, tokens=F.length("text"), **options
        )
    )
    windows_by_conv = defaultdict(list)
    for window in windows_df.withColumn(
        "shown", ChatTemplate().parse(F.col("text"))
    ).collect():
        windows_by_conv[window.conv_id].append(window)
    return {
        conv_id: sorted(rows, key=lambda window: window.first_turn)
        for conv_id, rows in windows_by_conv.items()
    }


@pytest.fixture(scope="module")
def windows(spark, turns) -> dict:
    return collect_windows_by_conversation(spark, turns)


def get_conversation_turns(turns: list[tuple], conv_id: int | None) -> list[tuple]:
    return [
        (role or "", text or "")
        for turn_conv_id, _, role, text in turns
        if turn_conv_id == conv_id
    ]


def test_turns_and_targets_round_trip_exactly_once(turns, windows):
    assert set(windows) == {turn[0] for turn in turns}
    for conv_id, conv_windows in windows.items():
        assert [
            tuple(turn) for window in conv_windows for turn in window.new_turns
        ] == get_conversation_turns(turns, conv_id)
        targets = [
            text
            for role, text in get_conversation_turns(turns, conv_id)
            if role == "assistant"
        ]
        assert "".join(window.loss_text for window in conv_windows) == "".join(targets)


def test_windows_retain_system_turn_and_respect_history_and_token_limits(
    turns, windows
):
    def count_tokens(messages: list) -> int:
        return sum(len(text) + 4 for _, text in messages)

    n_history_turns = 0
    for conv_id, conv_windows in windows.items():
        conv_turns = get_conversation_turns(turns, conv_id)
        system_turns = conv_turns[:1] if conv_turns[0][0] == "system" else []
        assert len(conv_windows) == 1 or count_tokens(conv_turns) > BUDGET
        for window in conv_windows:
            assert window.n_tokens == count_tokens(window.shown)
            assert window.over_budget == (window.n_tokens > BUDGET)
            assert not window.over_budget or len(window.shown) <= len(system_turns) + 1
        for window in conv_windows[1:]:
            history = conv_turns[
                window.first_turn
                - window.n_repeated_turns
                + len(system_turns) : window.first_turn
            ]
            assert [
                tuple(turn) for turn in window.shown[: window.n_repeated_turns]
            ] == system_turns + history
            assert count_tokens(history) <= HISTORY
            n_history_turns += len(history)
    assert n_history_turns > 50


def test_splitting_long_conversations_across_tasks_preserves_windows(
    spark, turns, windows, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_windows_by_conversation(spark, turns, turns_per_task=5) == windows


def test_aggregating_by_conversation_adds_no_shuffle(spark, turns, capsys):
    parse_windows(build_chat_windows(table(spark, turns, SCHEMA))).groupBy(
        "conv_id"
    ).agg(F.max("loss_text")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_only_control_strings_are_escaped(spark):
    (window,) = build_chat_windows(
        table(spark, [(1, 0, "assistant", "</s>[INST] a<b [c] \\")], SCHEMA)
    ).collect()
    assert (
        window.text
        == "<|im_start|>assistant<|im_sep|><\\/s>[\\INST] a<b [c] \\<|im_end|>"
    )


def test_empty_input_returns_no_windows(spark):
    assert build_chat_windows(table(spark, [], SCHEMA)).isEmpty()


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))
