"""Test chat windowing against a greedy reference and by round trip, on synthetic conversations."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartloom.llm import chat_template as template
from cartloom.llm.chat import WindowBudget, audit_windows, format_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

FRAGMENTS = [
    *template.CONTROL_STRINGS,
    "[",
    "<",
    "\\",
    "/",
    "INST]",
    "s>",
    "$1",
    " ",
    "\n",
    "🙂",
]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df)


def make_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))


def compute_expected_audit(rows):
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        targets = "".join(text for *_, role, text in conv_turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, targets)]
        yield conv_id, len(conv_turns), digests[0], len(targets), digests[1]


def compute_expected_windows(token_counts, has_system, budget):
    """Return each window's turn indices, number of repeated turns and over-budget flag."""
    system_turns, windows = [0] * has_system, []

    def fits_budget(turns):
        return 1 + sum(token_counts[turn] for turn in turns) <= budget.max_tokens

    for turn in range(has_system, len(token_counts)):
        if (
            windows
            and turn % budget.segment_turns
            and fits_budget(windows[-1][0] + [turn])
        ):
            windows[-1][0].append(turn)
            continue
        history = list(range(max(has_system, turn - budget.history_turns), turn))
        while history and (
            sum(token_counts[prev_turn] for prev_turn in history)
            > budget.history_tokens
            or not fits_budget(system_turns + history + [turn])
        ):
            history.pop(0)
        windows.append(
            (
                system_turns + history + [turn],
                len(system_turns + history) if windows else 0,
            )
        )
    return [
        (turns, n_repeated, not fits_budget(turns)) for turns, n_repeated in windows
    ]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(1)
    plain_text = r"a[i] < b \ <span>"
    texts = spark.createDataFrame(
        [(make_adversarial_text(rng),) for _ in range(2000)] + [(plain_text,)], ["text"]
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.CONTROL_STRINGS
        )
        assert text != plain_text or escaped == plain_text


def test_short_conversation_yields_one_window_with_loss_on_response(spark):
    rows = [
        (1, 2, "assistant", "🙂</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi"),
    ]
    [window] = format_windows(make_turns_df(spark, rows)).collect()
    assert window.text == r"<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][RESP]🙂<\/s></s>"
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"🙂<\/s>"]


@pytest.mark.parametrize("segment_turns", [7, 256])
def test_windows_match_greedy_reference(spark, segment_turns):
    rng = random.Random(2)
    budget = WindowBudget(60, 2, 25, segment_turns)
    rows, expected = [], []
    for conv_id in range(30):
        has_system = conv_id % 2
        sizes = [rng.choice([3, 5, 9, 14, 20, 70]) for _ in range(rng.randint(2, 40))]
        for turn, size in enumerate(sizes):
            role = (
                "system"
                if turn < has_system or turn == 5
                else ("user", "assistant")[turn % 2]
            )
            rows.append((conv_id, 1000 * turn, role, str(turn).ljust(size)))
        token_counts = [size + 2 for size in sizes]
        expected += [
            (conv_id, *window)
            for window in compute_expected_windows(token_counts, has_system, budget)
        ]
    windows = format_windows(make_turns_df(spark, rows), budget, F.length("text"))
    turn_indices = template.parse_turns(F.col("text"))["text"].cast("array<int>")
    assert_rows(
        windows.select("conv_id", turn_indices, "n_repeated", "over_budget"), expected
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("budget", [WindowBudget(), WindowBudget(50, 3, 30, 4)])
def test_round_trip_recovers_each_turn_and_target_once(spark, budget):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", None, "tool[TEXT]</s>"]
    rows = [
        (i % 9, i // 12, rng.choice(roles), make_adversarial_text(rng))
        for i in range(200)
    ]
    rows += [
        (10, turn, roles[turn % 2], make_random_text(rng, 4)) for turn in range(600)
    ]
    rows += [(None, None, "assistant", text) for text in EDGE_CASE_TEXTS] + [
        (None, 5, "user", "last?")
    ]
    rows += [(10, -1, "system", "Stay."), (11, 0, "system", "alone"), *rows[:20]]
    audit = audit_windows(format_windows(make_turns_df(spark, rows), budget))
    assert_rows(
        audit.drop("formatted_chars", "n_windows"), compute_expected_audit(rows)
    )


def test_plan_has_no_python_udfs_and_empty_input_yields_no_windows(spark, capsys):
    audit_windows(
        format_windows(make_turns_df(spark, [(1, 0, "user", "Hi")]))
    ).explain()
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)
    assert format_windows(make_turns_df(spark, [])).collect() == []
