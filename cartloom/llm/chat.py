"""Conversations as training windows within a token budget, in built-in functions only.

Prefix sums of the turns' tokens choose where windows begin, always between turns. Every window
opens with the conversation's system turn and may repeat a little history. Only an assistant text's
first appearance is under the loss mask, so each is learned exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import broadcast_if_small, materialize
from cartloom.llm import chat_template as template
from cartloom.llm.corpus import text_or_empty
from cartloom.llm.joins import join_groups
from cartloom.operators.ranking import with_index

# Without a tokenizer, up to three letters or digits count as a token, as does any other sign.
TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{N}]{1,3}|[^ ]"
MARKER_TOKENS = 2
WINDOW_START_TOKENS = 1
# How a row takes part in a segment, in the order in which the kinds stand there.
CARRIED_SYSTEM, CARRIED_HISTORY, OWN = 0, 1, 2


@dataclass(frozen=True)
class WindowBudget:
    """The size of a window, and the most history that it repeats.

    A window also ends after every ``segment_turns`` turns of a conversation. That lets many tasks
    share a huge conversation, and bounds what each of them holds.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "The history must have from 0 to fewer turns than a segment"
            )


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """One row per window of the conversations in ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``; ``first_turn``, the place from 0 of the first turn that is new in
    the window; ``n_repeated``, the turns before that one; the formatted ``text``; ``loss_spans``,
    character ranges of it; ``n_tokens``; ``over_budget``; and ``is_whole``, if the conversation
    has no other window. ``text_tokens`` gives the token count of a row's text; where it is absent
    or null, the count is estimated.

    Turns are ordered by number, nulls last, and ties by role and text. A null role or text is
    empty, rows without ``conv_id`` form one conversation, and repeated rows all stay. A turn too
    long for the budget is never cut: it gets a window of its own, marked as over budget. Other
    columns are ignored, and an empty table gives no rows.
    """
    estimate = F.regexp_count(text_or_empty(), F.lit(TOKEN_ESTIMATE_PATTERN))
    tokens = estimate if text_tokens is None else F.coalesce(text_tokens, estimate)
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn").alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (tokens.cast("long") + MARKER_TOKENS).alias("tokens"),
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("kind", "number", "role", "text", "tokens"))
    )
    segments = _assign_segments(rows, budget).groupBy("conversation", "segment")
    return _render_windows(
        _build_windows(segments.agg(in_order.alias("turns")), budget), budget
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Per window, from its text and mask alone: its new ``turns`` and ``targets``, unescaped."""
    text = F.col("text")

    def target(span: Column) -> Column:
        return template.unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(
        template.parse_turns(text), lambda _, place: place >= F.col("n_repeated")
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "is_whole",
        new_turns.alias("turns"),
        F.transform("loss_spans", target).alias("targets"),
        F.length(text).alias("formatted_chars"),
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of the turns and targets in its windows.

    A conversation of one window is digested where it lies. SHA-256 cannot be computed in parts,
    so unlike formatting, this has to gather the windows of a longer one in one row.
    """

    def digested(turns: Column, targets: Column) -> Column:
        return F.struct(
            F.sha2(turns, 256).alias("turns_sha256"),
            F.length(targets).cast("long").alias("loss_chars"),
            F.sha2(targets, 256).alias("loss_sha256"),
        )

    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    texts = {"turns": F.array_join(lines, ""), "targets": F.array_join("targets", "")}
    part = F.struct("first_turn", *(text.alias(name) for name, text in texts.items()))
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("is_whole"), digested(*texts.values()))).alias(
                "digests"
            ),
            F.sort_array(F.collect_list(F.when(~F.col("is_whole"), part))).alias(
                "parts"
            ),
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
    gathered = digested(*(F.array_join(f"parts.{name}", "") for name in texts))
    return conversations.withColumn("digests", F.coalesce("digests", gathered)).select(
        "conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows"
    )


def _assign_segments(rows: DataFrame, budget: WindowBudget) -> DataFrame:
    """The rows with their ``kind`` and ``segment``, which is null in an uncut conversation."""
    sizes = rows.groupBy("conversation").count()
    long = materialize(sizes.filter(F.col("count") > budget.segment_turns))
    n_long = long.count()
    whole = rows.withColumns({"segment": F.lit(None).cast("long"), "kind": F.lit(OWN)})
    if not n_long:
        return whole
    long = broadcast_if_small(long, n_long)
    cut = _split_into_segments(rows.join(long, "conversation", "left_semi"), budget)
    return whole.join(long, "conversation", "left_anti").unionByName(cut)


def _split_into_segments(rows: DataFrame, budget: WindowBudget) -> DataFrame:
    """Number turns across tasks, and copy the system turn and recent history into each segment."""
    ranked = with_index(
        rows, ["conversation", "number", "role", "text", "tokens"], "rank"
    )
    extents = ranked.groupBy("conversation").agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("group_size")
    )
    place = F.col("rank") - F.col("first_rank")
    size = budget.segment_turns
    own = F.floor(place / size)
    last = F.floor((F.col("group_size") - 1) / size)
    is_system = (place == 0) & (F.col("role") == "system")
    reach = F.when(is_system, last).otherwise(
        F.floor((place + budget.history_turns) / size)
    )
    kind = F.when(F.col("segment") == own, OWN).when(is_system, CARRIED_SYSTEM)
    return (
        join_groups(ranked, materialize(extents), "conversation")
        .withColumn("segment", F.explode(F.sequence(own, F.least(reach, last))))
        .select(*rows.columns, "segment", kind.otherwise(CARRIED_HISTORY).alias("kind"))
    )


def _prefix_sums(values: Column) -> Column:
    def extend(sums: Column, value: Column) -> Column:
        return F.array_append(sums, F.element_at(sums, -1) + value)

    return F.aggregate(values, F.array(F.lit(0).cast("long")), extend)


def _build_windows(segments: DataFrame, budget: WindowBudget) -> DataFrame:
    """The turns of each window. A window takes new turns for as long as they fit."""
    turns = F.col("turns")
    before = F.col("tokens_before")
    starts = F.col("starts")
    n_system = F.col("n_system")
    n_carried = F.col("n_carried")
    room = budget.max_tokens - WINDOW_START_TOKENS - before[n_system]

    def start_at(new: Column) -> Column:
        """A window's first new turn, and the turn from which it repeats history."""
        spare = F.least(
            F.lit(budget.history_tokens), room - F.get(turns, new)["tokens"]
        )
        recent = F.sequence(F.greatest(n_system, new - budget.history_turns), new)
        fitting = F.filter(recent, lambda turn: before[new] - before[turn] <= spare)
        return F.struct(
            F.coalesce(F.array_min(fitting), new).alias("history"), new.alias("new")
        )

    def take(chosen: Column, turn: Column) -> Column:
        current = F.element_at(chosen, -1)
        needed = F.get(before, turn + 1) - before[current["history"]]
        overflows = (turn > current["new"]) & (needed > room)
        return F.when(overflows, F.array_append(chosen, start_at(turn))).otherwise(
            chosen
        )

    def window(start: Column, number: Column) -> Column:
        history, new = start["history"], start["new"]
        end = F.coalesce(F.get(starts, number + 1)["new"], F.size(turns))
        segment = F.coalesce("segment", F.lit(0))
        opens = (segment == 0) & (number == 0)
        place = segment * budget.segment_turns + new - n_carried
        shown = F.concat(
            F.slice(turns, 1, n_system), F.slice(turns, history + 1, end - history)
        )
        return F.struct(
            F.when(opens, 0).otherwise(place).alias("first_turn"),
            F.when(opens, 0).otherwise(n_system + new - history).alias("n_repeated"),
            (budget.max_tokens - room + before[end] - before[history]).alias(
                "n_tokens"
            ),
            (F.isnull("segment") & (F.size(starts) == 1)).alias("is_whole"),
            shown.alias("turns"),
        )

    has_system = (turns[0]["role"] == "system") & (turns[0]["kind"] != CARRIED_HISTORY)
    first_new = F.greatest(n_system, n_carried)
    own_turns = F.sequence(first_new, F.greatest(first_new, F.size(turns) - 1))
    return (
        segments.withColumns(
            {
                "tokens_before": _prefix_sums(F.col("turns.tokens")),
                "n_system": has_system.cast("int"),
                "n_carried": F.size(F.array_remove("turns.kind", OWN)),
            }
        )
        .withColumn(
            "starts", F.aggregate(own_turns, F.array(start_at(first_new)), take)
        )
        .select("conversation.conv_id", F.inline_outer(F.transform(starts, window)))
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    parts = F.col("parts")
    before = F.col("chars_before")

    def render(turn: Column) -> Column:
        role = turn["role"]
        return F.concat(
            template.get_turn_prefix(role),
            template.escape(turn["text"]),
            template.get_turn_suffix(role),
        )

    def loss_span(turn: Column, place: Column) -> Column:
        opener, closer = template.ROLE_MARKERS["assistant"]
        start = len(template.WINDOW_START) + before[place] + len(opener)
        end = len(template.WINDOW_START) + before[place + 1] - len(closer)
        learned = (turn["role"] == "assistant") & (place >= F.col("n_repeated"))
        return F.when(learned, F.struct(start.alias("start"), end.alias("end")))

    return (
        windows.withColumn("parts", F.transform("turns", render))
        .withColumn(
            "chars_before",
            _prefix_sums(F.transform(parts, lambda part: F.length(part))),
        )
        .select(
            "conv_id",
            "first_turn",
            "n_repeated",
            F.concat(F.lit(template.WINDOW_START), F.array_join(parts, "")).alias(
                "text"
            ),
            F.array_compact(F.transform("turns", loss_span)).alias("loss_spans"),
            "n_tokens",
            (F.col("n_tokens") > budget.max_tokens).alias("over_budget"),
            "is_whole",
        )
    )
