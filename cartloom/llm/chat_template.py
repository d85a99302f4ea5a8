"""Chat template markers, reversible escaping and turn parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_START = "<s>"
# Opening and closing markers by role. Custom role names go between OTHER_ROLE and OTHER_TEXT.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
CLOSING_MARKERS = [suffix for _, suffix in ROLE_MARKERS.values()] + [OTHER_END]
OPENING_MARKERS = [prefix for prefix, _ in ROLE_MARKERS.values()]
CONTROL_STRINGS = [
    WINDOW_START,
    OTHER_ROLE,
    OTHER_TEXT,
    *OPENING_MARKERS,
    *CLOSING_MARKERS,
]


def _build_alternation_pattern(strings: list[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


# Matches the rest of a control string after its opening bracket, at any level of escaping.
_CONTROL_SUFFIX_LOOKAHEAD = rf"(?=\\*+{_build_alternation_pattern([control[1:] for control in CONTROL_STRINGS])})"
_CUSTOM_ROLE_PATTERN = rf"(?s)^{re.escape(OTHER_ROLE)}(.*?){re.escape(OTHER_TEXT)}"


def escape(text: Column) -> Column:
    """Insert a backslash after each control string's opening bracket. Other text is unchanged."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Remove one level of escaping. This is the exact inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def get_turn_prefix(role: Column) -> Column:
    """Return the opening marker for a turn with the given role."""
    role_cases = (
        F.when(role == name, prefix) for name, (prefix, _) in ROLE_MARKERS.items()
    )
    return F.coalesce(
        *role_cases, F.concat(F.lit(OTHER_ROLE), escape(role), F.lit(OTHER_TEXT))
    )


def get_turn_suffix(role: Column) -> Column:
    """Return the closing marker for a turn with the given role."""
    role_cases = (
        F.when(role == name, suffix) for name, (_, suffix) in ROLE_MARKERS.items()
    )
    return F.coalesce(*role_cases, F.lit(OTHER_END))


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_cases = (
            F.when(turn.startswith(prefix), name)
            for name, (prefix, _) in ROLE_MARKERS.items()
        )
        role = F.coalesce(
            *role_cases, unescape(F.regexp_extract(turn, _CUSTOM_ROLE_PATTERN, 1))
        )
        text = F.split(
            turn,
            f"{_CUSTOM_ROLE_PATTERN}|^{_build_alternation_pattern(OPENING_MARKERS)}",
            2,
        )[1]
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    turns = F.split(
        F.substr(window_text, F.lit(len(WINDOW_START) + 1)),
        _build_alternation_pattern(CLOSING_MARKERS),
    )
    return F.transform(F.array_remove(turns, ""), parse_turn)
