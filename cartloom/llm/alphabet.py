"""Unicode lookup tables and script-aware word tokenization."""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np

from cartloom.llm.blocks import TextBlock, WordSpans

# Unicode block ranges for widely used scripts. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1
# Code points at or above this value have no lowercase mapping and are not word-internal marks.
CASELESS_RANGE_START = 0x20000


class UnicodeTables(NamedTuple):
    """Lookup tables by code point: letter flag, script ID (0 for non-word) and lowercase form."""

    is_letter: np.ndarray
    script: np.ndarray
    lower: np.ndarray

    def words(self, decoded_block: TextBlock) -> WordSpans:
        """Tokenize into lowercase runs of letters and combining marks from the same script."""
        lowercase_block = TextBlock(
            self.lower.take(decoded_block.units), decoded_block.bounds
        )
        return lowercase_block.words(self.script.take(decoded_block.units))


def build_unicode_tables() -> UnicodeTables:
    """Build lookup tables covering every Unicode code point."""
    lower = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_letter = np.char.isalpha(lower.view("<U1"))
    characters = [chr(code_point) for code_point in range(CASELESS_RANGE_START)]
    lower[:CASELESS_RANGE_START] = [
        ord(character.lower()[0]) for character in characters
    ]
    is_word_char = is_letter.copy()
    is_word_char[:CASELESS_RANGE_START] |= [
        unicodedata.category(c)[0] == "M" for c in characters
    ]

    script_ids = np.full(len(lower), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    return UnicodeTables(is_letter, script_ids * is_word_char, lower)
