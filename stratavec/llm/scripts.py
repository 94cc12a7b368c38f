"""Map Unicode code points to scripts (writing systems)."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

from stratavec.llm.words import NUM_CODE_POINTS

# The Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3006),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
}

NO_LETTER, _MARK, _OTHER_SCRIPT, _FIRST_SCRIPT = range(4)
NUM_SCRIPT_IDS = _FIRST_SCRIPT + len(SCRIPT_RANGES)


@cache
def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Letters of all unlisted scripts share one id."""
    script_ids = np.full(NUM_CODE_POINTS, _OTHER_SCRIPT)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _FIRST_SCRIPT):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    categories = np.frombuffer(
        "".join(
            unicodedata.category(chr(code))[0] for code in range(NUM_CODE_POINTS)
        ).encode(),
        "S1",
    )
    return np.select(
        [categories == b"L", categories == b"M"], [script_ids, _MARK], NO_LETTER
    ).astype(np.uint8)


def lookup_scripts(code_points: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the script id of each code point. Combining marks inherit the id of the preceding base character."""
    script_ids = table.take(code_points)
    is_mark = script_ids == _MARK
    return (
        script_ids[np.maximum.accumulate(~is_mark * np.arange(len(code_points)))]
        if is_mark.any()
        else script_ids
    )
