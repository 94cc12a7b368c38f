"""Keep text splitting stable when the `regex` package adds support for newer Unicode versions.

tiktoken splits text using Unicode 16, so it treats characters added since then as neither letters nor numbers.
"""

from __future__ import annotations

import re

# Letters and numbers added in Unicode 17 and 18, as hexadecimal code points.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_PRIVATE_USE_CHAR = "\ue000"
_RANGES = [
    "-".join(chr(int(code_point, 16)) for code_point in hex_range.split("-"))
    for hex_range in NEWER_UNICODE_RANGES
]
_BMP_RANGES = "".join(char_range for char_range in _RANGES if char_range < "\U00010000")
# The regex engine checks non-BMP ranges one by one, so use a single wide range to reject common characters first.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_BMP_RANGES}\U00010000-\U0010ffff](?<=[{''.join(_RANGES)}])"
)


def mask_newer_unicode(text: str) -> str:
    """Replace letters and numbers added after Unicode 16 with a private-use character (not a letter, number or space)."""
    return (
        text if text.isascii() else _NEWER_UNICODE_PATTERN.sub(_PRIVATE_USE_CHAR, text)
    )
