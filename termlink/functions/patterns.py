"""Explicit word-boundary regexes that behave consistently across Java versions."""

import re

# Unicode letters, digits and the underscore.
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Java lookbehind uses full code points only if the pattern contains one above U+FFFF, hence the extra letter.
_WORD = f"[{WORD_CHARACTERS}\U00010000]"
_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"

# Matches an escape sequence. After ``\b``, also captures a required letter or character class of letters.
_ESCAPE = re.compile(r"\\b(?P<letter>(?:[a-z]|\[[a-z]+\])(?![?*+{]))?|\\.", re.DOTALL)


def whole_word(pattern: str) -> str:
    """Wrap ``pattern`` so that it matches only when not adjacent to a word character."""
    return f"(?<!{_WORD}){pattern}(?!{_WORD})"


def unicode_boundaries(pattern: str) -> str:
    r"""Rewrite ``\b`` as a word boundary based on ``WORD_CHARACTERS``. ``\s``, ``\d`` and ``\w`` stay ASCII."""

    def expand_boundary(match: re.Match) -> str:
        if letter := match["letter"]:
            # Matching the letter first avoids a lookbehind at nearly every position.
            return f"{letter}(?<!{_WORD}{letter})"
        return _BOUNDARY if match[0] == r"\b" else match[0]

    return _ESCAPE.sub(expand_boundary, pattern)
