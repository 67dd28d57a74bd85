"""Word and line rules for text.

A word is a maximal run of characters that are not whitespace, where whitespace is
exactly the set Python's ``str.split()`` breaks on. Java's ``\\s`` is narrower, so the
set is spelled out. Words are found without regular expressions: every whitespace
character is first translated to a plain space, and the text is split on that one
character, which is several times faster than a regular expression over a large
character class.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Code points Python's str.split() treats as whitespace, as inclusive ranges:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. U+200B (zero width space) is not among them.
WHITESPACE_RANGES = ((0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
                     (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
                     (0x3000, 0x3000))

WHITESPACE = "".join(chr(c) for low, high in WHITESPACE_RANGES for c in range(low, high + 1))


def spaced(value: Column | str) -> Column:
    """The text with every whitespace character replaced by a plain space."""
    return F.translate(_col(value), WHITESPACE, " " * len(WHITESPACE))


def words(value: Column | str) -> Column:
    """The words of a line, in order, as ``array<string>``."""
    return F.array_remove(F.split(spaced(value), " ", -1), "")


def word_count(value: Column | str) -> Column:
    """Number of words in a line; 0 for empty and whitespace-only lines."""
    return F.size(words(value))


def lf_count(value: Column | str) -> Column:
    """Number of LF characters; CR is not counted."""
    v = _col(value)
    return F.length(v) - F.length(F.replace(v, F.lit("\n"), F.lit("")))


def newline_segments(text: Column | str) -> Column:
    """Segments of a text split on LF: one more than its LF count (an empty text has one)."""
    return lf_count(text) + F.lit(1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
