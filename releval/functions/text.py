"""Text normalization of search terms and wiki site ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space stripped from both ends of a search term: the code
# points U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000 (what Python's str.strip removes).
WHITESPACE_RANGES = [
    (0x0009, 0x000D), (0x001C, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
]
UNICODE_WHITESPACE = "".join(
    chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1)
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner spaces stay."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_term(c: Column | str) -> Column:
    """Lower-case (full Unicode), then strip white space at both ends.

    A blank text becomes ''; NULL stays NULL.  Normalizing twice changes
    nothing.
    """
    return strip_whitespace(F.lower(_col(c)))


def normalize_word(c: Column | str) -> Column:
    """Blocklist words are compared the same way as terms."""
    return normalize_term(c)


def site_language(c: Column | str) -> Column:
    """Language prefix of a wiki site id: the text before the first 'wik'.

    'frwiktionary' -> 'fr', 'zh_min_nanwiki' -> 'zh_min_nan',
    'wikidatawiki' -> '', and a site without 'wik' stays whole.
    """
    return F.substring_index(_col(c), "wik", 1)


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points ('猫😀' has length 2)."""
    return F.char_length(_col(c))
