"""Text cleaning: Unicode-aware stripping and 'first non-empty' name picking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when stripping names (the Unicode White_Space set
# plus the ASCII information separators 0x1c-0x1f).  Java regex syntax.
WHITESPACE_CLASS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same characters as plain text.
WHITESPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces included)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def empty_to_null(c: Column | str) -> Column:
    """NULL for NULL or ''; whitespace-only text is kept."""
    return F.nullif(col_(c), F.lit(""))


def first_non_empty(*cols: Column | str) -> Column:
    """The first value that is neither NULL nor ''."""
    return F.coalesce(*[empty_to_null(c) for c in cols])


def clean_name(c: Column | str) -> Column:
    """Underscores become spaces, then surrounding whitespace is stripped."""
    return strip(F.translate(col_(c), "_", " "))


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' or whitespace-only text."""
    return F.coalesce(strip(col_(c)) == "", F.lit(True))
