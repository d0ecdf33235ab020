"""Whitespace normalisation, product descriptor splitting and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character treated as whitespace: the Unicode White_Space set (tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space, ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space) plus the information separators U+001C to U+001F.
# The same pattern text is valid in Java and RE2 regular expressions.
WHITESPACE_RUN = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# The same characters, one by one, for a character-by-character translation.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Separator between the name, colour and size of a product line descriptor.
DESCRIPTOR_SEPARATOR = " - "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Collapse every whitespace run to one space and trim; null stays null, blank gives ''.

    Every whitespace character is first mapped to a space by a character translation
    (a lookup, no regular expression); runs of spaces are collapsed only in the values
    that contain one, so clean values pass through with two cheap scans.
    """
    spaced = F.translate(_col(c).cast("string"), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    collapsed = F.when(spaced.contains("  "), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)
    return F.trim(collapsed)


def split_descriptor(c) -> tuple[Column, Column, Column]:
    """Split ``Name - Colour - Size`` at most twice from the right.

    The one to three parts fill (name, colour, size) from the left, missing parts are
    null, and each part is whitespace-cleaned.  Splitting the reversed text from the left
    with a limit is the same as cutting the original from the right (the separator reads
    the same backwards), and it stays linear in the text length.  The three columns share one
    array of cleaned parts, so a text is split once.
    """
    backwards = F.split(F.reverse(_col(c)), DESCRIPTOR_SEPARATOR, 3)
    parts = F.transform(F.reverse(backwards), lambda part: clean_text(F.reverse(part)))
    return F.get(parts, F.lit(0)), F.get(parts, F.lit(1)), F.get(parts, F.lit(2))


def title_case(c) -> Column:
    """Upper-case the first letter of every maximal run of Unicode letters, lower-case the rest.

    Non-letters (spaces, apostrophes, hyphens, digits) are kept and end a run, so
    ``o'neil ana-maría`` becomes ``O'Neil Ana-María``.  Tokenising into letter and
    non-letter runs avoids ``initcap``'s space-only word boundaries.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))
