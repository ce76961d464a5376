"""String helpers expressed as native Spark Column expressions.

Three tokenisers are needed by the jobs:

* Unicode white space (Python's ``str.split()`` without arguments), used by the
  log rules and the lower-cased word count;
* ASCII white space only (space, tab, line feed, carriage return, form feed),
  as the stock cluster word count splits;
* the single space character, used for post texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Python's str.isspace() is true: tab, line feed, vertical
# tab, form feed, carriage return, the four information separators 0x1C-0x1F,
# space, next line, no-break space, ogham space mark, the spaces U+2000-U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WS_CHARS = "".join(
    chr(c) for c in (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                     *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
# The same Unicode white-space set as a character class for SQL engines whose
# regular expressions follow RE2 syntax (used by the SQL statements of results).
SQL_WS_CLASS = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
# ASCII white space of the stock word count: space, tab, line feed, carriage
# return and form feed.
ASCII_WS_CHARS = " \t\n\r\f"


def strip_ws(col: Column, ws_chars: str = UNICODE_WS_CHARS) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    return F.btrim(col, F.lit(ws_chars))


def split_ws(col: Column, ws_chars: str = UNICODE_WS_CHARS) -> Column:
    """Split on runs of white space, dropping empty words (``str.split()``).

    Every white-space character becomes a plain space, the text is split on
    single spaces and the empty pieces are removed. This avoids a regular
    expression per row (Java compiles a multi-character split pattern on
    every call). Returns an empty array for blank text and NULL for NULL.
    """
    spaced = F.translate(col, ws_chars, " " * len(ws_chars))
    return F.array_remove(F.split(spaced, " "), "")


def split_literal(col: Column, sep: str) -> Column:
    """Split on a literal separator keeping empty pieces (``str.split(sep)``)."""
    return F.split(col, _regex_quote(sep))


def token_at(tokens: Column, index: int) -> Column:
    """Python-style indexing into an array: 0-based, negatives from the end.

    Out-of-range indexes give NULL instead of raising.
    """
    return F.try_element_at(tokens, F.lit(index + 1 if index >= 0 else index))


def remove_all(col: Column, *needles: str) -> Column:
    """Remove every occurrence of each needle, in the given order."""
    for needle in needles:
        col = F.replace(col, F.lit(needle), F.lit(""))
    return col


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
