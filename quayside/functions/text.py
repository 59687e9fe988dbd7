"""Text expressions.

Two notions of "blank" coexist on purpose. Cleaning trims U+0020 spaces only, so a tab-only
value survives it; the audit counts any ASCII whitespace as blank, so the same tab-only value is
reported. Both are kept because each matches what its consumer needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty, or made only of space, tab, line feed, carriage return, form feed and vertical tab.
ASCII_BLANK_PATTERN = r"\A[ \t\n\r\f\x0B]*\z"
# Exactly two ASCII letters; \z (not $) so a trailing line break does not pass.
TWO_LETTER_STATE_PATTERN = r"\A[A-Za-z]{2}\z"


def col(name: str) -> Column:
    """Column by exact name, safe for names holding dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _as_col(c: Column | str) -> Column:
    return col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and line breaks stay."""
    return F.btrim(_as_col(c), F.lit(" "))


def blank_to_null(c: Column | str) -> Column:
    """Empty string becomes NULL; anything else passes through."""
    return F.nullif(_as_col(c), F.lit(""))


def normalize_text(c: Column | str, case: str | None = None) -> Column:
    """Trim spaces, turn empty into NULL, then fold case ('lower', 'upper' or None)."""
    out = blank_to_null(trim_spaces(c))
    if case == "lower":
        return F.lower(out)
    if case == "upper":
        return F.upper(out)
    if case is None:
        return out
    raise ValueError(f"case must be 'lower', 'upper' or None, not {case!r}")


def is_ascii_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty or ASCII whitespace only; NULL is never blank."""
    c = _as_col(c)
    return c.isNotNull() & c.rlike(ASCII_BLANK_PATTERN)


def is_malformed_state(c: Column | str) -> Column:
    """True for a non-null state that, once space-trimmed, is not exactly two ASCII letters."""
    c = _as_col(c)
    return c.isNotNull() & ~trim_spaces(c).rlike(TWO_LETTER_STATE_PATTERN)
