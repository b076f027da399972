"""Text cleanup used by the campaign tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed whole number, the only text accepted as a stage duration.
INT_PATTERN = r"^[+-]?\d+$"


# What counts as white space around a value.
BLANKS = " \t\n\r\x0b\f"


def stripped(text: Column | str) -> Column:
    """Text without surrounding white space, tabs and line breaks included."""
    return F.btrim(_col(text), F.lit(BLANKS))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_kind(text: Column | str) -> Column:
    """Response or event kind: trimmed and lower-cased; NULL stays NULL."""
    return F.lower(stripped(text))


def parse_int32(text: Column | str) -> Column:
    """Trimmed whole-number text as a 32-bit int; NULL for anything else.

    Overflow, fractions, 'n/a' and empty text all give NULL rather than an
    error under ANSI mode.
    """
    t = stripped(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))
