"""Text keys and checks shared by lookups, validation and constraints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank: null, empty, or only Unicode white space (tab, U+3000 and such).
# (?U) makes \s the Unicode White_Space class; \z anchors at the very end, so a
# trailing newline is never forgiven by '$'.
_BLANK = r"(?U)^\s*\z"


def is_blank(c: Column) -> Column:
    return c.isNull() | c.rlike(_BLANK)


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing U+0020 spaces only (tabs and U+3000 stay)."""
    return F.regexp_replace(c, r" +\z", "")


def name_key(c: Column) -> Column:
    """Comparison key of a name or tag: lower case, trailing spaces removed.

    Mirrors a case-insensitive, trailing-space-insensitive database collation.
    Leading spaces, tabs and U+3000 are kept and count.
    """
    return F.lower(rtrim_spaces(c))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units (an emoji counts 2, a CJK character 1)."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def format_riot_id(name: Column, tag: Column) -> Column:
    """'name#tag', a null part printed as the empty string."""
    return F.concat(F.coalesce(name, F.lit("")), F.lit("#"), F.coalesce(tag, F.lit("")))
