"""Decoding raw line bytes and addressing tab-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field separator of a segment line.
TAB = "\t"

#: The Unicode replacement character, U+FFFD.
REPLACEMENT = "�"


def utf8_replacing(raw: Column) -> Column:
    """Decode bytes as UTF-8, turning each maximal invalid sequence into U+FFFD.

    Casting binary to string keeps the bytes as they are; ``make_valid_utf8``
    then repairs them the way standard decoders do, so a valid line comes
    back unchanged.
    """
    return F.make_valid_utf8(raw.cast("string"))


def utf8_dropping(raw: Column) -> Column:
    """Decode bytes as UTF-8, deleting every byte that is not valid UTF-8.

    A genuine U+FFFD in the input must survive, so genuine ones are parked
    as newlines first (a line never holds one), the bytes are repaired, the
    repair characters are deleted, and the parked characters come back.
    """
    parked = F.replace(raw.cast("string"), F.lit(REPLACEMENT), F.lit("\n"))
    cleaned = F.replace(F.make_valid_utf8(parked), F.lit(REPLACEMENT), F.lit(""))
    return F.replace(cleaned, F.lit("\n"), F.lit(REPLACEMENT))


def split_fields(text: Column) -> Column:
    """All tab-separated fields of a line, trailing empty ones included."""
    return F.split(text, TAB, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when absent."""
    return F.get(fields, index)


def nonempty(value: Column) -> Column:
    """Null for an empty string, else the value."""
    return F.nullif(value, F.lit(""))


def is_blank(text: Column) -> Column:
    """True for a line holding nothing but white space.

    Tested as "no non-space character": the search stops at the first
    character of a normal line instead of rewriting the whole line.
    """
    return ~text.rlike(r"\S")
