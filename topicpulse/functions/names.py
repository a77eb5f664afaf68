"""Extracting names from the ``AllNames`` field.

``AllNames`` is a ``;``-separated list of ``Name,offset`` entries. Batch
counts compare names exactly; the stream compares them lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry_names(all_names: Column) -> Column:
    """Distinct names of one record, in first-seen order.

    Trailing ``;`` are dropped first, so a list ending in ``;`` gains no
    empty name; inner and leading empty entries stay and give the empty
    name. A name is the text before the entry's first comma, untrimmed and
    case-sensitive, so an entry of commas only gives the empty name.
    """
    stripped = F.rtrim(all_names, F.lit(";"))
    entries = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ";", -1)
    )
    return F.array_distinct(F.transform(entries, lambda e: F.substring_index(e, ",", 1)))


def stream_names(all_names: Column) -> Column:
    """Names as the stream counts them: distinct first, then lower-cased.

    De-duplication happens before lower-casing, so ``USA`` and ``Usa`` in one
    record are two occurrences of ``usa``. An empty name at the end is
    dropped, and a record left with no names gives one empty name.
    """
    lowered = F.transform(entry_names(all_names), lambda n: F.lower(n))
    trimmed = F.when(
        F.try_element_at(lowered, F.lit(-1)) == "",
        F.slice(lowered, F.lit(1), F.size(lowered) - 1),
    ).otherwise(lowered)
    return F.when(F.size(trimmed) == 0, F.array(F.lit(""))).otherwise(trimmed)
