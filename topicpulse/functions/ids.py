"""Record ids of the form ``stamp-number``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits, '-', digits, then any number of '-'; each digit run may carry a '+'.
RECORD_ID_PATTERN = r"^\+?([0-9]+)-\+?([0-9]+)-*\z"


def record_id_parts(record_id: Column) -> Column:
    """``struct(stamp, seq)`` of an id, or ``(0, 0)`` when it does not fit.

    Both digit runs must fit a signed 64-bit integer; translated ids such as
    ``20150218230000-T12`` and ids with a third number do not fit.
    """
    matches = record_id.rlike(RECORD_ID_PATTERN)
    stamp = F.when(matches, F.regexp_extract(record_id, RECORD_ID_PATTERN, 1).try_cast("bigint"))
    seq = F.when(matches, F.regexp_extract(record_id, RECORD_ID_PATTERN, 2).try_cast("bigint"))
    both = stamp.isNotNull() & seq.isNotNull()
    return F.struct(
        F.when(both, stamp).otherwise(F.lit(0)).cast("bigint").alias("stamp"),
        F.when(both, seq).otherwise(F.lit(0)).cast("bigint").alias("seq"),
    )
