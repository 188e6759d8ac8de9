"""Integer YYYYMMDD dates and day distances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFF = "2017-02-28"


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def yyyymmdd_to_date(c: Column | str) -> Column:
    """Calendar date written by an integer YYYYMMDD; NULL when it is not a real date.

    Exactly eight digits are required, so 2017011 or -1 are not dates; 20180229,
    20161301 and 19000000 parse to NULL as well.
    """
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(F.length(s) == 8, F.try_to_date(s, "yyyyMMdd"))


def dated_before(c: str, cutoff: str | dt.date) -> Column:
    """Whether the integer YYYYMMDD column holds a real date before the cutoff.

    Integers of real dates sort like the dates, so the plain comparison can be pushed into the scan.
    """
    day = as_date(cutoff)
    return (F.col(c) < int(day.strftime("%Y%m%d"))) & (yyyymmdd_to_date(c) < F.lit(day))
