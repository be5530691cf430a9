"""Date parsing.

Two forms exist.  Dates read from pages are strict: exactly ``yyyy-MM-dd`` and a
real calendar day.  Dates in the legacy history file were written by several
tools and may carry padding or a time of day, which is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewatch.functions.codes import WHITESPACE

# Year 0000 does not exist in the proleptic Gregorian calendar used by Python
# readers of the results, so it is rejected with the other impossible dates.
_ISO_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_STRICT = rf"^{_ISO_DAY}\z"
_LENIENT = (
    rf"^({_ISO_DAY})"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, impossible days included, is null."""
    t = _col(text)
    return F.when(t.rlike(_STRICT), F.try_to_date(t, "yyyy-MM-dd"))


def coerce_date(text: Column | str) -> Column:
    """Lenient history date: trimmed ``yyyy-MM-dd`` with an optional time of day.

    The time (``hh:mm`` or ``hh:mm:ss`` with an optional fraction, after a space
    or ``T``) is dropped.  Null, empty, ``N/A`` and impossible days give null.
    """
    t = F.btrim(_col(text).cast("string"), F.lit(WHITESPACE))
    day = F.regexp_extract(t, _LENIENT, 1)
    return F.when(t.rlike(_LENIENT), F.try_to_date(day, "yyyy-MM-dd"))
