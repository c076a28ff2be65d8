"""Date parsing that never raises on bad text (ANSI mode stays on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Known patterns as (shape the whole text must have, rewrite of the text into yyyy-MM-dd). With the shape
# checked, Spark's date cast (a hand-written parser) reads the rewritten text much faster than a formatter,
# and still rejects dates that do not exist such as 2021-02-30.
_FAST_PATTERNS = {
    "yyyy-MM-dd": (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", None),
    "MM/dd/yyyy": (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"),
    "dd/MM/yyyy": (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
}


def strict_date(col: Column | str, pattern: str) -> Column:
    """Parse text that is wholly a real date in ``pattern``; anything else (padding, a time part,
    ``2021-02-30``, ``TBD``) gives NULL."""
    c = _c(col)
    if pattern not in _FAST_PATTERNS:
        return F.try_to_date(c, pattern)
    shape, rewrite = _FAST_PATTERNS[pattern]
    iso = c if rewrite is None else F.regexp_replace(c, shape, rewrite)
    return F.when(c.rlike(shape), iso.try_cast("date"))


# Optional surrounding white space, a year-month-day date, optionally a space or "T" and a time.
_ISO_WITH_OPTIONAL_TIME = (
    r"\A\s*([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}(:[0-9]{1,2}){1,2}([.][0-9]*)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\s*\z"
)


def iso_calendar_date(col: Column | str) -> Column:
    """Read an ISO calendar date the way a lenient date cast does: surrounding white space is ignored and a
    trailing time after a space or ``T`` is allowed. The date part must be a real ``yyyy-MM-dd`` date,
    otherwise NULL."""
    date_part = F.regexp_extract(_c(col), _ISO_WITH_OPTIONAL_TIME, 1)
    return strict_date(F.nullif(date_part, F.lit("")), "yyyy-MM-dd")


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_c(col), "month")


def date_parts(col: Column | str) -> list[Column]:
    """Calendar ``year``, ``month`` (1-12) and ``day`` of month of a date, as named columns."""
    c = _c(col)
    return [F.year(c).alias("year"), F.month(c).alias("month"), F.dayofmonth(c).alias("day")]


def hour_start(col: Column | str) -> Column:
    """A timestamp without time zone truncated to its hour, built from its own fields so that the session time
    zone plays no part."""
    c = _c(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )
