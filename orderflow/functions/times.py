"""Event-time parsing.

Event times travel as ISO-8601 text with an offset (``Z`` or ``+hh:mm``). Text that
is not such an instant, or names an impossible date, becomes NULL rather than
failing the job. All helpers are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
# A calendar date written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(text: Column | str) -> Column:
    """True when the text has the ISO-8601 instant layout with an offset."""
    return _col(text).rlike(ISO_INSTANT_PATTERN)


def iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with offset -> timestamp (the instant, offset applied); NULL if invalid."""
    t = _col(text)
    return F.when(is_iso_instant(t), t.try_cast("timestamp"))


def written_date(text: Column | str) -> Column:
    """The calendar date written in an ISO-8601 instant, ignoring its offset; NULL if invalid."""
    t = _col(text)
    return F.when(iso_instant(t).isNotNull(), F.substring(t, 1, 10).try_cast("date"))


def iso_date(text: Column | str) -> Column:
    """A YYYY-MM-DD text -> date; NULL when missing, malformed or impossible."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
