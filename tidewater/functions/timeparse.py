"""ISO-8601 text to instants and UTC days, independent of the session time zone.

Accepted text: ``YYYY-MM-DD``, then optionally ``T`` or a space and ``HH:MM:SS`` with an optional
fraction, then optionally ``Z`` or a ``+HH:MM``/``-HH:MM`` offset. No offset means UTC. Anything else,
including impossible calendar dates such as ``2025-13-02``, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})"

DATE_ONLY = f"^{_DATE}$"
LOCAL_TIME = f"^{_DATE}{_TIME}$"
ZONED_TIME = f"^{_DATE}{_TIME}{_ZONE}$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str, allow_bare_date: bool = True) -> Column:
    """Parse ISO-8601 text to a timestamp (instant); NULL when the text is not ISO-8601.

    A bare date is midnight UTC when ``allow_bare_date`` is true, and rejected otherwise.
    """
    s = _col(text)
    normalised = (
        F.when(s.rlike(ZONED_TIME), s)
        .when(s.rlike(LOCAL_TIME), F.concat(s, F.lit("Z")))
    )
    if allow_bare_date:
        normalised = normalised.when(s.rlike(DATE_ONLY), F.concat(s, F.lit("T00:00:00Z")))
    return normalised.try_cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_utc_day(text: Column | str, allow_bare_date: bool = True) -> Column:
    """UTC day of ISO-8601 text; NULL for other text."""
    return utc_date(iso_instant(text, allow_bare_date))


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch of an instant."""
    return F.unix_millis(_col(ts))
