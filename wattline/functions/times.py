"""Time parsing and formatting as built-in column expressions.

Every parser gives NULL for text it does not accept instead of failing the job, and
interprets text without a zone as UTC whatever the session time zone is.  Calendar
parts are computed from epoch microseconds, so they are UTC parts in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = r"(Z|[+-]\d{2}:\d{2})"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
MAX_MILLIS = 9_223_372_036_854_775


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c, slash_dates: bool = False, bare_date: bool = False,
                  epoch_millis: bool = False) -> Column:
    """Parse ISO-8601 date-time text to a timestamp, NULL when it does not parse.

    Accepted: ``YYYY-MM-DD``, ``T`` or one space, ``HH:MM:SS``, an optional fraction
    and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset; no zone
    means UTC.  ``slash_dates`` also accepts ``YYYY/MM/DD``; ``bare_date`` accepts a
    date alone (midnight UTC); ``epoch_millis`` reads all-digit text as epoch
    milliseconds.  Surrounding spaces make the text invalid.

    One regular expression validates the shape; the rest is character translation and
    a single parse with an explicit zone, so the session time zone never applies.
    """
    s = _col(c)
    date = r"\d{4}([-/])\d{2}\1\d{2}" if slash_dates else r"\d{4}-\d{2}-\d{2}"
    pattern = rf"^{date}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?{_ZONE}?\z"
    text = F.translate(s, " /", "T-") if slash_dates else F.translate(s, " ", "T")
    # A timestamp holds microseconds; the parser takes nine digits of a longer fraction.
    text = F.when(F.length(s) > 29, F.regexp_replace(text, r"(\.\d{9})\d+", "$1")).otherwise(text)
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    parsed = F.when(s.rlike(pattern), F.try_to_timestamp(zoned, F.lit(_PARSE_FORMAT)))
    if bare_date:
        parsed = F.when(
            s.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
            F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z")), F.lit(_PARSE_FORMAT)),
        ).otherwise(parsed)
    if epoch_millis:
        # A larger number is past the last timestamp that fits into microseconds.
        millis = s.try_cast("bigint")
        parsed = F.when(s.rlike(r"^\d+\z"), F.timestamp_millis(
            F.when(millis <= MAX_MILLIS, millis))).otherwise(parsed)
    return parsed


def normalize_timestamp(c) -> Column:
    """Mixed device-time text to UTC: ISO date-time, bare date, or epoch milliseconds."""
    return parse_iso_utc(c, bare_date=True, epoch_millis=True)


def iso_z(c, micros: bool = False) -> Column:
    """Format a timestamp as UTC ISO text ending in ``Z``, seconds or microseconds."""
    ts = _col(c)
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" if micros else "yyyy-MM-dd'T'HH:mm:ss"
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.concat(F.date_format(utc, fmt), F.lit("Z"))


def _unix_day(c) -> Column:
    micros = F.unix_micros(_col(c))
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("long")


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(_unix_day(c).cast("int"))


def utc_hour(c) -> Column:
    """UTC hour of day, 0-23."""
    micros = F.unix_micros(_col(c))
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_weekday(c) -> Column:
    """UTC day of week with Monday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(_unix_day(c) + F.lit(3), F.lit(7)).cast("int")


def utc_month(c) -> Column:
    """UTC month, 1-12."""
    return F.month(utc_date(c)).cast("int")


def epoch_millis(c) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(c))
