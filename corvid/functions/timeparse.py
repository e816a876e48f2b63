"""Reading text times and taking calendar fields of instants in UTC.

Calendar fields here never depend on the session time zone: they are computed from the instant's
microseconds since the epoch, which is what a ``timestamp`` column stores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# date, then T or one space and a time with optional fraction and zone; or a bare date.
_TEXT_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)
_EPOCH_MILLIS = r"^\d+\z"
# The last millisecond whose microseconds fit a timestamp.
_LAST_MILLIS = 9_223_372_036_854_775
# White space trimmed around a text time: space, tab, LF, vertical tab, form feed, CR.
_WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_instant(text, formats=(), strict: bool = False) -> Column:
    """Text time to a UTC instant, null where it cannot be read.

    Accepted after trimming surrounding white space: ``yyyy-MM-dd`` then ``T`` or one space then
    ``HH:mm:ss`` with an optional fraction and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` zone (no
    zone means UTC); a bare ``yyyy-MM-dd`` (midnight UTC); or digits only, read as epoch
    milliseconds, null when beyond the range of timestamps.  Digits of a fraction after the sixth are
    dropped.  Impossible dates and times, and any other text, give null.

    ``formats`` are further datetime patterns tried in order when none of the above applies; a
    pattern without a zone field is read in the session time zone.  With ``strict``, a present
    time that cannot be read fails the job instead of giving null.

    One match of the full pattern validates the text; the parts then sit at fixed positions and
    are cut out with string functions, and the strict parser rejects impossible dates.
    """
    s = F.trim(_col(text), F.lit(_WHITE_SPACE))
    n = F.length(s)
    has_clock = n > 10
    rest = s.substr(F.lit(20), n)
    fraction = F.regexp_extract(rest, r"^\.(\d+)", 1)
    zone = (
        F.when(s.endswith("Z"), F.lit("Z"))
        .when(has_clock & F.substring(s, -6, 1).isin("+", "-"), F.substring(s, -6, 6))
        .otherwise(F.lit("Z"))
    )
    canonical = F.concat(
        F.substring(s, 1, 10),
        F.lit(" "),
        F.when(has_clock, F.substring(s, 12, 8)).otherwise(F.lit("00:00:00")),
        F.lit("."),
        F.rpad(F.substring(fraction, 1, 6), 6, "0"),
        zone,
    )
    from_text = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    millis = s.try_cast("long")
    from_millis = F.when(millis <= _LAST_MILLIS, F.timestamp_millis(millis))
    others = [F.try_to_timestamp(s, F.lit(f)) for f in formats]
    fallback = F.coalesce(*others) if others else F.lit(None).cast("timestamp")
    instant = F.when(s.rlike(_TEXT_TIME), from_text).when(s.rlike(_EPOCH_MILLIS), from_millis).otherwise(fallback)
    if not strict:
        return instant
    failure = F.raise_error(F.concat(F.lit("unreadable time: "), _col(text)))
    return F.when(_col(text).isNotNull() & instant.isNull(), failure.cast("timestamp")).otherwise(instant)


def hour_utc(instant) -> Column:
    """Hour of day, 0-23, of an instant in UTC; null for a null instant."""
    micros = F.unix_micros(_col(instant))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def wall_clock_hour(timestamp_ntz) -> Column:
    """Hour of day of a zoneless timestamp, whose wall clock is taken as UTC.

    A ``timestamp_ntz`` stores the wall clock itself, so ``hour`` reads it without any zone.
    """
    return F.hour(_col(timestamp_ntz))


def date_utc(instant) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(instant))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_weekday_utc(instant) -> Column:
    """ISO day of week in UTC, 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    micros = F.unix_micros(_col(instant))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def hour_start_utc(instant) -> Column:
    """The instant truncated to its whole UTC hour."""
    micros = F.unix_micros(_col(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
