"""Clock, date and instant expressions for the service area.

The network keeps local time at UTC-10 all year.  Instants are stored in UTC;
every local calendar or clock value is computed with that fixed offset in
integer arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "-10:00"
LOCAL_OFFSET_SECONDS = -10 * 3600
_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 local wall time (fractions dropped)."""
    return F.floor(F.unix_micros(_col(ts)) / 1_000_000) + LOCAL_OFFSET_SECONDS


def local_date(ts: Column | str) -> Column:
    """Calendar date of an instant in the service area's local time."""
    return F.date_from_unix_date(F.floor(local_seconds(ts) / _DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (_DAY * 1_000_000)).cast("int"))


def _local_instant(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.try_make_timestamp(y, mo, d, h, mi, s, F.lit(LOCAL_OFFSET))


def _hour24(h12: Column, half: Column) -> Column:
    """Hour of day from a 12-hour clock; hours outside 1-12 give null."""
    return (
        F.when((h12 < 1) | (h12 > 12), F.lit(None).cast("int"))
        .when(half == "AM", h12 % 12)
        .otherwise(h12 % 12 + 12)
    )


_REPORT_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"
_ARRIVAL_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) (AM|PM)\z"


_TOKEN_RE = "([0-9]+|AM|PM)"


def local_tokens(text: Column) -> Column:
    """Numbers and AM/PM markers of a local date-time text, in order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_RE), 1)


def instant_from_tokens(tokens: Column, valid: Column, with_seconds: bool) -> Column:
    """Local date-time fields (month, day, year, hour, minute[, second], AM/PM) as an instant."""
    def num(i: int) -> Column:
        return F.element_at(tokens, i).try_cast("int")

    half = F.element_at(tokens, 7 if with_seconds else 6)
    secs = num(6) if with_seconds else F.lit(0)
    minutes = num(5)
    ok = valid & (minutes < 60) & (secs < 60)
    return F.when(ok, _local_instant(num(3), num(1), num(2), _hour24(num(4), half), minutes, secs))


def _parse_local(text: Column, pattern: str, with_seconds: bool) -> Column:
    """Validate the whole text once, then read its fields from one tokenization."""
    return instant_from_tokens(local_tokens(text), text.rlike(pattern), with_seconds)


REPORT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"


def report_instant(text: Column | str) -> Column:
    """``M/D/YYYY h:mm:ss AM|PM`` local text (fields padded or not) as an instant.

    Anything else, including surrounding spaces, gives null.
    """
    return _parse_local(_col(text), _REPORT_RE, True)


def arrival_instant(date_text: Column | str, clock_text: Column | str) -> Column:
    """Date ``M/D/YYYY`` and clock ``h:mm AM|PM`` joined by a space, as an instant."""
    joined = F.concat(_col(date_text), F.lit(" "), _col(clock_text))
    return _parse_local(joined, _ARRIVAL_RE, False)


_CLOCK_RE = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"


def clock_seconds(clock: Column | str) -> Column:
    """Schedule clock ``H:MM:SS`` or ``HH:MM:SS`` as seconds; hours may pass 24.

    Bad or null clocks give null.
    """
    c = _col(clock)
    h = F.regexp_extract(c, _CLOCK_RE, 1).try_cast("int")
    m = F.regexp_extract(c, _CLOCK_RE, 2).try_cast("int")
    s = F.regexp_extract(c, _CLOCK_RE, 3).try_cast("int")
    return F.when(c.rlike(_CLOCK_RE), h * 3600 + m * 60 + s)


def service_instant(clock: Column | str, service_date: Column, rollover: bool = False) -> Column:
    """Place a schedule clock on a service date, read in local time, as an instant.

    Hours 0-23 fall on the date.  Hours 24-29 lose 24 and stay on the date,
    or move to the next day with ``rollover``.  Hours from 30 and bad clocks
    give null.
    """
    secs = clock_seconds(clock)
    day_shift = 1 if rollover else 0
    local = (
        F.when(secs < 24 * 3600, F.unix_date(service_date).cast("bigint") * _DAY + secs)
        .when(secs < 30 * 3600, (F.unix_date(service_date).cast("bigint") + day_shift) * _DAY + secs - 24 * 3600)
    )
    return F.timestamp_micros((local - LOCAL_OFFSET_SECONDS) * 1_000_000)


def instant_on(date: Column, seconds: Column) -> Column:
    """The instant that lies ``seconds`` after a date's local midnight; more than a day's seconds lead to later dates."""
    return F.timestamp_micros((F.unix_date(date).cast("bigint") * _DAY + seconds - LOCAL_OFFSET_SECONDS) * 1_000_000)


# One-letter weekday codes, Sunday first; Wednesday and Thursday share 't'.
DAY_CODES = ("s", "m", "u", "t", "t", "f", "a")


def day_code(date: Column | str, codes: tuple[str, ...] = DAY_CODES) -> Column:
    """One-letter code of the weekday of a date."""
    return F.element_at(F.array(*[F.lit(c) for c in codes]), F.dayofweek(_col(date)))


def yyyymmdd_date(value: Column | str) -> Column:
    """An int or text ``yyyyMMdd`` as a date; invalid values give null."""
    text = _col(value).cast("string")
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def local_stamp(ts: Column | str) -> Column:
    """An instant as local wall-clock text ``yyyyMMddHHmmss``."""
    secs = local_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / _DAY).cast("int"))
    sod = F.pmod(secs, _DAY)
    return F.concat(
        F.date_format(day, "yyyyMMdd"),
        F.format_string("%02d%02d%02d", (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int")),
    )


def clock_label(ts: Column | str) -> Column:
    """Local clock text ``h:mm AM|PM`` with an unpadded hour."""
    sod = F.pmod(local_seconds(ts), _DAY)
    hour = (sod / 3600).cast("int")
    minute = ((sod % 3600) / 60).cast("int")
    h12 = F.when(hour % 12 == 0, 12).otherwise(hour % 12)
    half = F.when(hour < 12, "AM").otherwise("PM")
    return F.when(
        _col(ts).isNotNull(),
        F.format_string("%d:%02d %s", h12, minute, half),
    )


def _round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("bigint")


def wait_label(ts: Column | str, as_of: Column) -> Column:
    """Unsigned wait between an instant and ``as_of`` in words.

    Units are rounded half up: under 45 s 'a few seconds', then minutes up to
    44, hours up to 21, days up to 25, then 'a month'.
    """
    sec = F.abs(F.unix_micros(_col(ts)) - F.unix_micros(as_of)) / 1_000_000
    m = _round_half_up(sec / 60)
    h = _round_half_up(sec / 3600)
    d = _round_half_up(sec / _DAY)
    return (
        F.when(_col(ts).isNull(), F.lit(None).cast("string"))
        .when(sec < 45, "a few seconds")
        .when(m <= 1, "a minute")
        .when(m < 45, F.format_string("%d minutes", m))
        .when(h <= 1, "an hour")
        .when(h < 22, F.format_string("%d hours", h))
        .when(d <= 1, "a day")
        .when(d < 26, F.format_string("%d days", d))
        .otherwise("a month")
    )
