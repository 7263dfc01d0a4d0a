"""Time expressions that give the same result in any session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def _utc_day_and_time(ts: Column) -> tuple[Column, Column]:
    """Days since the epoch and microseconds into the UTC day, from epoch arithmetic.

    Session time-zone rules (and their daylight-saving gaps) never enter.
    """
    micros = F.unix_micros(ts)
    time_of_day = F.pmod(micros, F.lit(_DAY_MICROS))
    day = ((micros - time_of_day) / F.lit(_DAY_MICROS)).cast("int")
    return day, time_of_day


def _hms(time_of_day: Column) -> tuple[Column, Column, Column, Column]:
    def part(unit: int, modulo: int) -> Column:
        return F.pmod((time_of_day / F.lit(unit)).cast("long"), F.lit(modulo)).cast("int")
    return part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60), part(1_000, 1000)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(_utc_day_and_time(ts)[0])


def utc_iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text truncated (not rounded) to milliseconds."""
    day, tod = _utc_day_and_time(ts)
    h, m, s, ms = _hms(tod)
    # Digits behind a leading 1 keep their zeros; a format text takes several times as long.
    two = lambda n: F.substring((n + 100).cast("string"), 2, 2)
    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), two(h), F.lit(":"), two(m),
                    F.lit(":"), two(s), F.lit("."), F.substring((ms + 1000).cast("string"), 2, 3), F.lit("Z"))


def compact_utc_label(ts: Column) -> Column:
    """An instant as ``yyyyMMdd'T'HHmmss'Z'`` in UTC, safe in folder names."""
    day, tod = _utc_day_and_time(ts)
    date = F.date_from_unix_date(day)
    h, m, s, _ = _hms(tod)
    return F.format_string("%04d%02d%02dT%02d%02d%02dZ", F.year(date), F.month(date),
                           F.dayofmonth(date), h, m, s)


def parse_compact_utc_label(label: Column) -> Column:
    """The instant of a :func:`compact_utc_label` text."""
    days = F.unix_date(F.to_date(F.substring(label, 1, 8), "yyyyMMdd")).cast("long")
    seconds = (F.substring(label, 10, 2).cast("long") * 3600
               + F.substring(label, 12, 2).cast("long") * 60
               + F.substring(label, 14, 2).cast("long"))
    return F.timestamp_micros(days * F.lit(_DAY_MICROS) + seconds * F.lit(1_000_000))


def truncate_millis(ts: Column) -> Column:
    """An instant truncated to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(ts))


def parse_instant(text: str) -> datetime:
    """Parse an ISO-8601 instant given as a parameter (``Z`` or an offset)."""
    value = text.strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(value)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def instant_literal(text: str) -> Column:
    """A parameter instant as a TIMESTAMP literal, independent of the session zone."""
    micros = int(parse_instant(text).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def millis_of(text: str) -> int:
    """Epoch milliseconds of a parameter instant."""
    return int(parse_instant(text).timestamp() * 1000)


def iso_millis_text(text: str) -> str:
    """A parameter instant rendered as ISO-8601 UTC with milliseconds."""
    p = parse_instant(text)
    return p.strftime("%Y-%m-%dT%H:%M:%S.") + "%03dZ" % (p.microsecond // 1000)


def tumbling_window(ts: Column, minutes: int) -> Column:
    """Half-open window of ``minutes`` aligned to the epoch, as (start, end)."""
    if minutes <= 0:
        raise ValueError("window minutes must be positive")
    return F.window(ts, f"{int(minutes)} minutes")
