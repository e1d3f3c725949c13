"""Clock functions as Spark column expressions.

Instants are handled as epoch milliseconds wherever possible, so that the arithmetic does not
depend on the session time zone; the engine still pins that zone to UTC (see ``session``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlestack.config import (
    DAY_MS,
    HOUR_MS,
    LOCAL_SESSION_START_HOUR,
    LOCAL_ZONE,
    LOOKBACK_DAYS,
    SESSION_START_HOUR_UTC,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms) -> Column:
    """Epoch milliseconds (BIGINT) to an instant (TIMESTAMP), exact to the millisecond."""
    return F.timestamp_millis(_col(ms))


def to_epoch_ms(ts) -> Column:
    """Instant to epoch milliseconds; sub-millisecond digits are dropped towards earlier time."""
    return F.unix_millis(_col(ts))


def floor_ms(ms, step_ms: int, offset_ms: int = 0) -> Column:
    """Start of the ``step_ms`` bucket containing ``ms``, buckets anchored at ``offset_ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(step_ms))


def session_start_ms(ms, start_hour_utc: int = SESSION_START_HOUR_UTC) -> Column:
    """Epoch ms of the start of the 24-hour session containing ``ms``.

    A session runs from ``start_hour_utc``:00 UTC to the same time on the next day; an instant
    exactly at the boundary opens the new session.
    """
    return floor_ms(ms, DAY_MS, start_hour_utc * HOUR_MS)


def session_start(ts, start_hour_utc: int = SESSION_START_HOUR_UTC) -> Column:
    """Start of the session containing instant ``ts``, as an instant."""
    return from_epoch_ms(session_start_ms(to_epoch_ms(ts), start_hour_utc))


def last_closed_hour_ms(as_of_ms) -> Column:
    """Open time (epoch ms) of the last finished hourly candle at ``as_of_ms``."""
    return floor_ms(as_of_ms, HOUR_MS) - F.lit(HOUR_MS)


def last_closed_hour(ts) -> Column:
    """Open time of the last finished hourly candle at instant ``ts``; at 08:00:00 it is 07:00."""
    return from_epoch_ms(last_closed_hour_ms(to_epoch_ms(ts)))


def to_local_time(ts, zone: str = LOCAL_ZONE) -> Column:
    """View an instant as wall-clock time in ``zone``, as TIMESTAMP_NTZ."""
    return F.from_utc_timestamp(_col(ts), zone).cast("timestamp_ntz")


def from_local_time(local, zone: str = LOCAL_ZONE) -> Column:
    """Read a naive wall-clock time (TIMESTAMP_NTZ) in ``zone`` as the instant it denotes."""
    return F.to_utc_timestamp(_col(local).cast("timestamp"), zone)


def local_date(ts, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of instant ``ts`` in ``zone``."""
    return F.to_date(to_local_time(ts, zone))


def history_start(ts, zone: str = LOCAL_ZONE, local_hour: int = LOCAL_SESSION_START_HOUR) -> Column:
    """Default expected start of stored history at clock ``ts``.

    31 December of year Y-2 at ``local_hour`` in ``zone``, where Y is the local year of the
    last closed hour. It moves forward one year at local New Year.
    """
    year = F.year(to_local_time(last_closed_hour(ts), zone))
    local = F.make_timestamp_ntz(year - 2, F.lit(12), F.lit(31), F.lit(local_hour), F.lit(0), F.lit(0))
    return from_local_time(local, zone)


def live_lookback_start(ts, days: int = LOOKBACK_DAYS, start_hour_utc: int = SESSION_START_HOUR_UTC) -> Column:
    """08:00:00.000 UTC on the UTC date of ``ts`` minus ``days`` days."""
    ms = to_epoch_ms(ts)
    day = floor_ms(ms, DAY_MS)
    return from_epoch_ms(day - F.lit(days * DAY_MS) + F.lit(start_hour_utc * HOUR_MS))


def lookback_start(ts, days: int = LOOKBACK_DAYS) -> Column:
    """``ts`` minus ``days`` whole days (24 hours each)."""
    return from_epoch_ms(to_epoch_ms(ts) - F.lit(days * DAY_MS))


def utc_offset_text(ts, zone: str = LOCAL_ZONE) -> Column:
    """UTC offset of ``zone`` at instant ``ts`` written as +HH:MM or -HH:MM."""
    ts = _col(ts)
    minutes = ((F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)) / 60).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    absolute = F.abs(minutes)
    return F.concat(
        sign,
        F.lpad((absolute / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(absolute, F.lit(60)).cast("string"), 2, "0"),
    )


def iso_local_time(ts, zone: str = LOCAL_ZONE) -> Column:
    """ISO 8601 text of instant ``ts`` in ``zone`` with a numeric offset, e.g. 2024-01-01T11:00:00+03:00."""
    ts = _col(ts)
    wall = F.date_format(F.from_utc_timestamp(ts, zone), "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(wall, utc_offset_text(ts, zone))


def wall_clock_session_start(ts, zone: str = LOCAL_ZONE, local_hour: int = LOCAL_SESSION_START_HOUR) -> Column:
    """Start of the session bounded by ``local_hour``:00 wall-clock time in ``zone``, as an instant.

    The zone's rules at each instant apply, so the UTC hour of the boundary follows any change
    of offset.
    """
    local = F.from_utc_timestamp(_col(ts), zone)
    shifted = local - F.expr(f"INTERVAL {local_hour} HOURS")
    start_local = F.date_trunc("day", shifted) + F.expr(f"INTERVAL {local_hour} HOURS")
    return F.to_utc_timestamp(start_local, zone)
