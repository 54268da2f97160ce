"""Column expressions for event time: window bounds, delays and ISO-8601 text.

All arithmetic is on whole microseconds since the epoch, so it is exact, runs in
whole-stage codegen and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def floor_micros(us: Column, step_us: int) -> Column:
    """Round microseconds down to a multiple of ``step_us`` (floors before 1970 too)."""
    return us - F.pmod(us, F.lit(step_us))


def window_start(ts: Column | str, seconds: int = 1) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``.

    Windows are ``[start, start + seconds)``, so ``-1 us`` falls in the window
    starting at ``-1 s`` and a tick exactly at a window's end opens the next one.
    """
    if int(seconds) != seconds or seconds <= 0:
        raise ValueError(f"window length must be a positive whole number of seconds, got {seconds!r}")
    step = int(seconds) * MICROS_PER_SECOND
    return F.timestamp_micros(floor_micros(micros(ts), step))


def shift(ts: Column | str, seconds: float) -> Column:
    """``ts`` moved by ``seconds`` (negative moves it back)."""
    return F.timestamp_micros(micros(ts) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed, fractional milliseconds from ``earlier`` to ``later``."""
    return (micros(later) - micros(earlier)) / F.lit(1000.0)


def seconds_since_epoch(ts: Column | str) -> Column:
    """Fractional seconds since the epoch, for statistics over timestamps."""
    return micros(ts) / F.lit(float(MICROS_PER_SECOND))


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 text in UTC with a ``+00:00`` offset.

    Seconds are always shown; a six-digit fraction only when it is not zero,
    e.g. ``2024-03-04T14:00:01+00:00`` and ``2024-03-04T14:00:01.250000+00:00``.
    The session time zone must be UTC (see ``tickwork.session.prepare``).
    """
    t = _col(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(micros(t), F.lit(MICROS_PER_SECOND))
    fraction = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )
    return F.when(t.isNull(), F.lit(None)).otherwise(F.concat(whole, fraction, F.lit("+00:00")))
