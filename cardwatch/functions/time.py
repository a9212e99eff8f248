"""Time parsing, formatting and window arithmetic.

Event times are text in ``yyyy-MM-dd HH:mm:ss`` read as UTC.  Only that
exact shape is accepted: fractions of a second, a ``T`` separator, other
widths or impossible calendar values give null rather than a guess.
Windows are epoch-aligned (so two-hour windows start at even UTC hours) and
half-open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schemas import TIME_FORMAT, TIME_PATTERN, WINDOW_SECONDS


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null unless exact."""
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def format_time(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss`` (session time zone, UTC)."""
    return F.date_format(ts, TIME_FORMAT)


def floor_micros(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``, as epoch micros."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(seconds * 1_000_000))


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start instant of the tumbling window of ``seconds`` that holds ``ts``."""
    return F.timestamp_micros(floor_micros(ts, seconds))
