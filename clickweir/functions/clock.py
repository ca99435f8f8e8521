"""Time arithmetic on epoch numbers. Nothing here depends on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweir.functions.numbers import floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
ALL_TIME = range(-(2**63), 2**63)

BATCH_INTERVAL = timedelta(seconds=4)
SLIDING_WINDOW = timedelta(seconds=28)
SESSION_GAP = timedelta(minutes=30)
STATE_TIMEOUT = timedelta(minutes=120)
CONVERSION_WINDOW = timedelta(minutes=120)
LOOKBACK_WINDOW = timedelta(hours=6)


def millis(span: timedelta) -> int:
    """A duration in whole milliseconds."""
    return span // timedelta(milliseconds=1)


def to_micros(span: timedelta) -> int:
    """A duration in microseconds."""
    return span // timedelta(microseconds=1)


def format_interval(span: timedelta) -> str:
    """A duration in the form that triggers and windows take."""
    return f"{millis(span)} milliseconds"


def to_epoch_ms(moment: datetime) -> int:
    """A moment in epoch milliseconds. One without a zone is read as UTC."""
    return millis(
        moment.replace(tzinfo=moment.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    )


def timestamp_literal(moment: datetime) -> Column:
    """A moment, to the millisecond, as a timestamp column."""
    return F.timestamp_millis(F.lit(to_epoch_ms(moment)))


def hour_of(ms: Column) -> Column:
    """Epoch milliseconds truncated toward zero to a whole hour: the time key of all hourly tables."""
    return ms - ms % HOUR_MS


def utc_date(ms: Column) -> Column:
    """The UTC date of epoch milliseconds, or null beyond the millions of years that a date can hold."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).try_cast("int"))


def month_later(date: Column) -> Column:
    """The same day of the next month. The last day of a month gives the last day of the next."""
    shifted = F.add_months(date, 1)
    return F.when(date == F.last_day(date), F.last_day(shifted)).otherwise(shifted)


def batch_time_after(moment: Column, interval: timedelta = BATCH_INTERVAL) -> Column:
    """The end of the batch that takes a moment: the first multiple of the interval strictly after it."""
    step = to_micros(interval)
    return F.timestamp_micros((floor_div(F.unix_micros(moment), step) + 1) * step)
