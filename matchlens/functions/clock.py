"""Time conversions that never depend on the session time zone.

Stored times are UTC wall-clock values without a zone (TIMESTAMP_NTZ); epoch
milliseconds come from match documents. Display is Asia/Taipei.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_ZONE = "Asia/Taipei"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch milliseconds that map to years 0001-9999; outside it a value is unusable.
MIN_MS = -62135596800000
MAX_MS = 253402300799999


def utc_from_ms(ms: Column) -> Column:
    """Epoch milliseconds -> UTC wall time (TIMESTAMP_NTZ); null outside 0001-9999."""
    return F.when(
        ms.between(F.lit(MIN_MS), F.lit(MAX_MS)),
        F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH)),
    )


def micros_from_utc(ts: Column) -> Column:
    """UTC wall time (TIMESTAMP_NTZ) -> epoch microseconds.

    Built from zone-free parts (days since the epoch, hour, minute, seconds
    with fraction) because a timestamp difference on TIMESTAMP_NTZ is shifted
    for wall times inside the session zone's daylight-saving gap.
    """
    days = F.unix_date(F.to_date(ts)).cast("long")
    secs = F.date_part(F.lit("SECOND"), ts)
    return (days * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (secs * F.lit(1_000_000)).cast("long"))


def ms_from_utc(ts: Column) -> Column:
    """UTC wall time (TIMESTAMP_NTZ) -> epoch milliseconds (sub-millisecond part dropped)."""
    return F.floor(micros_from_utc(ts) / F.lit(1000)).cast("long")


def local_time(ts_utc: Column) -> Column:
    """UTC wall time -> Taipei wall time, both TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(DISPLAY_ZONE), ts_utc)


def local_date(ts_utc: Column) -> Column:
    return F.to_date(local_time(ts_utc))


def local_month(ts_utc: Column) -> Column:
    """First day of the Taipei calendar month."""
    return F.trunc(local_date(ts_utc), "month")


def local_game_date(ms: Column) -> Column:
    """Epoch ms -> Taipei 'yyyy/MM/dd HH:mm:ss', milliseconds truncated.

    Goes through TIMESTAMP_NTZ and a cast to text, so neither the session zone
    nor its daylight-saving gaps can shift the result.
    """
    local = local_time(utc_from_ms(ms))
    return F.translate(F.substring(local.cast("string"), 1, 19), "-", "/")


def truncate_hour(ts_utc: Column) -> Column:
    """UTC wall time truncated to the hour, still TIMESTAMP_NTZ and zone-independent."""
    ms = ms_from_utc(ts_utc)
    return utc_from_ms(F.floor(ms / F.lit(3600000)) * F.lit(3600000))
