"""Time helpers: epoch milliseconds and the text layouts used on the wire.

Text stamps are UTC wall-clock time whatever the session time zone: they are
built from the epoch microseconds, not with ``date_format`` (which renders
in the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC (``unix_timestamp`` gives seconds)."""
    return F.unix_millis(ts)


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _utc_fields(ts: Column) -> dict[str, Column]:
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(DAY_US))
    tod = us - day * F.lit(DAY_US)
    secs = F.floor(tod / F.lit(1_000_000))
    return {
        "date": F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        "hh": _two(F.floor(secs / 3600)), "mm": _two(F.floor(secs / 60) % 60),
        "ss": _two(secs % 60), "sec": secs % 60,
        "frac": tod % F.lit(1_000_000),
    }


def second_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, fraction truncated."""
    f = _utc_fields(ts)
    return F.concat(f["date"], F.lit(" "), f["hh"], F.lit(":"), f["mm"], F.lit(":"), f["ss"])


def iso_local_text(ts: Column) -> Column:
    """ISO local date-time in UTC, as Java's ``LocalDateTime.toString`` writes it.

    ``yyyy-MM-ddTHH:mm`` when seconds and fraction are zero, else with
    ``:ss``, then ``.SSS`` for whole milliseconds or ``.SSSSSS`` otherwise.
    """
    f = _utc_fields(ts)
    head = F.concat(f["date"], F.lit("T"), f["hh"], F.lit(":"), f["mm"])
    with_secs = F.concat(head, F.lit(":"), f["ss"])
    frac = f["frac"]
    return (F.when((frac == 0) & (f["sec"] == 0), head)
            .when(frac == 0, with_secs)
            .when(frac % 1000 == 0,
                  F.concat(with_secs, F.lit("."), F.lpad((frac / 1000).cast("bigint").cast("string"), 3, "0")))
            .otherwise(F.concat(with_secs, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
