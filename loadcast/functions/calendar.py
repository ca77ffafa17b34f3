"""Calendar features and time arithmetic on naive (``timestamp_ntz``) times.

``date_trunc`` would turn a naive time into a zoned one and shift it around
daylight-saving changes, so flooring is done with ``make_timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return (F.weekday(_col(ts)) >= 5).cast("int")


def season(ts) -> Column:
    """December-February 0, March-May 1, June-August 2, September-November 3."""
    return (F.pmod(F.month(_col(ts)), F.lit(12)) / 3).cast("int")


def floor_hour(ts) -> Column:
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def floor_day(ts) -> Column:
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0),
                                F.lit(0), F.lit(0))


def epoch_micros(ts) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(ts))


def epoch_hours(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 (exact for times on the hour)."""
    return F.timestamp_diff("HOUR", F.expr(EPOCH), _col(ts))


def from_epoch_hours(hours) -> Column:
    return F.timestamp_add("HOUR", _col(hours), F.expr(EPOCH))


def add_hours(ts, hours) -> Column:
    amount = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_add("HOUR", amount, _col(ts))


def minutes_between(start, end) -> Column:
    """Signed fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def round_hour(ts) -> Column:
    """Nearest whole hour; exactly half past goes to the even hour."""
    micros = epoch_micros(ts)
    hours = F.bround(micros / F.lit(3_600_000_000.0), 0).cast("long")
    return from_epoch_hours(hours)


def national_holiday_dates(calendar: DataFrame) -> DataFrame:
    """Distinct dates whose scope, trimmed and in any case, is ``national``."""
    return (calendar
            .where(F.lower(F.trim(F.col("scope"))) == "national")
            .select(F.col("holiday_date").alias("_holiday_date"))
            .distinct())


def with_calendar_flags(df: DataFrame, calendar: DataFrame, ts: str = "ts",
                        max_broadcast_dates: int = 200_000) -> DataFrame:
    """Add ``is_holiday``, ``is_weekend`` and ``season`` derived from ``ts``.

    The holiday dates are one row per day at most, so the join broadcasts
    them when that count is under ``max_broadcast_dates``; otherwise it
    falls back to a shuffle join.
    """
    from loadcast.operators.joins import broadcast_if_small

    dates = broadcast_if_small(national_holiday_dates(calendar), max_broadcast_dates)
    flagged = (df.join(dates, F.to_date(F.col(ts)) == F.col("_holiday_date"), "left")
               .withColumn("is_holiday", F.col("_holiday_date").isNotNull().cast("int"))
               .drop("_holiday_date"))
    return (flagged
            .withColumn("is_weekend", is_weekend(ts))
            .withColumn("season", season(ts)))
