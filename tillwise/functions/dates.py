"""UTC calendar expressions computed from epoch microseconds.

They give the same answer whatever the session time zone is, because they never
go through a zone-dependent cast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# Calendar-age units: a month counts 30 days and a year 365.25 days.
MICROS_PER_AGE_MONTH = 30 * MICROS_PER_DAY
MICROS_PER_AGE_YEAR = 31_557_600 * MICROS_PER_SECOND
# Rounding an age to hundredths of a month, halves away from zero.
MICROS_PER_HUNDREDTH_MONTH = MICROS_PER_AGE_MONTH // 100
HALF_HUNDREDTH_MONTH = MICROS_PER_HUNDREDTH_MONTH // 2


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: int) -> Column:
    """Integer division of a long by a positive constant, rounding towards minus infinity.

    `x - pmod(x, d)` is an exact multiple of `d`, so the quotient is exact for
    values below 2^53 (epoch microseconds are far below).
    """
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(utc_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_month_text(ts) -> Column:
    """`yyyy-MM` of the UTC month of a timestamp."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def utc_month_start(ts) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def micros_of(moment: str) -> int:
    """Epoch microseconds of an ISO date or date-time, read as UTC."""
    text = moment.strip().replace(" ", "T")
    value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_timestamp(moment: str) -> Column:
    """A timestamp literal for an ISO moment in UTC."""
    return F.timestamp_micros(F.lit(micros_of(moment)))


def with_calendar_age(df, ts_col: str, anchor_micros: int, out_col: str):
    """Add `out_col` = calendar age of `ts_col` to the anchor in microseconds.

    Whole calendar months from the earlier to the later moment plus a remainder (a
    borrowed month has the length of the earlier moment's month); the age is 365.25
    days per 12 months, 30 days per further month, plus the remainder. It is negative
    after the anchor and NULL without a time. Uses the session's calendar functions,
    which must run in UTC (`tillwise.session.use_utc`).
    """
    p = f"_{out_col}"
    ts = F.col(ts_col)
    anchor = F.timestamp_micros(F.lit(anchor_micros))
    df = df.withColumn(f"{p}_lo", F.least(ts, anchor)).withColumn(f"{p}_hi", F.greatest(ts, anchor))
    lo, hi = F.col(f"{p}_lo"), F.col(f"{p}_hi")

    def into_month(x):
        return F.unix_micros(x) - F.unix_micros(F.date_trunc("month", x))

    df = df.withColumn(f"{p}_m", ((F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo))).cast("long"))
    df = df.withColumn(f"{p}_r", into_month(hi) - into_month(lo))
    m, r = F.col(f"{p}_m"), F.col(f"{p}_r")
    borrow = r < 0
    m2 = F.when(borrow, m - 1).otherwise(m)
    r2 = F.when(borrow, r + F.dayofmonth(F.last_day(F.to_date(lo))).cast("long") * F.lit(MICROS_PER_DAY)).otherwise(r)
    df = df.withColumn(f"{p}_m2", m2).withColumn(f"{p}_r2", r2)
    m2, r2 = F.col(f"{p}_m2"), F.col(f"{p}_r2")
    age = (
        F.floor(m2 / 12).cast("long") * F.lit(MICROS_PER_AGE_YEAR)
        + F.pmod(m2, F.lit(12)).cast("long") * F.lit(MICROS_PER_AGE_MONTH)
        + r2
    )
    df = df.withColumn(out_col, F.when(ts > anchor, -age).when(ts.isNotNull(), age))
    return df.drop(f"{p}_lo", f"{p}_hi", f"{p}_m", f"{p}_r", f"{p}_m2", f"{p}_r2")


def rounded_age_months(age_micros) -> Column:
    """An age in microseconds as months, decimal(10,2), rounded half away from zero."""
    age = _c(age_micros)
    hundredths = F.signum(age).cast("long") * floor_div(
        F.abs(age) + F.lit(HALF_HUNDREDTH_MONTH), MICROS_PER_HUNDREDTH_MONTH
    )
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
