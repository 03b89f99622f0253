"""Ordered look-behind and look-ahead over time, split by day.

A plain window ``partitionBy(truck)`` sends all of a truck's rows to one
task; when one truck holds a large share of the data that task dominates the
job.  These helpers partition by key *and* day instead, and join in a small
per-key-day carry (the value from earlier or later days), which is exact
because time order agrees with day order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def previous_max(df: DataFrame, keys: list[str], order_time: str, order_rest: list[str],
                 value: str, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over the rows before each row.

    Rows are ordered by ``order_time`` then ``order_rest`` within ``keys``.
    ``order_time`` must not be NULL and ``value`` should be non-decreasing
    information such as an end time or the time itself (a running max).
    """
    day = "_pm_day"
    d = df.withColumn(day, F.to_date(order_time))
    w = (Window.partitionBy(*keys, day).orderBy(order_time, *order_rest)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = d.withColumn("_pm_local", F.max(value).over(w))
    daily = d.groupBy(*keys, day).agg(F.max(value).alias("_pm_day_max"))
    carry = daily.select(
        *keys, day,
        F.max("_pm_day_max").over(Window.partitionBy(*keys).orderBy(day)
                                  .rowsBetween(Window.unboundedPreceding, -1))
        .alias("_pm_carry"))
    joined = local.join(carry, on=[*keys, day], how="left")
    return joined.withColumn(out, F.greatest("_pm_local", "_pm_carry")) \
                 .drop(day, "_pm_local", "_pm_carry")


def previous_time(df: DataFrame, keys: list[str], time: str, order_rest: list[str],
                  out: str) -> DataFrame:
    """Add ``out``: the time of the previous row in (``time``, ``order_rest``) order."""
    return previous_max(df, keys, time, order_rest, time, out)


def next_min(df: DataFrame, keys: list[str], order_time: str, order_rest: list[str],
             value: str, out: str) -> DataFrame:
    """Add ``out``: the min of ``value`` over the rows after each row (NULLs skipped)."""
    day = "_nm_day"
    d = df.withColumn(day, F.to_date(order_time))
    w = (Window.partitionBy(*keys, day).orderBy(order_time, *order_rest)
         .rowsBetween(1, Window.unboundedFollowing))
    local = d.withColumn("_nm_local", F.min(value).over(w))
    daily = d.groupBy(*keys, day).agg(F.min(value).alias("_nm_day_min"))
    carry = daily.select(
        *keys, day,
        F.min("_nm_day_min").over(Window.partitionBy(*keys).orderBy(day)
                                  .rowsBetween(1, Window.unboundedFollowing))
        .alias("_nm_carry"))
    joined = local.join(carry, on=[*keys, day], how="left")
    return joined.withColumn(out, F.least("_nm_local", "_nm_carry")) \
                 .drop(day, "_nm_local", "_nm_carry")


def split_by_day(start: Column, end: Column) -> Column:
    """Array of (day, seconds) pieces of ``[start, end)`` cut at UTC midnight."""
    days = F.sequence(F.to_date(start), F.to_date(end))
    return F.filter(
        F.transform(days, lambda d: F.struct(
            d.alias("day"),
            ((F.unix_micros(F.least(end, F.to_timestamp(F.date_add(d, 1))))
              - F.unix_micros(F.greatest(start, F.to_timestamp(d)))) / F.lit(1e6))
            .alias("seconds"))),
        lambda p: p["seconds"] > 0)
