"""Figures as they were known at earlier times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.functions.quality import CLEAN_RULES, drop_rules
from fleetlake.functions.timestamps import parse_event_time
from fleetlake.operators.silver import COPY_ORDER, flatten_events


def known_copies(bronze: DataFrame) -> DataFrame:
    """Valid copies of events with the time from which each was the current one, and until when."""
    arrival = Window.partitionBy("event_id").orderBy(*COPY_ORDER)
    copies = flatten_events(bronze).filter("event_id IS NOT NULL").withColumns({
        "known_from": F.col("_ingestion_timestamp"),
        "known_until": F.lead("_ingestion_timestamp").over(arrival)})
    return copies.filter(reduce(lambda a, b: a & b, [r.passes() for r in drop_rules(CLEAN_RULES)]))


def restated_failures(bronze: DataFrame, days_after: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Each week's failures as known some days after its end.

    A copy of an event counts at the times at which it was the current one, so all reports
    come from one pass over the copies instead of one for each time.
    """
    copies = known_copies(bronze)
    was_known = lambda: ((F.col("known_from") <= F.col("as_of"))
                         & (F.col("known_until").isNull() | (F.col("known_until") > F.col("as_of"))))
    end = bronze.agg(F.max("_ingestion_timestamp").alias("_last"))
    failures = copies.filter("event_type = 'FAILURE' AND failure.failure_id IS NOT NULL").select(
        "event_id", "known_from", "known_until", F.col("failure.failure_id").alias("failure_id"),
        F.col("failure.severity").alias("severity"),
        F.to_date(F.date_trunc("week", parse_event_time("failure.failure_timestamp"))).alias("week_start"),
        F.explode(F.array(*map(F.lit, days_after))).alias("days_after"))
    failures = failures.withColumn(
        "as_of", F.date_add("week_start", F.col("days_after") + 7).cast("timestamp"))
    reported = failures.join(F.broadcast(end)).filter(was_known() & (F.col("as_of") <= F.col("_last")))
    repairs = copies.filter("event_type = 'REPAIR' AND repair.repair_id IS NOT NULL").select(
        F.col("repair.addresses_failure_id").alias("_closes"), F.col("known_from").alias("_from"),
        F.col("known_until").alias("_until"))
    is_closed = ((F.col("failure_id") == F.col("_closes")) & (F.col("_from") <= F.col("as_of"))
                 & (F.col("_until").isNull() | (F.col("_until") > F.col("as_of"))))
    still_open = reported.join(repairs, is_closed, "left_anti").groupBy("week_start", "days_after").agg(
        F.count("*").alias("open_failures"))
    totals = reported.groupBy("week_start", "days_after").agg(
        F.count("*").alias("failures"), F.count_if(F.col("severity") == "CRITICAL").alias("critical_failures"))
    return totals.join(still_open, ["week_start", "days_after"], "left").select(
        "week_start", "days_after", "failures", "critical_failures",
        F.coalesce("open_failures", F.lit(0)).alias("open_failures"))
