"""Downtime per failure, daily truck downtime, recurrence and repair effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.functions.keys import latest_per_key, small_dimension_keys
from fleetlake.functions.ordered import next_min, previous_max, previous_time, split_by_day
from fleetlake.functions.quality import DOWNTIME_RULES, violation_counts
from fleetlake.functions.timestamps import hours_between


def repairs_per_failure(repairs: DataFrame) -> DataFrame:
    """Repair count, first start, last end and summed repair seconds per failure id."""
    both = F.col("repair_start_timestamp").isNotNull() & F.col("repair_end_timestamp").isNotNull()
    return (repairs.filter(F.col("addresses_failure_id").isNotNull())
            .groupBy(F.col("addresses_failure_id").alias("_fid"))
            .agg(F.count(F.lit(1)).alias("repair_count"),
                 F.min("repair_start_timestamp").alias("first_repair_start"),
                 F.max("repair_end_timestamp").alias("last_repair_end"),
                 F.sum(F.when(both, F.unix_micros("repair_end_timestamp")
                              - F.unix_micros("repair_start_timestamp"))).alias("_repair_us")))


def failure_downtime(failures: DataFrame, repairs: DataFrame, as_of=None) -> DataFrame:
    """One row per failure: wait for first repair, hands-on repair hours, total downtime.

    Hours are exact differences over 3600 s and may be negative.  With
    ``as_of``, a failure with no repair end accrues downtime up to ``as_of``.
    """
    agg = repairs_per_failure(repairs)
    joined = failures.join(agg, failures["failure_id"] == agg["_fid"], "left")
    total = hours_between("last_repair_end", "failure_timestamp")
    if as_of is not None:
        as_of_col = F.lit(as_of).cast("timestamp")
        total = F.when(F.col("last_repair_end").isNull()
                       & (F.col("failure_timestamp") <= as_of_col),
                       hours_between(as_of_col, F.col("failure_timestamp"))).otherwise(total)
    return joined.select(
        "failure_id", "truck_id", "failure_type", "failure_timestamp",
        F.coalesce("repair_count", F.lit(0)).cast("bigint").alias("repair_count"),
        "first_repair_start", "last_repair_end",
        hours_between("first_repair_start", "failure_timestamp").alias("diagnostic_wait_hours"),
        (F.col("_repair_us") / F.lit(3_600_000_000.0)).alias("repair_duration_hours"),
        total.alias("total_downtime_hours"))


def downtime_rule_counts(downtime: DataFrame) -> DataFrame:
    """Violation counts of the three downtime warn rules."""
    return violation_counts(downtime, DOWNTIME_RULES, "downtime")


def dim_downtime_cause(failures: DataFrame, outages: DataFrame) -> DataFrame:
    """Failure types and outage causes, keyed 1..n by cause; failure wins a tie."""
    causes = (failures.select(F.coalesce("failure_type", F.lit("UNKNOWN")).alias("cause"),
                              F.lit(0).alias("_src"))
              .union(outages.select(F.coalesce("cause", F.lit("UNKNOWN")).alias("cause"),
                                    F.lit(1).alias("_src")))
              .groupBy("cause").agg(F.min("_src").alias("_src")))
    named = causes.select("cause", F.when(F.col("_src") == 0, "failure")
                          .otherwise("outage").alias("source"))
    return small_dimension_keys(named, [F.asc("cause")], "downtime_cause_sk")


def downtime_intervals(failures: DataFrame, downtime: DataFrame,
                       outages: DataFrame | None) -> DataFrame:
    """Outage intervals of trucks: repaired failures (unplanned) and other outages."""
    fd = downtime.select(F.col("failure_id").alias("_fid"), "last_repair_end")
    f = (failures.join(fd, failures["failure_id"] == fd["_fid"], "inner")
         .filter(F.col("last_repair_end") > F.col("failure_timestamp"))
         .select("truck_id", F.col("location_site_id").alias("site_id"),
                 F.coalesce("failure_type", F.lit("UNKNOWN")).alias("cause"),
                 "weather_condition",
                 F.col("failure_timestamp").alias("start"),
                 F.col("last_repair_end").alias("end"),
                 F.lit(False).alias("is_planned"),
                 F.lit(0).alias("_kind"), F.col("event_id").alias("_tie_s"),
                 F.lit(None).cast("bigint").alias("_tie_n")))
    if outages is None:
        return f
    o = (outages.filter(F.col("ended_at") > F.col("started_at"))
         .select("truck_id", "site_id",
                 F.coalesce("cause", F.lit("UNKNOWN")).alias("cause"),
                 F.lit(None).cast("string").alias("weather_condition"),
                 F.col("started_at").alias("start"), F.col("ended_at").alias("end"),
                 F.coalesce("is_planned", F.lit(False)).alias("is_planned"),
                 F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_tie_s"),
                 F.col("outage_id").cast("bigint").alias("_tie_n")))
    return f.unionByName(o)


def fact_truck_downtime(failures: DataFrame, downtime: DataFrame,
                        outages: DataFrame | None = None) -> DataFrame:
    """Daily downtime per truck, site, cause and weather, overlaps counted once.

    Where intervals of a truck overlap, each instant goes to the interval that
    starts earliest (failures before outages, then smaller id).  Each interval
    is clipped to start after the running max end of those before it, then
    cut at UTC midnight.
    """
    iv = downtime_intervals(failures, downtime, outages).filter(F.col("truck_id").isNotNull())
    clipped = previous_max(iv, ["truck_id"], "start", ["_kind", "_tie_s", "_tie_n"],
                           "end", "_prev_end")
    owned = (clipped.withColumn("start", F.greatest("start", F.coalesce("_prev_end", "start")))
             .filter(F.col("end") > F.col("start")))
    pieces = owned.select("truck_id", "site_id", "cause", "weather_condition", "is_planned",
                          F.explode(split_by_day(F.col("start"), F.col("end"))).alias("p"))
    hours = F.col("p.seconds") / F.lit(3600.0)
    return (pieces.groupBy("truck_id", F.col("p.day").alias("downtime_date"), "site_id",
                           "cause", "weather_condition")
            .agg(F.sum(F.when(~F.col("is_planned"), hours).otherwise(F.lit(0.0)))
                 .alias("unplanned_hours"),
                 F.sum(hours).alias("total_hours"))
            .filter(F.col("total_hours") > 0))


def failure_recurrence(failures: DataFrame, days: int = 7) -> DataFrame:
    """Hours since each truck's previous failure and whether the type repeated.

    A failure repeats when an earlier failure of the same truck and the same
    non-NULL type lies within ``days`` days before it (inclusive).  Failures
    without truck or time get NULL hours and no flag.
    """
    base = failures.select("event_id", "failure_id", "truck_id", "failure_type",
                           "failure_timestamp")
    valid = base.filter(F.col("truck_id").isNotNull() & F.col("failure_timestamp").isNotNull())
    with_prev = previous_time(valid, ["truck_id"], "failure_timestamp", ["event_id"], "_prev")
    typed = with_prev.filter(F.col("failure_type").isNotNull())
    with_same = previous_time(typed, ["truck_id", "failure_type"], "failure_timestamp",
                              ["event_id"], "_prev_same").select("event_id", "_prev_same")
    flagged = (with_prev.join(with_same, "event_id", "left")
               .select("event_id", "failure_id", "truck_id", "failure_type", "failure_timestamp",
                       hours_between("failure_timestamp", "_prev")
                       .alias("time_since_last_failure_hours"),
                       F.coalesce(F.col("_prev_same") >= F.col("failure_timestamp")
                                  - F.make_dt_interval(F.lit(days)), F.lit(False))
                       .alias("is_repeat_failure")))
    invalid = (base.filter(F.col("truck_id").isNull() | F.col("failure_timestamp").isNull())
               .select("event_id", "failure_id", "truck_id", "failure_type", "failure_timestamp",
                       F.lit(None).cast("double").alias("time_since_last_failure_hours"),
                       F.lit(False).alias("is_repeat_failure")))
    return flagged.unionByName(invalid)


def repair_outcomes(repairs: DataFrame, failures: DataFrame, dim_failure_type: DataFrame,
                    days: int = 7) -> DataFrame:
    """Repairs with their failure's type and the next same-type failure of the truck.

    Keeps the repair's vendor and times for the vendor report.  The next
    failure is found with one ordered pass over repair ends and failure
    times per truck and type, not by pairing repairs with failures.
    """
    addressed = latest_per_key(
        failures.select("failure_id", "failure_type", "event_id")
        .filter(F.col("failure_id").isNotNull()),
        ["failure_id"], [F.col("event_id")]).select(
            F.col("failure_id").alias("_fid"), F.col("failure_type"))
    r = repairs.join(addressed, repairs["addresses_failure_id"] == addressed["_fid"], "left")
    probes = r.select("event_id", "truck_id", "failure_type",
                      F.col("repair_end_timestamp").alias("_t"),
                      F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("_fts"))
    marks = (failures.filter(F.col("truck_id").isNotNull() & F.col("failure_type").isNotNull()
                             & F.col("failure_timestamp").isNotNull())
             .select(F.lit(None).cast("string").alias("event_id"), "truck_id", "failure_type",
                     F.col("failure_timestamp").alias("_t"), F.lit(0).alias("_kind"),
                     F.col("failure_timestamp").alias("_fts")))
    searchable = probes.filter(F.col("_t").isNotNull() & F.col("truck_id").isNotNull()
                               & F.col("failure_type").isNotNull())
    ordered = next_min(searchable.unionByName(marks), ["truck_id", "failure_type"], "_t",
                       ["_kind"], "_fts", "_next")
    # Failures at exactly the repair end sort before the probe: only later ones count.
    nxt = (ordered.filter(F.col("_kind") == 1)
           .select("event_id", F.col("_next").alias("_next_any"), F.col("_t").alias("_end")))
    keys = dim_failure_type.select(F.col("failure_type").alias("_ft"), "failure_type_sk")
    out = (r.join(nxt, "event_id", "left")
           .join(keys, F.col("failure_type") == F.col("_ft"), "left"))
    end = F.col("repair_end_timestamp")
    within = F.col("_next_any").isNotNull() & (F.col("_next_any") <= end
                                               + F.make_dt_interval(F.lit(days)))
    known = end.isNotNull() & F.col("failure_type").isNotNull()
    return out.select(
        "event_id", "repair_id", "truck_id", "failure_type", "failure_type_sk",
        "repair_end_timestamp",
        F.when(known, within).alias("recurred"),
        F.when(known & within, F.col("_next_any")).alias("next_failure_timestamp"),
        "vendor_id", "repair_start_timestamp")


def repair_effectiveness(repairs: DataFrame, failures: DataFrame,
                         dim_failure_type: DataFrame, days: int = 7) -> DataFrame:
    """Whether each repair's failure type came back on the truck within ``days``."""
    return repair_outcomes(repairs, failures, dim_failure_type, days).select(
        "event_id", "repair_id", "truck_id", "failure_type", "failure_type_sk",
        "repair_end_timestamp", "recurred", "next_failure_timestamp")


def downtime_kpis(fact_downtime: DataFrame) -> DataFrame:
    """Unplanned and total downtime hours per truck and the unplanned share."""
    return (fact_downtime.groupBy("truck_id")
            .agg(F.sum("unplanned_hours").alias("unplanned_hours"),
                 F.sum("total_hours").alias("total_hours"))
            .withColumn("unplanned_share",
                        F.when(F.col("total_hours") != 0,
                               F.col("unplanned_hours") / F.col("total_hours"))))


def downtime_anomalies(downtime: DataFrame, z: float = 3.0) -> DataFrame:
    """Failures whose total downtime is more than ``z`` deviations from their type's mean."""
    d = downtime.filter(F.col("total_downtime_hours").isNotNull())
    stats = d.groupBy(F.col("failure_type").alias("_ft")).agg(
        F.avg("total_downtime_hours").alias("type_mean_hours"),
        F.stddev_samp("total_downtime_hours").alias("type_stddev_hours"))
    joined = d.join(stats, F.col("failure_type").eqNullSafe(F.col("_ft")), "inner")
    dev = F.col("total_downtime_hours") - F.col("type_mean_hours")
    return (joined.filter(F.col("type_stddev_hours").isNotNull()
                          & (F.col("type_stddev_hours") > 0)
                          & (F.abs(dev) > F.lit(z) * F.col("type_stddev_hours")))
            .select("failure_id", "truck_id", "failure_type", "total_downtime_hours",
                    "type_mean_hours", "type_stddev_hours",
                    (dev / F.col("type_stddev_hours")).alias("z_score")))


#: A score above this is beyond what chance gives a steady truck in 95 of 100 cases.
SHIFT_SCORE = 1.36


def downtime_shifts(fact_downtime: DataFrame, critical: float = SHIFT_SCORE) -> DataFrame:
    """The day from which each truck was down more than before, by cumulative sums.

    ``S(k)`` adds up how far the first ``k`` days were above the truck's mean.  It falls while
    the truck does better than on average, so it is least where things turned for the worse.
    That is always right before a day with downtime, so days without any need no rows.
    """
    calendar = fact_downtime.agg(F.min("downtime_date").alias("_first"),
                                 F.datediff(F.max("downtime_date"), F.min("downtime_date")).alias("_last"))
    daily = (fact_downtime.groupBy("truck_id", "downtime_date").agg(F.sum("unplanned_hours").alias("x"))
             .join(F.broadcast(calendar)).withColumn("n", F.col("_last") + 1))
    truck = Window.partitionBy("truck_id")
    earlier = truck.orderBy("downtime_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.withColumns({
        "k": F.datediff("downtime_date", "_first"), "total": F.sum("x").over(truck),
        "squares": F.sum(F.col("x") * F.col("x")).over(truck),
        "before": F.coalesce(F.sum("x").over(earlier), F.lit(0.0))})
    sums = sums.withColumn("s", F.when(F.col("k") == 0, 0.0).otherwise(
        F.col("before") - F.col("total") * F.col("k") / F.col("n")))
    least = sums.groupBy("truck_id").agg(
        F.min(F.struct("s", "k", "downtime_date", "before")).alias("at"),
        *[F.max(c).alias(c) for c in ("total", "squares", "n")])
    variance = (F.col("squares") - F.col("total") * F.col("total") / F.col("n")) / (F.col("n") - 1)
    # Rounding may leave a trace of variance where all days are equal.
    spread = F.when((F.col("n") > 1) & (variance > 1e-12 * F.col("squares")), F.sqrt(variance))
    found = (F.col("at.s") < 0) & spread.isNotNull()
    score = F.when(found, -F.col("at.s") / (spread * F.sqrt("n"))).otherwise(0.0)
    return least.select(
        "truck_id", F.when(found, F.col("at.downtime_date")).alias("shift_date"),
        F.when(found, F.col("at.before") / F.col("at.k")).alias("hours_before"),
        F.when(found, (F.col("total") - F.col("at.before")) / (F.col("n") - F.col("at.k")))
        .alias("hours_after"), score.alias("score"), (score > critical).alias("got_worse"))
