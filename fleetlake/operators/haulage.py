"""Haulage reports: monthly customer bills, empty runs between loads, revenue lost to downtime,
trips that can't have happened as recorded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.functions.ordered import previous_max
from fleetlake.functions.timestamps import month_start

EARTH_RADIUS_MILES = 3958.8


def customer_billing(trip_changes: DataFrame, jobs: DataFrame, customers: DataFrame) -> DataFrame:
    """Charges and credits per customer and month, so that every revision is billed once.

    Each version of a trip charges its revenue in the month it was recorded and, from the second
    version on, credits what the version before it had charged.  Copies of a version are equal, so
    a row is one when the row before it has the same time.  Trips of unknown jobs are billed to a
    NULL customer.
    """
    owners = jobs.select("job_id", "customer_id")
    order = Window.partitionBy("trip_id").orderBy("updated_at")
    versions = (trip_changes.select("trip_id", "job_id", "updated_at",
                                    F.coalesce("trip_revenue", F.lit(0.0)).alias("revenue"))
                .join(owners, "job_id", "left")
                .withColumn("before", F.lag(F.struct("updated_at", "customer_id", "revenue"))
                            .over(order))
                .filter(F.col("before").isNull()
                        | ~F.col("before.updated_at").eqNullSafe(F.col("updated_at"))))
    first = F.col("before").isNull()
    nothing = F.lit(0.0)
    charge = F.struct(F.col("customer_id"), first.cast("bigint").alias("new_trips"),
                      F.when(first, F.col("revenue")).otherwise(nothing).alias("new_revenue"),
                      F.when(first, nothing).otherwise(F.col("revenue")).alias("corrections"))
    credit = F.struct(F.col("before.customer_id").alias("customer_id"),
                      F.lit(0).cast("bigint").alias("new_trips"), nothing.alias("new_revenue"),
                      (-F.col("before.revenue")).alias("corrections"))
    entries = versions.select(
        month_start("updated_at").alias("month"),
        F.inline(F.when(first, F.array(charge)).otherwise(F.array(charge, credit))))
    bills = entries.groupBy("customer_id", "month").agg(
        F.sum("new_trips").alias("new_trips"), F.sum("new_revenue").alias("new_revenue"),
        F.sum("corrections").alias("corrections"))
    return (bills.join(customers.select("customer_id", "customer_name", "billing_terms"),
                       "customer_id", "left")
            .select("customer_id", "month", "customer_name", "billing_terms", "new_trips",
                    F.round("new_revenue", 2).alias("new_revenue"),
                    F.round("corrections", 2).alias("corrections"),
                    F.round(F.col("new_revenue") + F.col("corrections"), 2).alias("amount_due")))


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in miles between two points given in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    chord = (F.sin(half_lat) ** 2
             + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def empty_runs(trips: DataFrame, sites: DataFrame) -> DataFrame:
    """Empty and loaded miles per truck and month.

    Before each of its trips but the first, a truck drives empty from its last drop site to the
    pickup site.  A run with a site that is not in ``sites`` is counted as unknown.
    """
    t = trips.select("truck_id", "trip_id", "departed_at", "pickup_site_id", "trip_miles",
                     F.struct("departed_at", "trip_id", F.col("drop_site_id").alias("site_id"))
                     .alias("drop"))
    runs = previous_max(t, ["truck_id"], "departed_at", ["trip_id"], "drop", "last_drop")
    place = F.struct("site_id", "latitude", "longitude")
    start = sites.select(F.col("site_id").alias("_start"), place.alias("a"))
    end = sites.select(F.col("site_id").alias("_end"), place.alias("b"))
    runs = (runs.join(start, F.col("last_drop.site_id") == F.col("_start"), "left")
            .join(end, F.col("pickup_site_id") == F.col("_end"), "left"))
    miles = F.when(F.col("_start") == F.col("_end"), 0.0).otherwise(great_circle_miles(
        F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")))
    monthly = (runs.withColumn("empty", miles)
               .groupBy("truck_id", month_start("departed_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.coalesce(F.sum("empty"), F.lit(0.0)).alias("empty_miles"),
                    F.count_if(F.col("last_drop").isNotNull() & F.col("empty").isNull())
                    .alias("unknown_runs"),
                    F.coalesce(F.sum("trip_miles"), F.lit(0.0)).alias("loaded_miles")))
    driven = F.col("empty_miles") + F.col("loaded_miles")
    return monthly.withColumn("empty_share", F.when(driven != 0, F.col("empty_miles") / driven))


def downtime_cost(fact_downtime: DataFrame, trips: DataFrame) -> DataFrame:
    """Revenue that each truck lost to unplanned downtime, by cause.

    An hour out of service costs a 24th of what the truck earns on a day on which it hauls.
    """
    down = (fact_downtime.groupBy("truck_id", "cause")
            .agg(F.sum("unplanned_hours").alias("unplanned_hours"))
            .filter(F.col("unplanned_hours") > 0))
    earned = (trips.groupBy("truck_id", F.to_date("departed_at").alias("day"))
              .agg(F.coalesce(F.sum("trip_revenue"), F.lit(0.0)).alias("revenue"))
              .groupBy("truck_id").agg(F.avg("revenue").alias("daily_revenue")))
    return down.join(earned, "truck_id", "left").withColumn(
        "lost_revenue", F.col("daily_revenue") * F.col("unplanned_hours") / 24)


def trip_conflicts(trips: DataFrame, downtime: DataFrame) -> DataFrame:
    """Trips during which their truck was down, or their truck or driver on another trip.

    All starts and ends of a truck or driver are put in order of time.  Between two of them the number
    of trips, or of intervals of downtime, is constant, so the time covered so far is a running
    sum, and a trip's covered time is its value at the end less that at the start.  No trip is
    compared with another.  Days are worked out apart, so a busy truck is shared out.
    """
    driven = trips.filter("arrived_at > departed_at").select(
        "trip_id", F.col("departed_at").alias("start"), F.col("arrived_at").alias("end"),
        "truck_id", "driver_id")
    none = F.lit(None).cast("bigint")
    # ``counts``: whether the interval itself covers time; ``needed``: how many must at once.
    intervals = reduce(DataFrame.unionByName, [
        driven.select(F.lit("truck_busy").alias("conflict"), F.col("truck_id").alias("key"), "trip_id",
                      "start", "end", F.lit(1).alias("counts"), F.lit(2).alias("needed")),
        driven.select(F.lit("driver_busy").alias("conflict"), F.col("driver_id").cast("string").alias("key"),
                      "trip_id", "start", "end", F.lit(1).alias("counts"), F.lit(2).alias("needed")),
        driven.select(F.lit("truck_down").alias("conflict"), F.col("truck_id").alias("key"), "trip_id",
                      "start", "end", F.lit(0).alias("counts"), F.lit(1).alias("needed")),
        downtime.select(F.lit("truck_down").alias("conflict"), F.col("truck_id").alias("key"),
                        none.alias("trip_id"), "start", "end", F.lit(1).alias("counts"),
                        F.lit(1).alias("needed"))]).filter("key IS NOT NULL")
    daily = intervals.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    points = daily.select(
        "conflict", "key", "day", "trip_id", "counts", "needed",
        F.explode(F.array(
            F.struct(F.greatest(F.unix_micros("start"), F.unix_micros(F.col("day").cast("timestamp")))
                     .alias("at"), F.lit(1).alias("sign")),
            F.struct(F.least(F.unix_micros("end"), F.unix_micros(
                F.date_add("day", 1).cast("timestamp"))).alias("at"), F.lit(-1).alias("sign"))))
        .alias("point")).select("*", "point.*")
    in_order = Window.partitionBy("conflict", "key", "day").orderBy("at")
    running = points.withColumns({
        "under_way": F.sum(F.col("counts") * F.col("sign")).over(
            in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "next": F.lead("at").over(in_order)})
    covered = F.when(F.col("under_way") >= F.col("needed"), F.col("next") - F.col("at")).otherwise(0)
    so_far = running.withColumn("covered", covered).withColumn("so_far", F.coalesce(F.sum("covered").over(
        in_order.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    overlaps = so_far.filter("trip_id IS NOT NULL").groupBy("trip_id", "conflict").agg(
        (-F.sum(F.col("sign") * F.col("so_far")) / 3_600_000_000).alias("overlap_hours"))
    return overlaps.filter("overlap_hours > 0").join(
        trips.select("trip_id", "truck_id", "driver_id", "trip_revenue"), "trip_id").select(
        "trip_id", "conflict", "truck_id", "driver_id", "trip_revenue", "overlap_hours")
