"""Scorecards joining maintenance and revenue measures.

Each source is reduced to (key, measures) rows with zeros elsewhere and the
sources are stacked and summed once, instead of chaining full outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.functions.timestamps import month_start


def _stack(parts: list[DataFrame], key: str, measures: list[tuple[str, str]]) -> DataFrame:
    """Union parts (each with ``key`` and some measures) and sum every measure by key."""
    names = [m for m, _ in measures]
    aligned = []
    for p in parts:
        cols = [F.col(key)] + [
            (F.col(m) if m in p.columns else F.lit(0)).cast(t).alias(m) for m, t in measures]
        aligned.append(p.select(*cols))
    stacked = aligned[0]
    for p in aligned[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(key).agg(*[F.sum(m).cast(t).alias(m) for m, t in measures]) \
                  .select(key, *names)


def _count_as(name: str) -> Column:
    return F.lit(1).cast("bigint").alias(name)


def monthly_fleet_scorecard(failures: DataFrame, repair_facts: DataFrame,
                            truck_downtime: DataFrame, trips: DataFrame) -> DataFrame:
    """Failures, repairs, downtime, parts cost, trips, revenue, cost and margin per month."""
    measures = [("failures", "bigint"), ("repairs", "bigint"), ("downtime_hours", "double"),
                ("parts_cost", "double"), ("trips", "bigint"), ("trip_revenue", "double"),
                ("trip_cost", "double")]
    parts = [
        failures.select(month_start("failure_timestamp").alias("month"), _count_as("failures")),
        repair_facts.select(month_start("date_key").alias("month"), _count_as("repairs"),
                            F.coalesce("repair_cost", F.lit(0.0)).alias("parts_cost")),
        truck_downtime.select(month_start("downtime_date").alias("month"),
                              F.col("total_hours").alias("downtime_hours")),
        trips.select(month_start("departed_at").alias("month"), _count_as("trips"),
                     F.coalesce("trip_revenue", F.lit(0.0)).alias("trip_revenue"),
                     F.coalesce("trip_cost", F.lit(0.0)).alias("trip_cost")),
    ]
    out = _stack([p.filter(F.col("month").isNotNull()) for p in parts], "month", measures)
    return out.withColumn("margin", F.col("trip_revenue") - F.col("trip_cost"))


def site_scorecard(sites: DataFrame, failures: DataFrame, repairs: DataFrame,
                   truck_downtime: DataFrame, trips: DataFrame) -> DataFrame:
    """Failures, repairs, downtime and pickups with revenue for every known or used site."""
    measures = [("failures", "bigint"), ("repairs", "bigint"), ("downtime_hours", "double"),
                ("trips", "bigint"), ("trip_revenue", "double")]
    parts = [
        sites.select("site_id"),
        failures.select(F.col("location_site_id").alias("site_id"), _count_as("failures")),
        repairs.select(F.col("location_site_id").alias("site_id"), _count_as("repairs")),
        truck_downtime.select("site_id", F.col("total_hours").alias("downtime_hours")),
        trips.select(F.col("pickup_site_id").alias("site_id"), _count_as("trips"),
                     F.coalesce("trip_revenue", F.lit(0.0)).alias("trip_revenue")),
    ]
    out = _stack([p.filter(F.col("site_id").isNotNull()) for p in parts], "site_id", measures)
    names = latest_site_names(sites)
    return out.join(names, "site_id", "left").select("site_id", "site_name", *[m for m, _ in measures])


def latest_site_names(sites: DataFrame) -> DataFrame:
    return sites.groupBy("site_id").agg(F.max("site_name").alias("site_name"))


def truck_scorecard(failures: DataFrame, repairs_with_cost: DataFrame,
                    truck_downtime: DataFrame, trips: DataFrame) -> DataFrame:
    """Failures, downtime, parts spend and earnings per truck."""
    measures = [("failures", "bigint"), ("downtime_hours", "double"), ("parts_cost", "double"),
                ("trips", "bigint"), ("trip_revenue", "double"), ("trip_cost", "double")]
    parts = [
        failures.select("truck_id", _count_as("failures")),
        truck_downtime.select("truck_id", F.col("total_hours").alias("downtime_hours")),
        repairs_with_cost.select("truck_id",
                                 F.coalesce("repair_cost", F.lit(0.0)).alias("parts_cost")),
        trips.select("truck_id", _count_as("trips"),
                     F.coalesce("trip_revenue", F.lit(0.0)).alias("trip_revenue"),
                     F.coalesce("trip_cost", F.lit(0.0)).alias("trip_cost")),
    ]
    out = _stack([p.filter(F.col("truck_id").isNotNull()) for p in parts], "truck_id", measures)
    return out.withColumn("margin", F.col("trip_revenue") - F.col("trip_cost")
                          - F.col("parts_cost"))
