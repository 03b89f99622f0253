"""Gold dimensions of the maintenance star schema.

Small dimensions (sites, failure types, vendors, weather conditions) are keyed
in one partition: their size is bounded by a category list.  The truck
history is keyed with the distributed :func:`surrogate_keys`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.functions.keys import latest_per_key, small_dimension_keys, surrogate_keys
from fleetlake.schemas import TRACKED_TRUCK_ATTRIBUTES


def calendar_attributes(date: Column) -> list[Column]:
    """Calendar columns of a date: Sunday is day 1, weeks are ISO 8601."""
    return [
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.quarter(date).alias("quarter"),
        F.dayofweek(date).alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.weekofyear(date).alias("week_of_year"),
        F.date_format(date, "MMMM").alias("month_name"),
    ]


def dim_date(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """Observed dates of failures and repair starts, with calendar attributes.

    A NULL timestamp contributes one all-NULL row.
    """
    dates = (failures.select(F.to_date("failure_timestamp").alias("d"))
             .union(repairs.select(F.to_date("repair_start_timestamp").alias("d")))
             .distinct())
    return dates.select(*calendar_attributes(F.col("d")))


def truck_versions(snapshots: DataFrame) -> DataFrame:
    """Type 2 versions of trucks from master extracts, without surrogate keys.

    Copies count once, the last extract of a truck's day wins, and a version
    opens at a truck's first counted extract and whenever a tracked attribute
    differs (NULL equals NULL) from the previous counted extract.
    """
    snaps = (snapshots.filter(F.col("truck_id").isNotNull())
             .withColumn("snapshot_date", F.to_date("extracted_at")))
    daily = latest_per_key(
        snaps.select("truck_id", "snapshot_date", "extracted_at", "snapshot_id",
                     *TRACKED_TRUCK_ATTRIBUTES),
        ["truck_id", "snapshot_date"], [F.col("extracted_at"), F.col("snapshot_id")])
    by_truck = Window.partitionBy("truck_id").orderBy("snapshot_date")
    same = None
    for a in TRACKED_TRUCK_ATTRIBUTES:
        eq = F.col(a).eqNullSafe(F.lag(a).over(by_truck))
        same = eq if same is None else (same & eq)
    opened = daily.withColumn("_first", F.row_number().over(by_truck) == 1) \
                  .withColumn("_same", same)
    versions = opened.filter(F.col("_first") | ~F.coalesce(F.col("_same"), F.lit(False)))
    return versions.select(
        "truck_id", *TRACKED_TRUCK_ATTRIBUTES,
        F.col("snapshot_date").alias("effective_start_date"),
        F.lead("snapshot_date").over(by_truck).alias("effective_end_date"),
    ).withColumn("is_current", F.col("effective_end_date").isNull())


DIM_TRUCK_COLUMNS = ["truck_sk", "truck_id", *TRACKED_TRUCK_ATTRIBUTES,
                     "effective_start_date", "effective_end_date", "is_current"]


def dim_truck(snapshots: DataFrame) -> DataFrame:
    """The type 2 truck dimension, keyed 1..n by truck and start date."""
    keyed = surrogate_keys(truck_versions(snapshots),
                           [F.col("truck_id"), F.col("effective_start_date")], "truck_sk")
    return keyed.select(*DIM_TRUCK_COLUMNS)


def dim_site(failures: DataFrame) -> DataFrame:
    """One row per failure site with the attributes of its latest failure."""
    latest = latest_per_key(
        failures.select("location_site_id", "location_site_name", "location_latitude",
                        "location_longitude", "location_city", "location_state",
                        "failure_timestamp", "event_id"),
        ["location_site_id"], [F.col("failure_timestamp"), F.col("event_id")])
    sites = latest.select(
        F.col("location_site_id").alias("site_id"),
        F.col("location_site_name").alias("site_name"),
        F.col("location_latitude").alias("latitude"),
        F.col("location_longitude").alias("longitude"),
        F.col("location_city").alias("city"),
        F.col("location_state").alias("state"))
    return small_dimension_keys(sites, [F.asc_nulls_first("site_id")], "site_sk")


def _distinct_dimension(df: DataFrame, column: str, alias: str, key: str) -> DataFrame:
    values = df.select(F.col(column).alias(alias)).distinct()
    return small_dimension_keys(values, [F.asc_nulls_first(alias)], key)


def dim_failure_type(failures: DataFrame) -> DataFrame:
    """Distinct failure types keyed in ascending order, NULL first."""
    return _distinct_dimension(failures, "failure_type", "failure_type", "failure_type_sk")


def dim_weather_condition(failures: DataFrame) -> DataFrame:
    """Distinct weather conditions on failures keyed in ascending order, NULL first."""
    return _distinct_dimension(failures, "weather_condition", "weather_condition",
                               "weather_condition_sk")


def dim_vendor(repairs: DataFrame, one_per_id: bool = True) -> DataFrame:
    """One row per vendor id with the name on its latest repair.

    ``one_per_id=False`` keeps every distinct (id, name) pair instead.
    """
    if one_per_id:
        vendors = latest_per_key(
            repairs.select("vendor_id", "vendor_name", "event_timestamp", "event_id"),
            ["vendor_id"], [F.col("event_timestamp"), F.col("event_id")]
        ).select("vendor_id", "vendor_name")
        order = [F.asc_nulls_first("vendor_id")]
    else:
        vendors = repairs.select("vendor_id", "vendor_name").distinct()
        order = [F.asc_nulls_first("vendor_id"), F.asc_nulls_first("vendor_name")]
    return small_dimension_keys(vendors, order, "vendor_sk")
