"""Gold facts of the maintenance star schema and the open-failure view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def point_in_time_key(facts: DataFrame, dim_truck: DataFrame, truck_col: str,
                      date_col: str, key: str = "truck_sk") -> DataFrame:
    """Add the key of the truck version valid on ``date_col`` (left join).

    Valid means ``start <= date`` and (``end`` NULL or ``date < end``), so a
    change applies to its whole first day.  The equality on truck id keeps
    this a hash or sort-merge join with a residual range condition; adaptive
    execution broadcasts the dimension when its measured size is small.
    """
    dim = dim_truck.select(F.col("truck_id").alias("_pit_truck"),
                           F.col("effective_start_date").alias("_pit_start"),
                           F.col("effective_end_date").alias("_pit_end"),
                           F.col("truck_sk").alias(key))
    cond = ((F.col(truck_col) == F.col("_pit_truck"))
            & (F.col("_pit_start") <= F.col(date_col))
            & (F.col("_pit_end").isNull() | (F.col(date_col) < F.col("_pit_end"))))
    return facts.join(dim, cond, "left").drop("_pit_truck", "_pit_start", "_pit_end")


def lookup_key(facts: DataFrame, dim: DataFrame, fact_col: str, dim_col: str,
               key: str, as_name: str | None = None) -> DataFrame:
    """Swap a business key for a surrogate key; unknown and NULL values give NULL."""
    lookup = dim.select(F.col(dim_col).alias("_lk_value"), F.col(key).alias(as_name or key))
    return facts.join(lookup, F.col(fact_col) == F.col("_lk_value"), "left").drop("_lk_value")


def parts_cost(parts: Column) -> Column:
    """Sum of ``quantity * unit_cost`` over a parts array, skipping unknown products.

    NULL when no part has both values.  Evaluated per row: no explode, no shuffle.
    """
    return F.aggregate(
        parts, F.lit(None).cast("double"),
        lambda acc, p: F.when((p["quantity"] * p["unit_cost"]).isNull(), acc)
                        .otherwise(F.coalesce(acc, F.lit(0.0)) + p["quantity"] * p["unit_cost"]))


def duration_hours(start: Column, end: Column) -> Column:
    """Whole seconds from start to end over 3600, rounded to 6 places."""
    return F.round((F.unix_timestamp(end) - F.unix_timestamp(start)) / F.lit(3600.0), 6)


SENSORS = ["battery_voltage", "engine_temp_f", "hydraulic_pressure_psi",
           "brake_line_pressure_psi", "oil_pressure_psi", "tire_pressure_psi"]


def fact_failure_event(failures: DataFrame, dim_truck: DataFrame, dim_site: DataFrame,
                       dim_failure_type: DataFrame,
                       dim_weather_condition: DataFrame) -> DataFrame:
    """One row per failure with point-in-time truck, site, type and weather keys."""
    f = failures.withColumn("date_key", F.to_date("failure_timestamp"))
    f = point_in_time_key(f, dim_truck, "truck_id", "date_key")
    f = lookup_key(f, dim_site, "location_site_id", "site_id", "site_sk")
    f = lookup_key(f, dim_failure_type, "failure_type", "failure_type", "failure_type_sk")
    f = lookup_key(f, dim_weather_condition, "weather_condition", "weather_condition",
                   "weather_condition_sk")
    return f.select(
        F.col("failure_id").alias("failure_event_id"), "date_key", "truck_sk", "site_sk",
        "failure_type_sk", "weather_condition_sk", "failure_timestamp", "failure_code",
        "severity", "truck_odometer_miles", "truck_engine_hours", *SENSORS,
        "weather_temperature_f", "weather_humidity_pct")


def fact_repair_event(repairs: DataFrame, dim_truck: DataFrame, dim_site: DataFrame,
                      dim_vendor: DataFrame, drop_partless: bool = False) -> DataFrame:
    """One row per repair with truck, site and vendor keys, parts cost and duration.

    ``drop_partless=True`` removes repairs without parts, as an exploding
    implementation would.
    """
    r = repairs
    if drop_partless:
        r = r.filter(F.size(F.coalesce("parts_used", F.array())) > 0)
    r = r.withColumn("date_key", F.to_date("repair_start_timestamp"))
    r = point_in_time_key(r, dim_truck, "truck_id", "date_key")
    r = lookup_key(r, dim_site, "location_site_id", "site_id", "site_sk")
    r = lookup_key(r, dim_vendor, "vendor_id", "vendor_id", "vendor_sk")
    return r.select(
        F.col("repair_id").alias("repair_event_id"), "addresses_failure_id", "date_key",
        "truck_sk", "site_sk", "vendor_sk", "repair_start_timestamp", "repair_end_timestamp",
        "repair_status", "repair_category", "labor_hours",
        parts_cost(F.col("parts_used")).alias("repair_cost"),
        duration_hours(F.col("repair_start_timestamp"),
                       F.col("repair_end_timestamp")).alias("repair_duration_hours"))


def current_open_failures(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """Failures that no repair addresses, whatever the repair's status (anti join)."""
    closing = repairs.select(F.col("addresses_failure_id").alias("_closes")) \
                     .filter(F.col("_closes").isNotNull())
    return failures.join(closing, failures["failure_id"] == closing["_closes"], "left_anti")


def open_failures_as_of(failures: DataFrame, repairs: DataFrame, as_of) -> DataFrame:
    """Failures open at instant ``as_of`` and how long each had been open.

    A failure is open when it happened by ``as_of`` and no repair addressing
    it had ended by then; repairs without an end never close a failure.
    """
    t = F.lit(as_of).cast("timestamp")
    closed = (repairs.filter(F.col("addresses_failure_id").isNotNull()
                             & F.col("repair_end_timestamp").isNotNull()
                             & (F.col("repair_end_timestamp") <= t))
              .select(F.col("addresses_failure_id").alias("_closes")))
    happened = failures.filter(F.col("failure_timestamp").isNotNull()
                               & (F.col("failure_timestamp") <= t))
    open_ = happened.join(closed, happened["failure_id"] == closed["_closes"], "left_anti")
    return open_.select(
        "failure_id", "truck_id", "location_site_id", "failure_type", "severity",
        "failure_timestamp",
        ((F.unix_micros(t) - F.unix_micros("failure_timestamp")) / F.lit(3_600_000_000.0))
        .alias("open_hours"))


def fleet_as_of(dim_truck: DataFrame, as_of) -> DataFrame:
    """Each truck's version valid on date ``as_of``, with status and site totals."""
    d = F.lit(as_of).cast("date")
    valid = dim_truck.filter((F.col("effective_start_date") <= d)
                             & (F.col("effective_end_date").isNull()
                                | (d < F.col("effective_end_date"))))
    by_status = valid.groupBy(F.col("status").alias("_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trucks_with_status"))
    by_site = valid.groupBy(F.col("home_site_id").alias("_site")).agg(
        F.sum("capacity_tons").alias("site_capacity_tons"))
    return (valid.join(by_status, F.col("status").eqNullSafe(F.col("_status")))
            .join(by_site, F.col("home_site_id").eqNullSafe(F.col("_site")))
            .select("truck_id", "truck_sk", "status", "home_site_id", "capacity_tons",
                    "trucks_with_status", "site_capacity_tons"))
