"""Revenue model: current trips, revenue dimensions, trip, truck-day and job facts, KPIs.

Every ratio is a ratio of sums and is NULL when its denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.functions.keys import latest_per_key, small_dimension_keys, surrogate_keys
from fleetlake.functions.timestamps import month_start
from fleetlake.operators.facts import lookup_key, point_in_time_key


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def current_trips(trips: DataFrame) -> DataFrame:
    """Latest version of each trip by ``updated_at`` (copies are identical)."""
    return latest_per_key(trips, ["trip_id"], [F.col("updated_at")]).select(*trips.columns)


def dim_driver(drivers: DataFrame) -> DataFrame:
    d = latest_per_key(drivers, ["driver_id"], [F.col("driver_name")])
    keyed = surrogate_keys(d, [F.col("driver_id")], "driver_sk")
    return keyed.select("driver_sk", "driver_id", "driver_name", "license_class",
                        "employment_status", "home_site_id")


def dim_customer(customers: DataFrame) -> DataFrame:
    c = latest_per_key(customers, ["customer_id"], [F.col("customer_name")])
    keyed = surrogate_keys(c, [F.col("customer_id")], "customer_sk")
    return keyed.select("customer_sk", "customer_id", "customer_name", "customer_type",
                        "billing_terms", "contract_type")


def dim_pricing_model(pricing_models: DataFrame) -> DataFrame:
    p = latest_per_key(pricing_models, ["pricing_model_id"], [F.col("pricing_model_name")])
    return small_dimension_keys(p, [F.asc("pricing_model_id")], "pricing_model_sk").select(
        "pricing_model_sk", "pricing_model_id", "pricing_model_name", "rate_unit")


def dim_job(jobs: DataFrame) -> DataFrame:
    ids = jobs.select("job_id").filter(F.col("job_id").isNotNull()).distinct()
    return surrogate_keys(ids, [F.col("job_id")], "job_sk").select("job_sk", "job_id")


def dim_job_type(jobs: DataFrame) -> DataFrame:
    types = jobs.select("job_type").distinct()
    return small_dimension_keys(types, [F.asc_nulls_first("job_type")], "job_type_sk")


def trip_keys(trips: DataFrame, jobs: DataFrame, dim_truck: DataFrame, dim_driver: DataFrame,
              dim_customer: DataFrame, dim_job: DataFrame, dim_pricing_model: DataFrame,
              dim_site: DataFrame) -> DataFrame:
    """Current trips with every fact key, keeping truck id and departure for later facts."""
    j = jobs.select(F.col("job_id").alias("_job"), F.col("customer_id").alias("_cust"),
                    F.col("pricing_model_id").alias("_pm"))
    t = (trips.withColumn("date_key", F.to_date("departed_at"))
         .join(j, F.col("job_id") == F.col("_job"), "left"))
    t = point_in_time_key(t, dim_truck, "truck_id", "date_key")
    t = lookup_key(t, dim_driver, "driver_id", "driver_id", "driver_sk")
    t = lookup_key(t, dim_customer, "_cust", "customer_id", "customer_sk")
    t = lookup_key(t, dim_job, "_job", "job_id", "job_sk")
    t = lookup_key(t, dim_site, "pickup_site_id", "site_id", "site_sk", "pickup_site_sk")
    t = lookup_key(t, dim_site, "drop_site_id", "site_id", "site_sk", "drop_site_sk")
    t = lookup_key(t, dim_pricing_model, "_pm", "pricing_model_id", "pricing_model_sk")
    return t


FACT_TRIP_COLUMNS = ["trip_id", "date_key", "truck_sk", "driver_sk", "customer_sk", "job_sk",
                     "pickup_site_sk", "drop_site_sk", "pricing_model_sk", "trip_revenue",
                     "trip_cost", "trip_miles"]


def fact_trip(keyed_trips: DataFrame) -> DataFrame:
    return keyed_trips.select(*FACT_TRIP_COLUMNS)


def fact_truck_day(keyed_trips: DataFrame, dim_truck: DataFrame) -> DataFrame:
    """Revenue, cost, margin, trips, miles and most frequent pickup site per truck-day."""
    g = (keyed_trips.groupBy("truck_id", "date_key")
         .agg(F.coalesce(F.sum("trip_revenue"), F.lit(0.0)).alias("revenue"),
              F.coalesce(F.sum("trip_cost"), F.lit(0.0)).alias("cost"),
              F.count(F.lit(1)).cast("bigint").alias("trip_count"),
              F.coalesce(F.sum("trip_miles"), F.lit(0.0)).alias("miles_driven"),
              F.mode("pickup_site_sk", deterministic=True).alias("primary_site_sk")))
    g = point_in_time_key(g, dim_truck, "truck_id", "date_key")
    return g.select("truck_id", "date_key", "truck_sk", F.col("primary_site_sk").cast("int"),
                    "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"),
                    "trip_count", "miles_driven")


def fact_job(jobs: DataFrame, fact_trips: DataFrame, dim_job: DataFrame,
             dim_customer: DataFrame, dim_pricing_model: DataFrame,
             dim_job_type: DataFrame) -> DataFrame:
    """Revenue, cost and margin per job with its dimension keys; jobs without trips kept."""
    per_job = (fact_trips.filter(F.col("job_sk").isNotNull()).groupBy("job_sk")
               .agg(F.sum("trip_revenue").alias("job_revenue"),
                    F.sum("trip_cost").alias("job_cost"))
               .withColumnRenamed("job_sk", "_jsk"))
    j = lookup_key(jobs, dim_job, "job_id", "job_id", "job_sk")
    j = lookup_key(j, dim_customer, "customer_id", "customer_id", "customer_sk")
    j = lookup_key(j, dim_pricing_model, "pricing_model_id", "pricing_model_id",
                   "pricing_model_sk")
    j = lookup_key(j, dim_job_type, "job_type", "job_type", "job_type_sk")
    j = j.join(per_job, F.col("job_sk") == F.col("_jsk"), "left")
    return j.select("job_id", "job_sk", "customer_sk", "pricing_model_sk", "job_type_sk",
                    F.to_date("created_at").alias("created_date_key"),
                    F.to_date("completed_at").alias("completed_date_key"),
                    "job_revenue", "job_cost",
                    (F.col("job_revenue") - F.col("job_cost")).alias("job_margin"))


def revenue_kpis(truck_days: DataFrame) -> DataFrame:
    """Revenue and margin per truck-day, per trip and per mile, per truck and month."""
    g = (truck_days.groupBy("truck_id", month_start("date_key").alias("month"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("truck_days"),
              F.sum("trip_count").cast("bigint").alias("trips"),
              F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
              F.sum("miles_driven").alias("miles")))
    margin = F.col("revenue") - F.col("cost")
    return g.select("*",
                    _ratio(F.col("revenue"), F.col("truck_days")).alias("revenue_per_truck_day"),
                    _ratio(margin, F.col("truck_days")).alias("margin_per_truck_day"),
                    _ratio(F.col("revenue"), F.col("trips")).alias("revenue_per_trip"),
                    _ratio(F.col("revenue"), F.col("miles")).alias("revenue_per_mile"),
                    _ratio(100 * margin, F.col("revenue")).alias("margin_pct"))


def cost_kpis(trips: DataFrame) -> DataFrame:
    """Cost per mile, per load and per truck-day, and fuel per mile, per truck and month."""
    g = (trips.groupBy("truck_id", month_start("departed_at").alias("month"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("loads"),
              F.count_distinct(F.to_date("departed_at")).cast("bigint").alias("truck_days"),
              F.coalesce(F.sum("trip_cost"), F.lit(0.0)).alias("cost"),
              F.coalesce(F.sum("fuel_cost"), F.lit(0.0)).alias("fuel"),
              F.coalesce(F.sum("trip_miles"), F.lit(0.0)).alias("miles")))
    return g.select("*",
                    _ratio(F.col("cost"), F.col("miles")).alias("cost_per_mile"),
                    _ratio(F.col("cost"), F.col("loads")).alias("cost_per_load"),
                    _ratio(F.col("cost"), F.col("truck_days")).alias("cost_per_truck_day"),
                    _ratio(F.col("fuel"), F.col("miles")).alias("fuel_cost_per_mile"))


def pricing_effectiveness(job_facts: DataFrame, jobs: DataFrame,
                          pricing_models: DataFrame) -> DataFrame:
    """Margin by pricing model, by job type and overall, and revenue versus estimate.

    One scan with grouping sets instead of three aggregations.
    """
    names = pricing_models.select(F.col("pricing_model_id").alias("_pm"), "pricing_model_name")
    j = (job_facts.select("job_id", "job_revenue", "job_cost")
         .join(jobs.select(F.col("job_id").alias("_j"), "estimated_revenue", "job_type",
                           "pricing_model_id"), F.col("job_id") == F.col("_j"), "left")
         .join(names, F.col("pricing_model_id") == F.col("_pm"), "left"))
    both = F.col("estimated_revenue").isNotNull() & F.col("job_revenue").isNotNull()
    j = j.select("pricing_model_name", "job_type", "job_revenue", "job_cost",
                 F.when(both, F.col("estimated_revenue")).alias("_est"),
                 F.when(both, F.col("job_revenue")).alias("_act"))
    g = (j.groupingSets([["pricing_model_name"], ["job_type"], []],
                        "pricing_model_name", "job_type")
         .agg(F.grouping_id().alias("gid"),
              F.count(F.lit(1)).alias("jobs"),
              F.coalesce(F.sum("job_revenue"), F.lit(0.0)).alias("revenue"),
              F.coalesce(F.sum("job_cost"), F.lit(0.0)).alias("cost"),
              F.coalesce(F.sum("_est"), F.lit(0.0)).alias("estimated"),
              F.coalesce(F.sum("_act"), F.lit(0.0)).alias("actual")))
    grouping = (F.when(F.col("gid") == 1, "pricing_model")
                .when(F.col("gid") == 2, "job_type").otherwise("all"))
    value = (F.when(F.col("gid") == 1, F.col("pricing_model_name"))
             .when(F.col("gid") == 2, F.col("job_type")))
    margin = F.col("revenue") - F.col("cost")
    return g.select(grouping.alias("grouping"), value.alias("value"),
                    F.col("jobs").cast("bigint"), "revenue", "cost", margin.alias("margin"),
                    _ratio(100 * margin, F.col("revenue")).alias("margin_pct"),
                    "estimated", "actual",
                    (F.col("actual") - F.col("estimated")).alias("revenue_variance"))


def truck_day_idle_hours(trips: DataFrame) -> DataFrame:
    """Idle hours per truck-day: the trip window minus the union of trip intervals."""
    t = (trips.filter(F.col("arrived_at").isNotNull()
                      & (F.col("arrived_at") > F.col("departed_at")))
         .withColumn("trip_date", F.to_date("departed_at")))
    w = (Window.partitionBy("truck_id", "trip_date").orderBy("departed_at", "trip_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    t = t.withColumn("_prev_end", F.max("arrived_at").over(w))
    start = F.greatest("departed_at", F.coalesce("_prev_end", "departed_at"))
    busy = F.greatest(F.unix_micros("arrived_at") - F.unix_micros(start), F.lit(0))
    g = (t.groupBy("truck_id", "trip_date")
         .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
              ((F.unix_micros(F.max("arrived_at")) - F.unix_micros(F.min("departed_at")))
               / F.lit(3_600_000_000.0)).alias("window_hours"),
              (F.sum(busy) / F.lit(3_600_000_000.0)).alias("busy_hours")))
    return g.withColumn("idle_hours",
                        F.greatest(F.col("window_hours") - F.col("busy_hours"), F.lit(0.0)))


def capacity_kpis(trips: DataFrame, dim_truck: DataFrame) -> DataFrame:
    """Revenue per ton of load capacity and how full trucks run, per truck and month.

    A trip's capacity is that of the truck's version on the day of departure.  Trips of unknown
    capacity are only counted.
    """
    versions = dim_truck.select("truck_id", "effective_start_date", "effective_end_date",
                                F.col("capacity_tons").alias("truck_sk"))
    rated = point_in_time_key(trips.withColumn("_day", F.to_date("departed_at")), versions,
                              "truck_id", "_day", key="_capacity")
    capacity = F.when(F.col("_capacity") > 0, F.col("_capacity"))
    total = lambda c: F.coalesce(F.sum(F.when(capacity.isNotNull(), c)), F.lit(0.0))
    return rated.groupBy("truck_id", month_start("departed_at").alias("month")).agg(
        F.count("*").alias("trips"), F.count_if(capacity.isNull()).alias("unrated_trips"),
        F.count_if(F.col("load_tons") > capacity).alias("overloaded_trips"),
        total(capacity).alias("capacity_tons"), total(F.col("load_tons")).alias("load_tons"),
        total(F.col("trip_revenue")).alias("revenue")).withColumns({
            "load_factor": _ratio(F.col("load_tons"), F.col("capacity_tons")),
            "revenue_per_capacity_ton": _ratio(F.col("revenue"), F.col("capacity_tons"))})


def reprice_jobs(trips: DataFrame, jobs: DataFrame, pricing_models: DataFrame) -> DataFrame:
    """What each job would have earned under every pricing model, at the rates achieved.

    A model's rate is what its own jobs earned for each of its units: loads, miles or months.
    """
    billed = (trips.filter("trip_revenue IS NOT NULL AND trip_miles IS NOT NULL")
              .join(jobs.select("job_id", F.col("pricing_model_id").alias("own_model")), "job_id")
              .groupBy("job_id", "own_model").agg(
                  F.count("*").alias("load"), F.sum("trip_miles").alias("mile"),
                  F.count_distinct(month_start("departed_at")).alias("month"),
                  F.sum("trip_revenue").alias("actual_revenue")))
    models = F.broadcast(pricing_models.select("pricing_model_id", "rate_unit"))  # a handful
    units = F.coalesce(*[F.when(F.col("rate_unit") == u, F.col(u).cast("double"))
                         for u in ("load", "mile", "month")])
    priced = billed.join(models).withColumn("units", units)
    rates = priced.filter("own_model = pricing_model_id").groupBy("pricing_model_id").agg(
        _ratio(F.sum("actual_revenue"), F.sum("units")).alias("rate"))
    offers = priced.join(F.broadcast(rates), "pricing_model_id", "left").withColumn(
        "repriced_revenue", F.col("rate") * F.col("units"))
    best = Window.partitionBy("job_id").orderBy(F.desc_nulls_last("repriced_revenue"), "pricing_model_id")
    return offers.select(
        "job_id", "pricing_model_id",
        F.coalesce(F.col("own_model") == F.col("pricing_model_id"), F.lit(False)).alias("is_actual"),
        "actual_revenue", "repriced_revenue",
        ((F.row_number().over(best) == 1) & F.col("repriced_revenue").isNotNull()).alias("is_best"))
