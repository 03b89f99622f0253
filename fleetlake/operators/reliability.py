"""Reliability, cost and failure-pattern reports over the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.functions.keys import surrogate_keys
from fleetlake.functions.timestamps import month_start
from fleetlake.operators.facts import duration_hours, parts_cost

SEVERITY_ORDER = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def repair_durations(repairs: DataFrame) -> DataFrame:
    """Repairs with ``repair_duration_hours`` (as in the repair fact) and parts cost."""
    return repairs.withColumn(
        "repair_duration_hours",
        duration_hours(F.col("repair_start_timestamp"), F.col("repair_end_timestamp"))
    ).withColumn("repair_cost", parts_cost(F.col("parts_used")))


def _usable_duration():
    d = F.col("repair_duration_hours")
    return F.when(d.isNotNull() & (d >= 0), d)


def truck_reliability(recurrence: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per truck: failures, MTBF, MTTR, repeat failures and a failure-count rank.

    Only the distinct failure counts are ranked in one task, never the trucks.
    """
    f = (recurrence.filter(F.col("truck_id").isNotNull()
                           & F.col("failure_timestamp").isNotNull())
         .groupBy("truck_id")
         .agg(F.count(F.lit(1)).alias("failures"),
              F.avg("time_since_last_failure_hours").alias("mtbf_hours"),
              F.count_if("is_repeat_failure").alias("repeat_failures")))
    mttr = (repair_durations(repairs).groupBy(F.col("truck_id").alias("_t"))
            .agg(F.avg(_usable_duration()).alias("mttr_hours")))
    ranks = f.select(F.col("failures").alias("_count")).distinct().withColumn(
        "failure_rank", F.row_number().over(Window.orderBy(F.desc("_count"))).cast("int"))
    joined = (f.join(mttr, f["truck_id"] == mttr["_t"], "left")
              .join(ranks, F.col("failures") == F.col("_count")))
    return joined.select(
        "truck_id", F.col("failures").cast("bigint").alias("failures"), "mtbf_hours",
        "mttr_hours", F.col("repeat_failures").cast("bigint").alias("repeat_failures"),
        (F.col("repeat_failures") / F.col("failures")).alias("repeat_failure_rate"),
        "failure_rank")


def fleet_reliability(recurrence: DataFrame, repairs: DataFrame,
                      open_failures: DataFrame) -> DataFrame:
    """One row of fleet-wide failures, trucks, pooled MTBF, MTTR and repeat rate."""
    f = (recurrence.filter(F.col("truck_id").isNotNull()
                           & F.col("failure_timestamp").isNotNull())
         .agg(F.count(F.lit(1)).alias("failures"),
              F.count_distinct("truck_id").alias("trucks"),
              F.avg("time_since_last_failure_hours").alias("mtbf_hours"),
              F.count_if("is_repeat_failure").alias("_repeats")))
    m = repair_durations(repairs).agg(F.avg(_usable_duration()).alias("mttr_hours"))
    o = open_failures.agg(F.count(F.lit(1)).alias("open_failures"))
    return f.crossJoin(m).crossJoin(o).select(
        F.col("failures").cast("bigint"), F.col("trucks").cast("bigint"), "mtbf_hours",
        "mttr_hours",
        F.when(F.col("failures") > 0, F.col("_repeats") / F.col("failures"))
        .alias("repeat_failure_rate"),
        F.col("open_failures").cast("bigint"))


def failure_patterns(failures: DataFrame) -> DataFrame:
    """Failure counts and shares by type, site, truck model, weather and temperature band.

    One scan: each failure emits one (dimension, value) pair per dimension,
    then a single aggregation.
    """
    band = F.floor(F.col("weather_temperature_f") / 10).cast("bigint") * 10
    model = F.concat(F.col("truck_make"), F.lit(" "), F.col("truck_model"))
    dims = [("failure_type", F.col("failure_type")), ("site", F.col("location_site_id")),
            ("truck_model", model), ("weather_condition", F.col("weather_condition")),
            ("temperature_band", band.cast("string"))]
    pairs = F.array(*[F.struct(F.lit(n).alias("dimension"), v.alias("value")) for n, v in dims])
    counted = (failures.select(F.inline(pairs))
               .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("failures")))
    return counted.withColumn(
        "share", F.col("failures") / F.sum("failures").over(Window.partitionBy("dimension")))


def maintenance_cost(repairs: DataFrame, labor_rate: float) -> DataFrame:
    """Parts plus labor at ``labor_rate`` per truck and month of repair start."""
    r = repair_durations(repairs)
    g = (r.groupBy("truck_id", month_start("repair_start_timestamp").alias("month"))
         .agg(F.count(F.lit(1)).alias("repairs"),
              F.sum(F.coalesce("repair_cost", F.lit(0.0))).alias("parts_cost"),
              F.sum(F.coalesce("labor_hours", F.lit(0.0))).alias("labor_hours")))
    return g.select("truck_id", "month", F.col("repairs").cast("bigint"), "parts_cost",
                    "labor_hours", (F.col("labor_hours") * F.lit(float(labor_rate)))
                    .alias("labor_cost")) \
            .withColumn("total_cost", F.col("parts_cost") + F.col("labor_cost"))


def fleet_triage(open_failures: DataFrame, as_of) -> DataFrame:
    """Trucks down now, worst severity first, then longest down."""
    sev_rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    g = (open_failures.groupBy("truck_id")
         .agg(F.count(F.lit(1)).alias("open_failures"),
              F.max(F.when(sev_rank > 0, sev_rank)).alias("_worst"),
              F.min("failure_timestamp").alias("oldest_failure_timestamp")))
    as_of_col = F.lit(as_of).cast("timestamp")
    worst = F.get(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("_worst").cast("int") - 1)
    ranked = surrogate_keys(g, [F.desc_nulls_last("_worst"),
                                F.asc_nulls_last("oldest_failure_timestamp"), F.asc("truck_id")],
                            "triage_rank")
    down = ranked.agg(F.count(F.lit(1)).cast("bigint").alias("fleet_down_trucks"))
    return ranked.crossJoin(F.broadcast(down)).select(
        "truck_id", F.col("open_failures").cast("bigint"), worst.alias("worst_severity"),
        "oldest_failure_timestamp",
        ((F.unix_micros(as_of_col) - F.unix_micros("oldest_failure_timestamp"))
         / F.lit(3_600_000_000.0)).alias("hours_down"),
        "triage_rank", "fleet_down_trucks")


def vendor_performance(outcomes: DataFrame, repairs: DataFrame,
                       dim_vendor: DataFrame) -> DataFrame:
    """Per vendor: repairs, mean duration, recurrence rate and speed rank."""
    r = repair_durations(repairs).select("event_id", "vendor_id", "repair_duration_hours")
    o = outcomes.select(F.col("event_id").alias("_e"), "recurred")
    j = r.join(o, r["event_id"] == o["_e"], "left")
    g = (j.groupBy("vendor_id")
         .agg(F.count(F.lit(1)).alias("repairs"),
              F.avg(_usable_duration()).alias("avg_duration_hours"),
              F.count_if(F.col("recurred")).alias("_rec"),
              F.count("recurred").alias("_known")))
    names = dim_vendor.select(F.col("vendor_id").alias("_v"), "vendor_name")
    g = g.join(names, g["vendor_id"].eqNullSafe(names["_v"]), "left")
    rank = F.when(F.col("avg_duration_hours").isNotNull(),
                  F.rank().over(Window.orderBy(F.asc_nulls_last("avg_duration_hours"))))
    return g.select("vendor_id", "vendor_name", F.col("repairs").cast("bigint"),
                    "avg_duration_hours",
                    F.when(F.col("_known") > 0, F.col("_rec") / F.col("_known"))
                    .alias("recurrence_rate"),
                    rank.cast("int").alias("speed_rank"))


def technician_workload(repairs: DataFrame) -> DataFrame:
    """Repairs worked, repair hours and vendors per technician."""
    r = repair_durations(repairs)
    per_pair = (r.select("event_id", "vendor_id", "repair_duration_hours",
                         F.explode("technicians").alias("t"))
                .groupBy(F.col("t.technician_id").alias("technician_id"), "event_id")
                .agg(F.first("t.name", ignorenulls=True).alias("name"),
                     F.first("vendor_id").alias("vendor_id"),
                     F.first("repair_duration_hours").alias("repair_duration_hours")))
    return (per_pair.groupBy("technician_id")
            .agg(F.first("name", ignorenulls=True).alias("name"),
                 F.count(F.lit(1)).cast("bigint").alias("repairs"),
                 F.coalesce(F.sum(_usable_duration()), F.lit(0.0)).alias("repair_hours"),
                 F.count_distinct("vendor_id").cast("bigint").alias("vendors")))


def parts_usage(repairs: DataFrame) -> DataFrame:
    """Per part id: lines, repairs using it, units and spend."""
    p = repairs.select("event_id", F.explode("parts_used").alias("p"))
    spend = F.col("p.quantity") * F.col("p.unit_cost")
    return (p.groupBy(F.col("p.part_id").alias("part_id"))
            .agg(F.first("p.part_name", ignorenulls=True).alias("part_name"),
                 F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.count_distinct("event_id").cast("bigint").alias("repairs"),
                 F.sum("p.quantity").cast("bigint").alias("quantity"),
                 F.sum(spend).alias("spend")))


def top_fault_codes(failures: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most frequent fault codes per failure type."""
    codes = failures.select("failure_type",
                            F.explode(F.array_distinct(F.filter("fault_codes",
                                                                lambda c: c.isNotNull())))
                            .alias("fault_code"))
    counted = codes.groupBy("failure_type", "fault_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"))
    w = Window.partitionBy("failure_type").orderBy(F.desc("failures"), F.asc("fault_code"))
    return (counted.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top))


def sensor_quantiles(failures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 per failure type and sensor.

    ``percentile_approx`` with ``accuracy`` 10000 has a rank error of at most
    n/10000, well inside a 1% bound; its sketches merge across tasks.
    """
    from fleetlake.schemas import SENSOR_COLUMNS
    readings = failures.select(
        "failure_type",
        F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("reading"))
                           for s in SENSOR_COLUMNS]))).filter(F.col("reading").isNotNull())
    g = readings.groupBy("failure_type", "sensor").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.percentile_approx("reading", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("failure_type", "sensor", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_active_trucks(clean: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct trucks per site and day from mergeable HLL sketches.

    With ``lg_config_k`` 16 the relative standard error is about 0.4%, and
    small counts are held exactly before the sketch switches to registers.
    """
    return (clean.groupBy(F.col("location_site_id").alias("site_id"),
                          F.to_date("event_timestamp").alias("event_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("truck_id", lg_config_k))
                 .cast("bigint").alias("active_trucks")))


def parts_stock_levels(repairs: DataFrame, days: int = 7, service_percent: int = 95) -> DataFrame:
    """Units of each part that cover a site's repairs of ``days`` days in most cases.

    Demand is added up over every run of ``days`` dates of the calendar.  Only runs that meet
    demand have rows; all others are counted as runs without any.
    """
    used = repairs.select(
        F.col("location_site_id").alias("site_id"), F.to_date("repair_start_timestamp").alias("day"),
        F.explode("parts_used").alias("part")).select(
        "site_id", F.col("part.part_id").alias("part_id"), "day",
        F.col("part.quantity").cast("long").alias("quantity")).dropna()
    calendar = used.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    length = F.datediff("_last", "_first") + 1
    calendar = calendar.select("_first", F.greatest(length - days + 1, F.lit(1)).alias("runs"))
    daily = used.groupBy("site_id", "part_id", "day").agg(F.sum("quantity").alias("quantity"))
    at = F.datediff("day", "_first")
    met = F.sequence(F.greatest(at - days + 1, F.lit(0)), F.least(at, F.col("runs") - 1))
    per_run = (daily.join(F.broadcast(calendar)).withColumn("run", F.explode(met))
               .groupBy("site_id", "part_id", "run", "runs").agg(F.sum("quantity").alias("demand")))
    levels = per_run.groupBy("site_id", "part_id", "runs", "demand").agg(F.count("*").alias("n"))
    idle = levels.groupBy("site_id", "part_id", "runs").agg(F.sum("n").alias("n")).select(
        "site_id", "part_id", "runs", F.lit(0).cast("long").alias("demand"),
        (F.col("runs") - F.col("n")).alias("n")).filter("n > 0")
    upward = Window.partitionBy("site_id", "part_id").orderBy("demand")
    ranked = levels.unionByName(idle).withColumn("covered", F.sum("n").over(upward))
    stock = ranked.groupBy("site_id", "part_id").agg(
        F.max("demand").alias("peak_demand"),
        F.min(F.when(100 * F.col("covered") >= service_percent * F.col("runs"), F.col("demand")))
        .alias("stock_level"))
    totals = daily.groupBy("site_id", "part_id").agg(F.sum("quantity").alias("total_quantity"))
    return totals.join(stock, ["site_id", "part_id"]).select(
        "site_id", "part_id", "total_quantity", "peak_demand", "stock_level")
