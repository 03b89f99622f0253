"""Triggered refreshes: maintenance (files to gold) and revenue (trip feed to facts).

Both write Parquet tables under a warehouse folder, register them in the
session catalog with a ``layer`` property, and report row counts.  Bronze
ingestion is a Structured Streaming query with a checkpoint, so each landed
file is ingested exactly once across runs and restarts.  New bronze rows are
merged into the latest copies of events, which are kept in hash buckets: only
buckets with new events are rewritten.  The other tables are rebuilt from
these.  A table's new content is a new version, to which the catalog switches
when it is complete, so readers never find a missing or half-written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.functions.quality import CLEAN_RULES, expect_or_drop
from fleetlake.operators import revenue as rev
from fleetlake.operators.audits import quarantine_events, rule_violation_counts
from fleetlake.operators.downtime import dim_downtime_cause
from fleetlake.operators.silver import COPY_ORDER, flatten_events
from fleetlake.plans.buckets import merge_latest, read_buckets
from fleetlake.plans.maintenance import MaintenanceModel
from fleetlake.plans.revenue import RevenueModel
from fleetlake.plans.upserts import apply_trip_changes, read_current_trips
from fleetlake.plans.versioned import current_version, read_version, write_version
from fleetlake.schemas import CLEAN_COLUMNS
from fleetlake.sources.events import bronze_events
from fleetlake.streaming.sources import landed_lines_stream

MAINTENANCE_TABLES = [
    ("maintenance_events_bronze", "bronze"), ("maintenance_events_clean", "silver"),
    ("failure_events", "silver"), ("repair_events", "silver"), ("dim_date", "gold"),
    ("dim_truck", "gold"), ("dim_site", "gold"), ("dim_failure_type", "gold"),
    ("dim_vendor", "gold"), ("dim_weather_condition", "gold"),
    ("fact_failure_event", "gold"), ("fact_repair_event", "gold"),
    ("current_open_failures", "gold"),
]

# What each published table holds; stored as the table's comment.
TABLE_COMMENTS = {
    "maintenance_events_bronze": "Every landed maintenance event line, as sent",
    "maintenance_events_clean": "The latest valid copy of each maintenance event",
    "quarantine_events": "Events removed by quality rules, with the rules they broke",
    "failure_events": "Truck failures with diagnostics, place and weather",
    "repair_events": "Truck repairs with timing, vendor, technicians and parts",
    "dim_date": "Calendar of the dates of failures and repairs",
    "dim_truck": "Trucks, one row for each period in which nothing tracked changed",
    "dim_site": "Sites where trucks failed",
    "dim_failure_type": "Types of failure",
    "dim_vendor": "Repair vendors",
    "dim_weather_condition": "Weather conditions seen at failures",
    "dim_downtime_cause": "Causes of downtime: failure types and other outages",
    "fact_truck_downtime": "Hours out of service of each truck and day, by site, cause and weather",
    "failure_forecast": "How likely each truck is to fail within a week",
    "failure_risk": "Latest scores of the trucks' condition readings",
    "fact_failure_event": "One row for each failure, with dimension keys and sensor readings",
    "fact_repair_event": "One row for each repair, with dimension keys, parts cost and duration",
    "current_open_failures": "Failures that no repair addresses yet",
    "current_trips": "The latest version of each trip",
    "dim_driver": "Drivers",
    "dim_customer": "Customers",
    "dim_pricing_model": "Pricing models and their rate units",
    "dim_job": "Jobs",
    "dim_job_type": "Types of job",
    "fact_trip": "One row for each trip, with dimension keys, revenue, cost and miles",
    "fact_truck_day": "Revenue, cost and miles of each truck and day",
    "fact_job": "Revenue, cost and margin of each job",
}


def publish(spark: SparkSession, df: DataFrame, warehouse: str, name: str, layer: str,
            database: str) -> DataFrame:
    """Write a new version of table ``name`` under ``warehouse`` and let the catalog name it.

    Returns the stored version.
    """
    path = os.path.join(warehouse, name)
    version = current_version(spark, path) + 1
    write_version(df, path, version)
    register(spark, f"{path}/v={version}", name, layer, database)
    return read_version(spark, path, version)


def register(spark: SparkSession, path: str, name: str, layer: str, database: str) -> None:
    """Let the catalog's table ``name`` point at ``path``, also if it pointed elsewhere."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {database}.{name}")
    spark.sql(f"ALTER TABLE {database}.{name} SET TBLPROPERTIES ('layer' = '{layer}')")
    comment = TABLE_COMMENTS.get(name, name).replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {database}.{name} IS '{comment}'")


def ingest_bronze(spark: SparkSession, landing: str, warehouse: str, fmt: str = "parquet"):
    """Append lines of newly landed files to the bronze table, exactly once."""
    lines = landed_lines_stream(spark, landing, fmt)
    query = (bronze_events(lines, rescue=True).writeStream.format("parquet")
             .option("path", os.path.join(warehouse, "maintenance_events_bronze"))
             .option("checkpointLocation", os.path.join(warehouse, "_checkpoints", "bronze"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def merge_new_events(spark: SparkSession, bronze_path: str, warehouse: str) -> DataFrame:
    """Merge bronze rows that are new since the last run into the latest copies of events."""
    path = os.path.join(warehouse, "latest_events")
    order = [F.col(c) for c in COPY_ORDER]

    def merge(batch: DataFrame, number: int) -> None:
        merge_latest(flatten_events(batch), path, "event_id", order, number + 1)

    new = spark.readStream.schema(spark.read.parquet(bronze_path).schema).parquet(bronze_path)
    (new.writeStream.foreachBatch(merge)
     .option("checkpointLocation", os.path.join(warehouse, "_checkpoints", "latest_events"))
     .trigger(availableNow=True).start().awaitTermination())
    return read_buckets(spark, path).select(*CLEAN_COLUMNS)


def maintenance_update(spark: SparkSession, landing: str, warehouse: str,
                       snapshots: DataFrame, fmt: str = "parquet",
                       database: str = "maintenance",
                       outages: DataFrame | None = None) -> DataFrame:
    """Ingest new files, refresh silver and gold, and return (table_name, row_count).

    Daily downtime and its causes are published where ``outages`` are given.
    """
    ingest_bronze(spark, landing, warehouse, fmt)
    bronze_path = os.path.join(warehouse, "maintenance_events_bronze")
    bronze = spark.read.parquet(bronze_path)
    counts = {}

    def put(name: str, df: DataFrame, layer: str) -> DataFrame:
        stored = publish(spark, df, warehouse, name, layer, database)
        counts[name] = stored.count()
        return stored

    model = MaintenanceModel(spark, "", bronze=bronze, snapshots=snapshots)
    model.deduplicated = merge_new_events(spark, bronze_path, warehouse)
    model.clean = expect_or_drop(model.deduplicated, CLEAN_RULES)
    counts["maintenance_events_bronze"] = bronze.count()
    register(spark, bronze_path, "maintenance_events_bronze", "bronze", database)
    model.__dict__["clean"] = put("maintenance_events_clean", model.clean, "silver")
    publish(spark, quarantine_events(model.deduplicated), warehouse, "quarantine_events",
            "silver", database)
    failures = put("failure_events", model.failures, "silver")
    repairs = put("repair_events", model.repairs, "silver")
    stored = MaintenanceModel(spark, "", snapshots=snapshots, bronze=bronze)
    stored.__dict__.update(failures=failures, repairs=repairs)
    for name in ["dim_date", "dim_truck", "dim_site", "dim_failure_type", "dim_vendor",
                 "dim_weather_condition"]:
        stored.__dict__[name] = put(name, getattr(stored, name), "gold")
    for name in ["fact_failure_event", "fact_repair_event", "current_open_failures"]:
        put(name, getattr(stored, name), "gold")
    if outages is not None:
        stored.outages = outages
        publish(spark, dim_downtime_cause(failures, outages), warehouse, "dim_downtime_cause",
                "gold", database)
        publish(spark, stored.fact_truck_downtime, warehouse, "fact_truck_downtime", "gold", database)
    record_rule_counts(spark, model, warehouse)
    rows = [(n, int(counts[n])) for n, _ in MAINTENANCE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def record_rule_counts(spark: SparkSession, model: MaintenanceModel, warehouse: str) -> None:
    """Append this run's rule violation counts, stamped with the run time."""
    counts = rule_violation_counts(model.deduplicated, model.failure_downtime)
    counts.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(
        os.path.join(warehouse, "rule_violation_runs"))


REVENUE_TABLES = ["current_trips", "dim_driver", "dim_customer", "dim_pricing_model",
                  "dim_job", "dim_job_type", "fact_trip", "fact_truck_day", "fact_job"]


def revenue_update(spark: SparkSession, warehouse: str, trip_batches: list[DataFrame],
                   first_batch_number: int, root: str, maintenance: MaintenanceModel,
                   database: str = "revenue") -> DataFrame:
    """Merge new trip batches, rebuild revenue dimensions and facts, report counts.

    Raises when revenue totals disagree across the trip, truck-day and job facts.
    """
    trips_path = os.path.join(warehouse, "current_trips")
    for i, batch in enumerate(trip_batches):
        apply_trip_changes(spark, trips_path, batch, first_batch_number + i)
    trips = read_current_trips(spark, trips_path)
    register(spark, f"{trips_path}/v={current_version(spark, trips_path)}", "current_trips",
             "silver", database)
    model = RevenueModel(spark, root, trips=trips, maintenance=maintenance)
    counts = {"current_trips": trips.count()}
    for name in REVENUE_TABLES[1:]:
        stored = publish(spark, getattr(model, name), warehouse, name, "gold", database)
        model.__dict__[name] = stored
        counts[name] = stored.count()
    check_revenue_totals(model.fact_trip, model.fact_truck_day, model.fact_job)
    return spark.createDataFrame([(n, int(counts[n])) for n in REVENUE_TABLES],
                                 "table_name string, row_count bigint")


def check_revenue_totals(fact_trip: DataFrame, fact_truck_day: DataFrame,
                         fact_job: DataFrame, tolerance: float = 1e-6) -> None:
    """Summed revenue must agree across trips, truck-days and jobs with trips."""
    t = fact_trip.agg(F.sum("trip_revenue")).first()[0] or 0.0
    d = fact_truck_day.agg(F.sum("revenue")).first()[0] or 0.0
    j_trips = fact_trip.filter(F.col("job_sk").isNotNull()).agg(
        F.sum("trip_revenue")).first()[0] or 0.0
    j = fact_job.agg(F.sum("job_revenue")).first()[0] or 0.0
    scale = max(1.0, abs(t))
    if abs(t - d) > tolerance * scale or abs(j_trips - j) > tolerance * scale:
        raise ValueError(f"revenue totals disagree: trips {t}, truck-days {d}, "
                         f"jobs {j} (trips with jobs {j_trips})")
