"""Silver layer: clean, deduplicated events and the failure and repair splits.

``events_clean`` parses timestamps, flattens the producer, truck, location and
weather structs into ``<struct>_<field>`` columns, keeps the latest delivered
copy of each event and applies the clean drop rules.  ``failure_events`` and
``repair_events`` split the clean events by exact ``event_type`` and flatten
their payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlake.functions.keys import latest_per_key
from fleetlake.functions.quality import (CLEAN_RULES, FAILURE_RULES, REPAIR_RULES,
                                         expect_or_drop)
from fleetlake.functions.timestamps import parse_event_time
from fleetlake.schemas import (CLEAN_COLUMNS, FAILURE_COLUMNS, LOCATION, PRODUCER,
                               REPAIR_COLUMNS, SENSOR_COLUMNS, TRUCK, WEATHER)

# Order of copies of one event: the later-landed copy is current; within one
# landing, the later file and then the later line win.
COPY_ORDER = ["_ingestion_timestamp", "_source_file", "_line_no"]


def flatten_events(bronze: DataFrame) -> DataFrame:
    """Parse ``event_timestamp`` and flatten the four descriptive structs (one select)."""
    cols = [F.col("event_id"), F.col("event_type"), F.col("event_version"),
            parse_event_time("event_timestamp").alias("event_timestamp")]
    cols += [F.col(f"producer.{n}").alias(f"producer_{n}") for n in PRODUCER.names]
    cols += [F.col(f"truck.{n}").alias("truck_id" if n == "truck_id" else f"truck_{n}")
             for n in TRUCK.names]
    cols += [F.col(f"location.{n}").alias(f"location_{n}") for n in LOCATION.names]
    cols += [F.col(f"weather.{n}").alias(f"weather_{n}") for n in WEATHER.names]
    cols += [F.col(c) for c in ["failure", "repair", "service", "notes", "tags",
                                "_ingestion_timestamp", "_source_file", "_rescued_data"]]
    line_no = F.col("_line_no") if "_line_no" in bronze.columns else F.lit(None).cast("int")
    return bronze.select(*cols, line_no.alias("_line_no"))


def events_deduplicated(bronze: DataFrame) -> DataFrame:
    """Latest copy per ``event_id`` (all NULL ids form one row), before any rule."""
    flat = flatten_events(bronze)
    latest = latest_per_key(flat, ["event_id"], [F.col(c) for c in COPY_ORDER])
    return latest.select(*CLEAN_COLUMNS)


def events_clean(bronze: DataFrame) -> DataFrame:
    """Deduplicated events that pass the clean drop rules (39 columns)."""
    return expect_or_drop(events_deduplicated(bronze), CLEAN_RULES)


def failures_unchecked(clean: DataFrame) -> DataFrame:
    """Clean rows of type exactly ``FAILURE`` with the failure payload flattened."""
    f = "failure"
    sensors = f"{f}.diagnostics.sensor_readings"
    flat = clean.filter(F.col("event_type") == "FAILURE").select(
        *[F.col(c) for c in FAILURE_COLUMNS[:2]],
        *[F.col(c) for c in FAILURE_COLUMNS[2:19]],
        F.col(f"{f}.failure_id").alias("failure_id"),
        parse_event_time(F.col(f"{f}.failure_timestamp")).alias("failure_timestamp"),
        F.col(f"{f}.failure_type").alias("failure_type"),
        F.col(f"{f}.failure_code").alias("failure_code"),
        F.col(f"{f}.severity").alias("severity"),
        F.col(f"{f}.symptoms").alias("symptoms"),
        F.col(f"{f}.diagnostics.fault_codes").alias("fault_codes"),
        *[F.col(f"{sensors}.{s}").alias(s) for s in SENSOR_COLUMNS],
        *[F.col(c) for c in ["weather_condition", "weather_temperature_f",
                             "weather_humidity_pct", "weather_wind_mph",
                             "weather_visibility_miles", "weather_severity_level",
                             "_ingestion_timestamp", "_source_file"]],
    )
    return flat.select(*FAILURE_COLUMNS)


def failure_events(clean: DataFrame) -> DataFrame:
    """The silver failure table: failures with failure details (40 columns)."""
    return expect_or_drop(failures_unchecked(clean), FAILURE_RULES)


def repairs_unchecked(clean: DataFrame) -> DataFrame:
    """Clean rows of type exactly ``REPAIR`` with repair and service flattened."""
    r = "repair"
    flat = clean.filter(F.col("event_type") == "REPAIR").select(
        *[F.col(c) for c in REPAIR_COLUMNS[:12]],
        F.col(f"{r}.repair_id").alias("repair_id"),
        F.col(f"{r}.addresses_failure_id").alias("addresses_failure_id"),
        F.col(f"{r}.repair_status").alias("repair_status"),
        F.col(f"{r}.repair_category").alias("repair_category"),
        F.col(f"{r}.labor_hours").alias("labor_hours"),
        parse_event_time(F.col(f"{r}.repair_start_timestamp")).alias("repair_start_timestamp"),
        parse_event_time(F.col(f"{r}.repair_end_timestamp")).alias("repair_end_timestamp"),
        F.col("service.vendor_id").alias("vendor_id"),
        F.col("service.vendor_name").alias("vendor_name"),
        F.col("service.technicians").alias("technicians"),
        F.col("service.parts_used").alias("parts_used"),
        F.col("_ingestion_timestamp"), F.col("_source_file"),
    )
    return flat.select(*REPAIR_COLUMNS)


def repair_events(clean: DataFrame) -> DataFrame:
    """The silver repair table: repairs with repair details (25 columns)."""
    return expect_or_drop(repairs_unchecked(clean), REPAIR_RULES)
