"""Incremental merges: the current-trips table and the type 2 truck history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.functions.keys import latest_per_key, surrogate_keys
from fleetlake.operators.dimensions import DIM_TRUCK_COLUMNS, truck_versions
from fleetlake.operators.revenue import current_trips
from fleetlake.plans.versioned import current_version, read_version, write_version
from fleetlake.schemas import TRACKED_TRUCK_ATTRIBUTES


def apply_trip_changes(spark: SparkSession, table_path: str, batch: DataFrame,
                       batch_number: int) -> bool:
    """Merge change-feed batch ``batch_number`` (1, 2, ...) into the current-trips table.

    The latest ``updated_at`` per trip wins, so merging is idempotent and
    order-insensitive within a batch.  Returns False when the batch was
    already applied.
    """
    version = current_version(spark, table_path)
    if batch_number <= version:
        return False
    if batch_number != version + 1:
        raise ValueError(f"batch {batch_number} follows version {version}")
    stored = read_version(spark, table_path, version)
    merged_input = batch if stored is None else stored.unionByName(batch.select(*stored.columns))
    write_version(current_trips(merged_input), table_path, batch_number)
    return True


def read_current_trips(spark: SparkSession, table_path: str) -> DataFrame:
    return read_version(spark, table_path)


def open_ends(extracts: DataFrame) -> DataFrame:
    """What later extracts can depend on: of each truck, two extracts at most.

    They are the last day's, which another one of that day may replace, and the one that opened
    the version valid before that day.
    """
    dated = extracts.filter("truck_id IS NOT NULL").withColumn("_day", F.to_date("extracted_at"))
    last = dated.groupBy("truck_id").agg(F.max("_day").alias("_last"))
    dated = dated.join(last, "truck_id")
    final = latest_per_key(dated.filter("_day = _last"), ["truck_id"],
                           [F.col("extracted_at"), F.col("snapshot_id")])
    earlier = truck_versions(dated.filter("_day < _last")).filter("is_current").withColumns({
        "extracted_at": F.col("effective_start_date").cast("timestamp"),
        "snapshot_id": F.lit(None).cast(extracts.schema["snapshot_id"].dataType)})
    return final.select(extracts.columns).unionByName(earlier.select(extracts.columns))


def merge_truck_snapshots(spark: SparkSession, dim_path: str, ends_path: str,
                          batch: DataFrame, batch_number: int) -> bool:
    """Merge a batch of master extracts into the stored type 2 truck dimension.

    Batches come in order of ``extracted_at``.  ``ends_path`` keeps what the next batch can depend on, so
    no earlier extract is read again.  Trucks absent from the batch and closed versions keep their
    rows; keys stay with (truck, start date), and new versions get keys above the current maximum.
    """
    version = current_version(spark, dim_path)
    if batch_number <= version:
        return False
    if batch_number != version + 1:
        raise ValueError(f"batch {batch_number} follows version {version}")
    columns = ["truck_id", "extracted_at", "snapshot_id", *TRACKED_TRUCK_ATTRIBUTES]
    batch = batch.filter("truck_id IS NOT NULL").select(columns)
    touched = batch.select("truck_id").distinct()
    stored = read_version(spark, dim_path, version)
    ends = read_version(spark, ends_path, version)
    extracts = batch if ends is None else batch.unionByName(ends.join(touched, "truck_id", "left_semi"))
    after = open_ends(extracts)
    write_version(after if ends is None else after.unionByName(
        ends.join(touched, "truck_id", "left_anti")), ends_path, batch_number)
    rebuilt = truck_versions(extracts)
    if stored is None:
        merged = surrogate_keys(rebuilt, [F.col("truck_id"), F.col("effective_start_date")],
                                "truck_sk").select(*DIM_TRUCK_COLUMNS)
    else:
        first = rebuilt.groupBy("truck_id").agg(F.min("effective_start_date").alias("_first"))
        untouched = stored.join(first, "truck_id", "left").filter(
            F.col("_first").isNull() | (F.col("effective_start_date") < F.col("_first")))
        old_keys = stored.select("truck_id", "effective_start_date",
                                 F.col("truck_sk").alias("_old_sk"))
        keyed = rebuilt.join(old_keys, ["truck_id", "effective_start_date"], "left")
        base = stored.agg(F.coalesce(F.max("truck_sk"), F.lit(0)).alias("_base"))
        fresh = surrogate_keys(keyed.filter(F.col("_old_sk").isNull()).drop("_old_sk"),
                               [F.col("truck_id"), F.col("effective_start_date")], "_new_sk")
        fresh = fresh.crossJoin(base).select(
            (F.col("_new_sk") + F.col("_base")).cast("int").alias("truck_sk"),
            *[c for c in DIM_TRUCK_COLUMNS if c != "truck_sk"])
        kept = keyed.filter(F.col("_old_sk").isNotNull()).select(
            F.col("_old_sk").alias("truck_sk"),
            *[c for c in DIM_TRUCK_COLUMNS if c != "truck_sk"])
        merged = untouched.select(*DIM_TRUCK_COLUMNS).unionByName(kept).unionByName(fresh)
    write_version(merged, dim_path, batch_number)
    return True
