"""Latest rows by key in hash buckets, of which a merge rewrites only those it touches.

The table is versioned like others, but a version holds only the buckets that its batch
changed; the current state of a bucket is in the newest committed version that has it.  Readers
list committed versions, so they see a merge as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlake.functions.keys import latest_per_key
from fleetlake.plans.versioned import committed_versions, list_names

BUCKETS = 64


def bucket_paths(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """Where the current rows of each bucket are, as of the versions before ``before``."""
    found = {}
    for version in committed_versions(spark, path):
        if before is None or version < before:
            folder = f"{path}/v={version}"
            found |= {int(name[7:]): f"{folder}/{name}" for name in list_names(spark, folder)
                      if name.startswith("bucket=")}
    return found


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows, or None before the first merge."""
    paths = bucket_paths(spark, path)
    return spark.read.parquet(*paths.values()) if paths else None


def merge_latest(batch: DataFrame, path: str, key: str, order: list[Column], version: int,
                 buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the table, so that each key keeps its row with the greatest ``order``.

    Merging a version again after a stop replaces what it had written; a version that is already
    committed is left alone.  Rows without a key are one row.
    """
    spark = batch.sparkSession
    if version in committed_versions(spark, path):
        return
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = {r[0] for r in batch.select(bucket).distinct().collect()}
    held = [place for b, place in bucket_paths(spark, path, version).items() if b in touched]
    rows = latest_per_key(batch, [key], order).select(batch.columns)
    if held:
        rows = latest_per_key(spark.read.schema(batch.schema).parquet(*held).unionByName(rows), [key],
                              order).select(batch.columns)
    (rows.withColumn("bucket", bucket).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/v={version}"))
