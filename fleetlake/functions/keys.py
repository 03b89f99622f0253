"""Latest row per key and surrogate key assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.session import checkpoint_root


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` value: the row with the greatest ``order`` tuple.

    Spark limits each task to one row per key before it shuffles (the plan's
    ``WindowGroupLimit``), so a hot key doesn't send all its copies to one
    reducer, and columns that nobody reads later are never shuffled.  NULL keys
    form one group.  Keys come first; the other columns keep their order.
    """
    payload = [c for c in df.columns if c not in keys]
    newest = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order])
    return (df.withColumn("_age", F.row_number().over(newest)).filter("_age = 1")
            .select(*keys, *payload))


def small_dimension_keys(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n in ``order`` for a small dimension (one partition).

    Use only where the row count is bounded by a category list (failure
    types, weather conditions, vendors, sites); large dimensions use
    :func:`surrogate_keys`.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n (long) in ``order`` without pulling the data into one partition.

    The rows are range-partitioned and sorted, pinned with a reliable
    checkpoint (so the partitioning seen when counting is the one numbered),
    counted per partition, and numbered as partition offset plus position.
    Only one row per partition reaches the small offset table.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
    return numbered.select((F.coalesce(F.col("_offset"), F.lit(0)) + pos + 1).alias(name),
                           *df.columns)


def surrogate_keys(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Integer surrogate keys 1..n in ``order``, numbered by :func:`number_rows`."""
    return number_rows(df, order, name).withColumn(name, F.col(name).cast("int"))
