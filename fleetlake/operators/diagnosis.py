"""Explanations: circumstances that go with a failure type, and changes between event deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from fleetlake.functions.json import is_json_object, with_columns_once
from fleetlake.functions.ordered import previous_max
from fleetlake.schemas import EVENT_SCHEMA
from fleetlake.sources.events import bronze_events, parse_event_json


def last_repair_vendor(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """(value, failure_type): who last finished a repair of the truck before each failure."""
    ended = (repairs.filter(F.col("truck_id").isNotNull() & F.col("repair_end_timestamp").isNotNull())
             .select("truck_id", F.col("repair_end_timestamp").alias("at"), F.lit(1).alias("kind"),
                     F.struct(F.col("repair_end_timestamp").alias("at"), "event_id", "vendor_id")
                     .alias("repair")))
    failed = (failures.filter(F.col("truck_id").isNotNull() & F.col("failure_timestamp").isNotNull())
              .select("truck_id", F.col("failure_timestamp").alias("at"), F.lit(0).alias("kind"),
                      "failure_type"))
    # At equal times failures come first, so a repair counts only if it ended before the failure.
    ordered = previous_max(ended.unionByName(failed, allowMissingColumns=True), ["truck_id"], "at",
                           ["kind"], "repair", "last_repair")
    return ordered.filter("kind = 0").select(F.col("last_repair.vendor_id").alias("value"),
                                             "failure_type")


def root_cause_candidates(failures: DataFrame, repairs: DataFrame) -> DataFrame:
    """How much more often a failure type occurs under a circumstance than its share explains.

    A ``lift`` above 1 marks a candidate.  Failures are first counted per factor, value and type;
    the totals are taken over those few counts.
    """
    typed = failures.filter(F.col("failure_type").isNotNull())
    circumstances = {
        "weather_condition": F.col("weather_condition"),
        "site": F.col("location_site_id"),
        "truck_model": F.concat("truck_make", F.lit(" "), "truck_model"),
    }
    factors = typed.select("failure_type", F.inline(F.array(*[
        F.struct(F.lit(name).alias("factor"), value.alias("value"))
        for name, value in circumstances.items()])))
    factors = factors.unionByName(
        last_repair_vendor(typed, repairs).withColumn("factor", F.lit("last_vendor")))
    counts = (factors.filter(F.col("value").isNotNull())
              .groupBy("factor", "value", "failure_type")
              .agg(F.count(F.lit(1)).alias("failures")))

    def total(*keys: str) -> Column:
        return F.sum("failures").over(Window.partitionBy("factor", *keys))

    expected = total("value") * total("failure_type") / total()
    return (counts.withColumn("expected", expected)
            .withColumn("lift", F.col("failures") / F.col("expected")))


def leaf_fields(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of all fields that are not objects themselves; lists count as one field."""
    paths = []
    for field in schema.fields:
        path = prefix + field.name
        inner = isinstance(field.dataType, T.StructType)
        paths += leaf_fields(field.dataType, path + ".") if inner else [path]
    return paths


def as_json(value: Column) -> Column:
    """The JSON text of one value of any type, NULL for NULL."""
    return F.when(value.isNotNull(), F.regexp_extract(
        F.to_json(F.struct(value.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1))


def event_revisions(lines: DataFrame) -> DataFrame:
    """What each later delivery of an event changed, one row per changed field.

    Only events delivered more than once are compared, so the texts of all others are not
    shuffled.
    """
    repeated = (bronze_events(lines, rescue=False).filter(F.col("event_id").isNotNull())
                .groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").select("event_id"))
    parsed = with_columns_once(lines, event=F.when(is_json_object(F.col("value")),
                                                   parse_event_json(F.col("value"))))
    paths = leaf_fields(EVENT_SCHEMA)
    copies = parsed.select(
        F.col("event.event_id").alias("event_id"), "landed_at", "source_file", "line_no", "line_id",
        F.array(*[as_json(F.col(f"event.{path}")) for path in paths]).alias("new"))
    order = Window.partitionBy("event_id").orderBy("landed_at", "source_file", "line_no", "line_id")
    compared = (copies.join(repeated, "event_id", "left_semi")
                .withColumn("revision", F.row_number().over(order))
                .withColumn("old", F.lag("new").over(order)).filter("revision > 1"))
    fields = F.arrays_zip(F.array(*[F.lit(p) for p in paths]).alias("field_path"),
                          F.col("old").alias("old_value"), F.col("new").alias("new_value"))
    changes = compared.select("event_id", "revision", "landed_at", F.inline(fields))
    return (changes.toDF("event_id", "revision", "changed_at", "field_path", "old_value",
                         "new_value")
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("event_id", "revision", "field_path", "old_value", "new_value", "changed_at"))
