"""Audits of landed events and stored tables: rules, quarantine, references, contract.

These re-aim single-record checks as table operators: each returns counts or
the offending rows, computed in one distributed pass where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.functions.json import (is_json_object, rescue_parts, top_level_members,
                                     with_columns_once)
from fleetlake.functions.quality import (CLEAN_RULES, DOWNTIME_RULES, FAILURE_RULES,
                                         REPAIR_RULES, quarantine, violation_counts)
from fleetlake.functions.timestamps import hours_between, parse_event_time
from fleetlake.operators import silver
from fleetlake.schemas import (EVENT_SCHEMA, EVENT_TYPES, FAILURE_TYPES, REPAIR_STATUSES,
                               REQUIRED_STRUCTS, REQUIRED_TOP_LEVEL, SEVERITIES, TYPE_SENSOR,
                               WEATHER_CONDITIONS)
from fleetlake.sources.events import parse_event_json

WHOLE_LINE = "<whole line>"


def rule_violation_counts(deduplicated: DataFrame, downtime: DataFrame) -> DataFrame:
    """Violations of all sixteen rules, each on the rows its dataset guards."""
    kept = _kept_clean(deduplicated)
    return (violation_counts(deduplicated, CLEAN_RULES, "clean")
            .unionByName(violation_counts(silver.failures_unchecked(kept), FAILURE_RULES,
                                          "failures"))
            .unionByName(violation_counts(silver.repairs_unchecked(kept), REPAIR_RULES,
                                          "repairs"))
            .unionByName(violation_counts(downtime, DOWNTIME_RULES, "downtime")))


def _kept_clean(deduplicated: DataFrame) -> DataFrame:
    from fleetlake.functions.quality import expect_or_drop
    return expect_or_drop(deduplicated, CLEAN_RULES)


def quarantine_events(deduplicated: DataFrame) -> DataFrame:
    """Rows removed by drop rules at each stage, with the rules they broke."""
    kept = _kept_clean(deduplicated)
    cols = ["stage", "event_id", "event_type", "broken_rules", "_source_file",
            "_ingestion_timestamp"]
    clean_q = quarantine(deduplicated, CLEAN_RULES, "clean").select(*cols)
    fail_q = quarantine(silver.failures_unchecked(kept).withColumn("event_type",
                                                                   F.lit("FAILURE")),
                        FAILURE_RULES, "failures").select(*cols)
    rep_q = quarantine(silver.repairs_unchecked(kept).withColumn("event_type",
                                                                 F.lit("REPAIR")),
                       REPAIR_RULES, "repairs").select(*cols)
    return clean_q.unionByName(fail_q).unionByName(rep_q)


def rescued_field_counts(lines: DataFrame) -> DataFrame:
    """Per rescued field path ([] for positions): lines carrying it, first and last landing."""
    once = with_columns_once(
        lines.select("landed_at", "value"),
        _e=F.when(is_json_object(F.col("value")), parse_event_json(F.col("value"))),
        _m=top_level_members(F.col("value")))
    parsed = with_columns_once(once, r=rescue_parts(F.col("value"), F.col("_e"), EVENT_SCHEMA, F.col("_m")))
    paths = F.when(F.col("r.whole"), F.array(F.lit(WHOLE_LINE))).otherwise(
        F.array_distinct(F.transform(
            F.col("r.entries"), lambda e: F.regexp_replace(e["path"], r"\[\d+\]", "[]"))))
    exploded = parsed.select("landed_at", F.explode(paths).alias("field_path"))
    return exploded.groupBy("field_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


def _event_header(lines: DataFrame) -> DataFrame:
    """Lines with ``is_object``, ``event_id`` and ``event_timestamp`` text (last key wins)."""
    obj = is_json_object(F.col("value"))
    head = F.from_json("value", "event_id string, event_type string, event_timestamp string")
    return lines.withColumn("is_object", obj).withColumn("_h", F.when(obj, head))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Events delivered more than once: copies, distinct texts, landing span and files."""
    h = _event_header(lines).filter(F.col("_h.event_id").isNotNull())
    g = h.groupBy(F.col("_h.event_id").alias("event_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct("value").cast("bigint").alias("distinct_texts"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("source_file").cast("bigint").alias("files"))
    return g.filter(F.col("copies") >= 2)


def ingestion_latency(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per landing day: lines, lines with a valid event time, late lines and lag stats."""
    h = _event_header(lines)
    ts = parse_event_time(F.col("_h.event_timestamp"))
    lag = F.when(F.col("is_object"), hours_between(F.col("landed_at"), ts))
    g = h.select(F.to_date("landed_at").alias("landed_date"), lag.alias("lag")).groupBy(
        "landed_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count("lag").cast("bigint").alias("timed_lines"),
        F.count_if(F.col("lag") > late_hours).cast("bigint").alias("late_lines"),
        F.avg("lag").alias("avg_lag_hours"),
        F.max("lag").alias("max_lag_hours"))
    return g


def orphan_repairs(repairs: DataFrame, failures: DataFrame) -> DataFrame:
    """Repairs naming no failure or a failure id that no failure event carries."""
    cols = ["event_id", "repair_id", "addresses_failure_id", "truck_id",
            "repair_start_timestamp", "vendor_id"]
    no_id = repairs.filter(F.col("addresses_failure_id").isNull()).select(
        *cols, F.lit("no_failure_id").alias("reason"))
    known = failures.select(F.col("failure_id").alias("_fid")).filter(F.col("_fid").isNotNull())
    unknown = (repairs.filter(F.col("addresses_failure_id").isNotNull())
               .join(known, F.col("addresses_failure_id") == F.col("_fid"), "left_anti")
               .select(*cols, F.lit("unknown_failure").alias("reason")))
    return no_id.unionByName(unknown)


def audit_references(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Values of child columns missing from their parent columns, per check.

    ``checks`` holds ``(name, child, child_column, parent, parent_column)``.
    Child values are counted per row first, then anti-joined against the
    distinct parent values, so each check is one aggregation and one join.
    """
    out = None
    for name, child, ccol, parent, pcol in checks:
        counted = (child.filter(F.col(ccol).isNotNull())
                   .groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("rows")))
        keys = parent.select(F.col(pcol).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
        missing = (counted.join(keys, counted["_v"] == keys["_p"], "left_anti")
                   .select(F.lit(name).alias("check_name"),
                           F.col("_v").cast("string").alias("missing_value"),
                           F.col("rows").cast("bigint")))
        out = missing if out is None else out.unionByName(missing)
    return out


def _contract_checks(e: Column) -> list[tuple[str, Column]]:
    checks = []
    for name in REQUIRED_TOP_LEVEL:
        checks.append((f"required:{name}", e[name].isNull()))
    for struct, fields in REQUIRED_STRUCTS.items():
        checks.append((f"required:{struct}", e[struct].isNull()))
        for f in fields:
            checks.append((f"required:{struct}.{f}",
                           e[struct].isNotNull() & e[struct][f].isNull()))

    def enum(path: Column, values: list[str]) -> Column:
        return path.isNotNull() & ~path.isin(*values)

    checks += [
        ("enum:event_type", enum(e["event_type"], EVENT_TYPES)),
        ("enum:failure.failure_type", enum(e["failure"]["failure_type"], FAILURE_TYPES)),
        ("enum:failure.severity", enum(e["failure"]["severity"], SEVERITIES)),
        ("enum:weather.condition", enum(e["weather"]["condition"], WEATHER_CONDITIONS)),
        ("enum:repair.repair_status", enum(e["repair"]["repair_status"], REPAIR_STATUSES)),
    ]
    sensors = e["failure"]["diagnostics"]["sensor_readings"]
    lacking = None
    for ftype, sensor in TYPE_SENSOR.items():
        c = (e["failure"]["failure_type"] == ftype) & sensors[sensor].isNull()
        lacking = c if lacking is None else (lacking | c)
    checks.append(("type_sensor", lacking))
    checks.append(("type_payload",
                   ((e["event_type"] == "FAILURE") & e["failure"].isNull())
                   | ((e["event_type"] == "REPAIR") & e["repair"].isNull())))
    return checks


def audit_event_contract(lines: DataFrame) -> DataFrame:
    """Violations per contract check over every landed line, zeros included."""
    obj = is_json_object(F.col("value"))
    e = F.col("_e")
    parsed = lines.select(obj.alias("_obj"), F.when(obj, parse_event_json(F.col("value")))
                          .alias("_e"))
    checks = _contract_checks(e)
    aggs = [F.count_if(~F.col("_obj")).alias("_c0")] + [
        F.count_if(F.col("_obj") & F.coalesce(c, F.lit(False))).alias(f"_c{i + 1}")
        for i, (_, c) in enumerate(checks)]
    names = ["unparseable"] + [n for n, _ in checks]
    counted = parsed.agg(*aggs)
    stack = ", ".join(f"'{n}', _c{i}" for i, n in enumerate(names))
    return counted.selectExpr(f"stack({len(names)}, {stack}) AS (check_name, violations)") \
                  .select("check_name", F.col("violations").cast("bigint"))
