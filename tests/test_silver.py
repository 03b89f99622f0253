"""Bronze parsing, rescue, deduplication, rules and the silver splits on built rows."""

import json

from pyspark.sql import functions as F, types as T

from fleetlake.functions.json import rescue_parts
from fleetlake.functions.quality import CLEAN_RULES, violation_counts
from fleetlake.operators import audits, facts, silver
from fleetlake.schemas import EVENT_SCHEMA
from fleetlake.sources.events import bronze_events
from tests.helpers import at, event, failure, lines_frame, repair, service


def build(spark):
    rows = [
        (event("e1", failure=failure("f1", severity="LOW")), at(1, 9), "b1"),
        (event("e1", failure=failure("f1", severity="HIGH")), at(2, 9), "b2"),
        (event("e2", "REPAIR", "2026-01-02T02:00:00Z",
               repair=repair("r1", "f1", "2026-01-01T20:00:00Z", "2026-01-02T02:00:00Z"),
               service=service(parts=[{"part_id": "P1", "part_name": "pad", "quantity": 2,
                                       "unit_cost": 10.0},
                                      {"part_id": "P2", "part_name": "pin", "quantity": 1,
                                       "unit_cost": 5.5}])), at(2, 3), "b1"),
        (event("e3", failure=failure("f2", ts="2026-01-03T00:00:00Z"),
               ts="2026-01-03T00:00:00Z"), at(3, 1), "b1"),
        (event("e5", truck="T2", failure=failure("f3", "TIRE", "2026-01-01T12:00:00Z")),
         at(1, 13), "b1"),
        (event("e6", truck=None, failure=failure("f4")), at(1, 13), "b1"),
        (event("e7", ts="nope", failure=failure("f5")), at(1, 13), "b1"),
        (event("e8"), at(1, 13), "b1"),
        (event("e9", "Failure", failure=failure("f9")), at(1, 13), "b1"),
        ('{"event_id": "x-1", "event_id": "e10", "event_type": "REPAIR"', at(1, 14), "b1"),
        (event("e11", failure=failure("f11"), shift="night"), at(1, 14), "b1"),
        (None, at(1, 14), "b1"),
    ]
    return lines_frame(spark, rows)


def test_bronze_keeps_every_line_and_rescues(spark):
    bronze = bronze_events(build(spark), rescue=True)
    assert bronze.count() == 12
    rescued = {r["event_id"]: r["_rescued_data"] for r in bronze.collect()}
    assert json.loads(rescued["e11"]) == {"shift": "night"}
    broken = bronze.filter(F.col("event_id").isNull() & F.col("_rescued_data").isNotNull())
    assert broken.count() == 1
    assert bronze.filter(F.col("_line_no") == 12).first()["_rescued_data"] is None


def test_repeated_key_takes_last_value_and_is_rescued_whole(spark):
    # Made-up line whose event_id key is sent twice.
    text = '{"event_id": "x-1", "event_id": "e10", "event_type": "REPAIR"}'
    row = bronze_events(lines_frame(spark, [(text, at(1), "b")]), rescue=True).first()
    assert row["event_id"] == "e10" and row["_rescued_data"] == text


def test_type_mismatch_is_rescued_with_siblings_kept(spark):
    e = event("m1", failure=failure("fm"))
    e["truck"]["year"] = "2022"
    # Made-up part line with a fractional quantity.
    e["service"] = {"vendor_id": "V", "vendor_name": "N", "technicians": [
        {"technician_id": "T", "name": "Nm", "role": "Lead"}],
        "parts_used": [{"part_id": "P", "part_name": "n", "quantity": 1.5, "unit_cost": 2.0}]}
    row = bronze_events(lines_frame(spark, [(e, at(1), "b")]), rescue=True).first()
    assert row["truck"]["year"] is None and row["truck"]["make"] == "M"
    assert row["service"]["parts_used"][0]["quantity"] is None
    assert json.loads(row["_rescued_data"]) == {
        "truck.year": "2022", "service.technicians[0].role": "Lead",
        "service.parts_used[0].quantity": 1.5}


def test_latest_copy_wins_and_rules_drop(spark):
    bronze = bronze_events(build(spark))
    clean = silver.events_clean(bronze)
    ids = sorted(r["event_id"] for r in clean.collect())
    assert ids == ["e1", "e11", "e2", "e3", "e5", "e8", "e9"]
    assert clean.filter("event_id = 'e1'").first()["failure"]["severity"] == "HIGH"
    failures = silver.failure_events(clean)
    assert sorted(r["failure_id"] for r in failures.collect()) == ["f1", "f11", "f2", "f3"]
    repairs = silver.repair_events(clean)
    assert [r["repair_id"] for r in repairs.collect()] == ["r1"]


def test_rule_counts_and_quarantine_law(spark):
    dedup = silver.events_deduplicated(bronze_events(build(spark)))
    counts = {r["rule"]: r["violations"] for r in
              violation_counts(dedup, CLEAN_RULES, "clean").collect()}
    assert counts["valid_truck_id"] == 2  # e6 and the all-null row
    assert counts["valid_event_timestamp"] == 2  # e7 and the all-null row
    # e8, and the all-NULL row whose NULL event_type makes the predicate NULL.
    assert counts["failure_has_data"] == 2
    q = audits.quarantine_events(dedup)
    kept = silver.events_clean(bronze_events(build(spark))).count()
    assert kept + q.filter("stage = 'clean'").count() == dedup.count()
    rules = {r["event_id"]: r["broken_rules"] for r in q.filter("stage = 'clean'").collect()}
    assert rules["e6"] == ["valid_truck_id"]


def test_repair_cost_duration_and_open_failures(spark):
    clean = silver.events_clean(bronze_events(build(spark)))
    failures, repairs = silver.failure_events(clean), silver.repair_events(clean)
    r = repairs.select(facts.parts_cost(F.col("parts_used")).alias("c"),
                       facts.duration_hours(F.col("repair_start_timestamp"),
                                            F.col("repair_end_timestamp")).alias("h")).first()
    assert abs(r["c"] - 25.5) < 1e-9 and r["h"] == 6.0
    open_ids = sorted(x["failure_id"] for x in
                      facts.current_open_failures(failures, repairs).collect())
    assert open_ids == ["f11", "f2", "f3"]


def test_parts_cost_null_when_no_part_counts(spark):
    df = spark.createDataFrame(
        [([("P", "n", None, 2.0)],), ([],), (None,)],
        "parts array<struct<part_id:string,part_name:string,quantity:int,unit_cost:double>>")
    assert [r[0] for r in df.select(facts.parts_cost(F.col("parts"))).collect()] == [
        None, None, None]


def test_each_part_of_a_line_is_taken_apart_once(spark):
    def nested(kind):
        inside = getattr(kind, "fields", None) or [kind] * isinstance(kind, T.ArrayType)
        return bool(inside) + sum(nested(getattr(i, "dataType", None) or i.elementType) for i in inside)

    found = str(rescue_parts(F.col("value"), F.col("event"), EVENT_SCHEMA, F.col("members")))
    assert found.count("try_variant_get") == nested(EVENT_SCHEMA) - 1
