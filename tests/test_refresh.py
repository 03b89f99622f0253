"""Refreshes in parts against full builds, and what readers see meanwhile."""

import datetime as dt
import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetlake.operators.dimensions import dim_truck
from fleetlake.operators.silver import failure_events
from fleetlake.plans import models
from fleetlake.plans.buckets import bucket_paths, merge_latest, read_buckets
from fleetlake.plans.maintenance import MaintenanceModel
from fleetlake.plans.refresh import ingest_bronze, maintenance_update, merge_new_events, publish
from fleetlake.plans.upserts import merge_truck_snapshots
from fleetlake.plans.versioned import read_version
from fleetlake.sources.tables import read_table
from helpers import event, failure


def rows(frame, *drop):
    return sorted((str(r.asDict()) for r in frame.drop(*drop).collect()))


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path, order = str(tmp_path / "latest"), [F.col("at")]
    frame = lambda *made: spark.createDataFrame(made, "key string, at int, value string")
    assert read_buckets(spark, path) is None
    merge_latest(frame(*[(f"k{n}", 1, "first") for n in range(50)], (None, 1, "none")), path, "key", order, 1)
    before = bucket_paths(spark, path)
    merge_latest(frame(("k1", 2, "new"), ("k2", 0, "late"), ("new", 1, "x")), path, "key", order, 2)
    merge_latest(frame(("k1", 9, "ignored")), path, "key", order, 2)
    after = bucket_paths(spark, path)
    assert 1 <= sum(before.get(b) != place for b, place in after.items()) <= 3
    found = {r.key: r.value for r in read_buckets(spark, path).collect()}
    assert found == {f"k{n}": "first" for n in range(50)} | {"k1": "new", "new": "x", None: "none"}


def test_a_table_that_is_read_survives_its_replacement(spark, tmp_path):
    publish(spark, spark.range(3), str(tmp_path), "switched", "gold", "replaced")
    reader = spark.table("replaced.switched")
    publish(spark, spark.range(5), str(tmp_path), "switched", "gold", "replaced")
    assert reader.count() == 3 and spark.table("replaced.switched").count() == 5


@pytest.mark.parametrize("cuts", [["2026-01-10 12:00:00", "2026-02-03 08:30:00"], ["2026-02-20 00:00:00"]])
def test_truck_history_in_parts_equals_a_full_build(spark, odd_dir, tmp_path, cuts):
    extracts = read_table(spark, odd_dir, "truck_snapshots")
    # Made up: a change that another extract of the same day takes back, on both sides of a cut.
    day = [dt.datetime.fromisoformat(cuts[0]) + dt.timedelta(hours=h) for h in (-300, -1, 1, 200)]
    more = extracts.limit(1).withColumn("truck_id", F.lit("back")).withColumn("n", F.explode(F.sequence(
        F.lit(0), F.lit(3)))).withColumns({
            "extracted_at": F.get(F.array(*map(F.lit, day)), "n").cast(extracts.schema["extracted_at"].dataType),
            "status": F.when(F.col("n") == 1, "IN_SHOP").otherwise("IN_SERVICE"),
            "snapshot_id": -F.col("n").cast("long")}).drop("n")
    extracts = extracts.unionByName(more).cache()
    keys, dim, ends = {}, str(tmp_path / "dim"), str(tmp_path / "ends")
    for n, (start, end) in enumerate(zip(["2000-01-01", *cuts], [*cuts, "2100-01-01"]), 1):
        part = extracts.filter(F.col("extracted_at").between(start, end) & (F.col("extracted_at") < end))
        assert merge_truck_snapshots(spark, dim, ends, part, n)
        assert not merge_truck_snapshots(spark, dim, ends, part, n)
        now = {(r.truck_id, r.effective_start_date): r.truck_sk for r in read_version(spark, dim).collect()}
        assert len(set(now.values())) == len(now)
        assert all(now[k] == keys[k] for k in now.keys() & keys.keys())
        keys = now
    assert rows(read_version(spark, dim), "truck_sk") == rows(dim_truck(extracts), "truck_sk")


def test_maintenance_refreshed_in_parts_equals_a_full_build(spark, odd_dir, tmp_path):
    lines, outages = (read_table(spark, odd_dir, t) for t in ("event_lines", "outages"))
    landing, warehouse, cut = str(tmp_path / "landing"), str(tmp_path / "tables"), "2026-02-10"
    for part in (lines.filter(F.col("landed_at") < cut), lines.filter(F.col("landed_at") >= cut)):
        part.write.mode("append").parquet(landing)
        counts = maintenance_update(spark, landing, warehouse, read_table(spark, odd_dir, "truck_snapshots"),
                                    database="refreshed", outages=outages)
    whole = MaintenanceModel(spark, odd_dir, rescue=True)
    for name, wanted in (("maintenance_events_clean", whole.clean), ("failure_events", whole.failures),
                         ("fact_truck_downtime", whole.fact_truck_downtime.select("truck_id", "downtime_date", "cause"))):
        assert rows(spark.table(f"refreshed.{name}").select(wanted.columns)) == rows(wanted)
    assert {r.table_name: r.row_count for r in counts.collect()}["repair_events"] == whole.repairs.count()


def test_text_files_are_read_in_line_order(spark, tmp_path):
    landing, tables = tmp_path / "landing", str(tmp_path / "tables")
    landing.mkdir()
    # Made up: three copies of one event in a file. The last line counts, whatever it says.
    made = {kind: event("E1", failure=failure("F1", kind)) for kind in ("BRAKE", "ENGINE", "TIRE")}
    (landing / "first.json").write_text("\n".join(map(json.dumps, [
        made["TIRE"], made["BRAKE"], event("E2", failure=failure("F2")), made["ENGINE"]])) + "\n")
    ingest_bronze(spark, str(landing), tables, fmt="text")
    bronze = f"{tables}/maintenance_events_bronze"
    assert sorted(r._line_no for r in spark.read.parquet(bronze).collect()) == [1, 2, 3, 4]
    latest = merge_new_events(spark, bronze, tables)
    found = {r.event_id: r.failure_type for r in failure_events(latest).collect()}
    assert found == {"E1": "ENGINE", "E2": "BRAKE"}


def test_models_and_scores_can_be_found_later(spark, odd_dir):
    with pytest.raises(FileNotFoundError):
        models.saved_model_path(spark, "no-such-model")
    risks = models.score_failure_risk_table(spark, odd_dir)
    assert rows(spark.table("maintenance.failure_risk")) == rows(risks)
    scores = models.failure_forecast_table(spark, odd_dir)
    first = models.saved_model_path(spark, "failure-forecast")
    assert PipelineModel.load(first).stages
    assert rows(spark.table("maintenance.failure_forecast")) == rows(scores)
    models.failure_forecast_table(spark, odd_dir)
    assert models.saved_model_path(spark, "failure-forecast") != first
