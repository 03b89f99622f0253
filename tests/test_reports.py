"""Values of bronze parsing, exploration, features and publishing on small built rows."""

import json

import pytest

from fleetlake.operators.exploration import explore_event_schema
from fleetlake.operators.ml import equipment_features
from fleetlake.plans.refresh import publish
from fleetlake.sources.events import bronze_events
from fleetlake.streaming import live
from helpers import at, event, failure, lines_frame


@pytest.mark.parametrize("tail", [' {"event_id": "F2"}', " left over", ',"x":1', "]", "} {"])
def test_a_line_with_text_after_its_object_is_broken(spark, tail):
    line = json.dumps(event("F1", failure=failure("F1")))
    rows = bronze_events(lines_frame(spark, [(line + tail, at(1), "a"), (line, at(1), "a")]))
    broken, whole = rows.orderBy("_line_no").collect()
    assert (broken.event_id, broken._rescued_data) == (None, line + tail)
    assert (whole.event_id, whole._rescued_data) == ("F1", None)


def test_exploration_reaches_any_depth(spark):
    deep = 1
    for _ in range(40):
        deep = {"a": deep}
    rows = explore_event_schema(lines_frame(spark, [
        (deep, at(1), "a"), ({"b": [{"c": 1.5}, {"c": None}], "d": "x"}, at(1), "a")]))
    assert {tuple(r) for r in rows.collect()} == {
        (".".join("a" * 40), "bigint", 1), ("b[].c", "double", 1), ("d", "string", 1)}


def test_exploration_merges_what_lines_hold(spark):
    # Made-up lines: kinds that mix, repeated keys, and texts that aren't one object.
    lines = ['{"n": 1, "m": 1, "o": {"x": 1}, "e": [], "b": true, "k": 1, "k": "last"}',
             '{"n": 2.0, "m": 2.5, "o": 7, "e": [null], "b": "yes", "k": null}', '{"u": null, "m": null}',
             '{"n": 1} {"n": "x"}', '[{"n": "x"}]', '{"n": NaN}', "", None, '{"\\ud800": [[1], [2, "t"]]}']
    frame = lines_frame(spark, [(text, at(1), "a") for text in lines]).repartition(3)
    assert {tuple(r) for r in explore_event_schema(frame).collect()} == {
        ("n", "bigint", 2), ("m", "double", 2), ("o", "string", 1), ("o.x", "bigint", 1),
        ("e[]", "string", 0), ("b", "string", 2), ("k", "string", 1), ("u", "string", 0),
        ("?[][]", "string", 1)}
    assert explore_event_schema(frame.limit(0)).count() == 0


FAILURES = ("truck_id string, event_timestamp timestamp, event_id string, truck_year int, "
            "failure_timestamp timestamp, engine_temp_f double")
REPAIRS = ("truck_id string, event_timestamp timestamp, event_id string, truck_year int, "
           "repair_start_timestamp timestamp, repair_end_timestamp timestamp, repair_cost double")


def test_features_of_a_day_ignore_later_events(spark):
    failures = spark.createDataFrame([
        ("T", at(1, 8), "F1", 2020, at(1, 8), 200.0), ("T", at(3, 8), "F2", 2021, at(3, 8), 210.0),
        ("T", at(5, 8), "F3", 2022, at(5, 8), None)], FAILURES)
    # This repair goes on past midnight: on the 3rd nobody knows of it, on the 5th it counts.
    repairs = spark.createDataFrame([
        ("T", at(4, 1), "R1", 2020, at(2, 22), at(4, 1), 50.25)], REPAIRS)
    found = {r.feature_date.day: r for r in equipment_features(failures, repairs).collect()}
    assert [found[d].repairs_30d for d in (1, 3, 4, 5)] == [0, 0, 0, 1]
    assert [found[d].parts_cost_30d for d in (3, 5)] == [0.0, 50.25]
    assert [found[d].failures_7d for d in (1, 3, 5)] == [0, 1, 2]
    assert [found[d].avg_engine_temp_7d for d in (1, 3, 5)] == [None, 200.0, 205.0]
    assert (found[5].days_since_last_repair, found[5].truck_age_years) == (1, 6)
    earlier = equipment_features(failures.filter("event_id != 'F3'"), repairs.limit(0))
    assert found[3] in earlier.collect()


def test_publishing_elsewhere_moves_the_table(spark, tmp_path):
    for n in (3, 5):
        publish(spark, spark.range(n), str(tmp_path / str(n)), "moved", "gold", "published")
        assert spark.table("published.moved").count() == n


def test_a_batch_that_closes_every_failure_empties_the_counts(spark, tmp_path):
    for moved, left in ((2, 1), (-2, 0)):
        spark.createDataFrame([("A", moved)], live.MOVES).write.mode("append").parquet(
            str(tmp_path / "moves"))
        assert live.open_failures_by_site(spark, str(tmp_path)).count() == left
