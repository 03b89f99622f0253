"""Ranks, totals and latest copies on small built rows, with ties and missing values."""

from datetime import date, datetime

from pyspark.sql import functions as F

from fleetlake.functions.keys import latest_per_key
from fleetlake.operators.facts import fleet_as_of
from fleetlake.operators.ml import exact_auc
from fleetlake.operators.reliability import fleet_triage, truck_reliability
from helpers import at


def test_latest_copies_are_chosen_before_and_after_the_shuffle(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", None, "z"), (None, 1, "u"), (None, 2, None)]
    latest = latest_per_key(spark.createDataFrame(rows, "k string, t int, v string"), ["k"],
                            [F.col("t")])
    assert {tuple(r) for r in latest.collect()} == {("a", 3, "y"), (None, 2, None)}
    plan = latest._jdf.queryExecution().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_triage_puts_the_worst_and_oldest_first(spark):
    down = spark.createDataFrame([
        ("A", "LOW", at(1)), ("B", "HIGH", at(3)), ("C", "HIGH", at(2)), ("C", "LOW", at(1)),
        ("D", "odd", None), ("E", "HIGH", at(3)), ("F", "CRITICAL", None)],
        "truck_id string, severity string, failure_timestamp timestamp")
    rows = sorted(fleet_triage(down, at(4)).collect(), key=lambda r: r.triage_rank)
    assert [r.truck_id for r in rows] == list("FCBEAD")
    assert [r.triage_rank for r in rows] == [1, 2, 3, 4, 5, 6]
    assert {r.fleet_down_trucks for r in rows} == {6}
    assert (rows[1].open_failures, rows[1].worst_severity, rows[1].hours_down) == (2, "HIGH", 72.0)
    assert (rows[5].worst_severity, rows[5].hours_down) == (None, None)
    assert fleet_triage(down.limit(0), at(4)).count() == 0


def test_trucks_with_as_many_failures_share_a_rank(spark):
    recurrence = spark.createDataFrame(
        [(t, datetime(2024, 1, 1), None, False) for t in "AABBC"] + [(None, at(1), 1.0, True)],
        "truck_id string, failure_timestamp timestamp, time_since_last_failure_hours double, "
        "is_repeat_failure boolean")
    repairs = spark.createDataFrame([("A", at(1, 0), at(1, 6)), ("A", at(2, 6), at(2, 0))], (
        "truck_id string, repair_start_timestamp timestamp, repair_end_timestamp timestamp")
    ).withColumn("parts_used", F.lit(None).cast("array<struct<quantity:int,unit_cost:double>>"))
    rows = {r.truck_id: r for r in truck_reliability(recurrence, repairs).collect()}
    assert {t: r.failure_rank for t, r in rows.items()} == {"A": 1, "B": 1, "C": 2}
    assert (rows["A"].mttr_hours, rows["B"].mttr_hours) == (6.0, None)


def test_fleet_totals_count_missing_status_and_site(spark):
    start, end = date(2024, 1, 1), date(2024, 1, 5)
    trucks = spark.createDataFrame([
        ("A", 1, "active", "S", 10.0, start, end), ("A", 2, "idle", "S", 99.0, end, None),
        ("B", 3, "active", None, None, start, None), ("C", 4, None, "S", 5.0, start, None),
        ("D", 5, None, None, None, start, None)],
        "truck_id string, truck_sk int, status string, home_site_id string, capacity_tons double,"
        "effective_start_date date, effective_end_date date")
    rows = {r.truck_id: (r.truck_sk, r.trucks_with_status, r.site_capacity_tons)
            for r in fleet_as_of(trucks, "2024-01-04").collect()}
    assert rows == {"A": (1, 2, 15.0), "B": (3, 2, None), "C": (4, 2, 15.0), "D": (5, 2, None)}


def test_auc_equals_all_pairs(spark):
    scores = [(g, (i * 37 % 50) / 49, float(i % 3 == 0)) for g in "ab" for i in range(80)]
    found = exact_auc(spark.createDataFrame(
        scores, "g string, failure_probability double, label double"), ["g"]).collect()
    good = [p for g, p, label in scores if label and g == "a"]
    bad = [p for g, p, label in scores if not label and g == "a"]
    wins = sum((p > n) + 0.5 * (p == n) for p in good for n in bad)
    assert len(found) == 2
    assert all(abs(r.auc - wins / len(good) / len(bad)) < 1e-12 for r in found)
