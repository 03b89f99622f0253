"""Values of the haulage reports, the diagnosis reports and raw file parsing on built rows."""

import datetime as dt
import json

import pytest

from fleetlake.operators import diagnosis, forecasts, haulage
from helpers import at, event, failure, lines_frame

TRIPS = ("trip_id long, job_id long, truck_id string, pickup_site_id string, drop_site_id string, "
         "departed_at timestamp, trip_miles double, trip_revenue double, updated_at timestamp")


def trip(number, job=1, truck="T", pickup="A", drop="B", departed=at(1), miles=10.0, revenue=100.0,
         updated=at(1)):
    return number, job, truck, pickup, drop, departed, miles, revenue, updated


def test_every_trip_revision_is_billed_once(spark):
    february = dt.datetime(2026, 2, 3)
    trips = spark.createDataFrame([
        trip(1), trip(1), trip(1, revenue=120.5, updated=at(5)),
        trip(1, job=2, revenue=90.0, updated=february), trip(1, job=2, revenue=90.0, updated=february),
        trip(2, job=9, revenue=None)], TRIPS)
    jobs = spark.createDataFrame([(1, 10), (2, 20)], "job_id long, customer_id long")
    customers = spark.createDataFrame([(10, "Ten", "NET30")],
                                      "customer_id long, customer_name string, billing_terms string")
    bills = {(r.customer_id, r.month.month): tuple(r)[2:]
             for r in haulage.customer_billing(trips, jobs, customers).collect()}
    assert bills == {
        (10, 1): ("Ten", "NET30", 1, 100.0, 20.5, 120.5),
        (10, 2): ("Ten", "NET30", 0, 0.0, -120.5, -120.5),
        (20, 2): (None, None, 0, 0.0, 90.0, 90.0),
        (None, 1): (None, None, 1, 0.0, 0.0, 0.0)}


def test_empty_runs_lead_from_the_last_drop_to_the_next_pickup(spark):
    sites = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 90.0)],
                                  "site_id string, latitude double, longitude double")
    trips = spark.createDataFrame([
        trip(1), trip(2, departed=at(1), pickup="B"), trip(3, departed=at(2)),
        trip(4, departed=dt.datetime(2026, 2, 1), pickup="elsewhere", miles=None)], TRIPS)
    january, february = haulage.empty_runs(trips, sites).orderBy("month").collect()
    quarter = 3958.8 * 3.141592653589793 / 2
    assert january.empty_miles == pytest.approx(quarter)
    assert (january.trips, january.unknown_runs, january.loaded_miles) == (3, 0, 30.0)
    assert january.empty_share == pytest.approx(quarter / (quarter + 30))
    assert tuple(february)[2:] == (1, 0.0, 1, 0.0, None)


def test_downtime_costs_a_share_of_daily_revenue(spark):
    down = spark.createDataFrame([("T", "BRAKE", 6.0), ("T", "BRAKE", 6.0), ("T", "WASH", 0.0),
                                  ("idle", "TIRE", 1.0)],
                                 "truck_id string, cause string, unplanned_hours double")
    trips = spark.createDataFrame([trip(1), trip(2), trip(3, departed=at(2), revenue=None)], TRIPS)
    rows = {tuple(r) for r in haulage.downtime_cost(down, trips).collect()}
    assert rows == {("T", "BRAKE", 12.0, 100.0, 50.0), ("idle", "TIRE", 1.0, None, None)}


FAILURES = ("truck_id string, failure_timestamp timestamp, failure_type string, "
            "weather_condition string, location_site_id string, truck_make string, "
            "truck_model string")


def test_root_causes_count_the_last_vendor_before_the_failure(spark):
    failures = spark.createDataFrame([
        ("T", at(2), "BRAKE", "FOG", "A", "M", "X"), ("T", at(4), "TIRE", "FOG", None, "M", None),
        ("U", at(4), "TIRE", "SNOW", None, None, "X"), (None, None, None, "FOG", "A", "M", "X")],
        FAILURES)
    # The repair that ends at the very time of the first failure comes too late for it.
    repairs = spark.createDataFrame([
        ("T", at(1), "R1", "V1"), ("T", at(2), "R2", "V2"), ("T", at(2), "R3", "V3"),
        ("U", at(3), "R4", None)],
        "truck_id string, repair_end_timestamp timestamp, event_id string, vendor_id string")
    rows = {tuple(r)[:3]: tuple(r)[3:]
            for r in diagnosis.root_cause_candidates(failures, repairs).collect()}
    assert rows == {
        ("weather_condition", "FOG", "BRAKE"): (1, pytest.approx(2 / 3), pytest.approx(1.5)),
        ("weather_condition", "FOG", "TIRE"): (1, pytest.approx(4 / 3), pytest.approx(0.75)),
        ("weather_condition", "SNOW", "TIRE"): (1, pytest.approx(2 / 3), pytest.approx(1.5)),
        ("site", "A", "BRAKE"): (1, 1.0, 1.0), ("truck_model", "M X", "BRAKE"): (1, 1.0, 1.0),
        ("last_vendor", "V1", "BRAKE"): (1, 0.5, 2.0), ("last_vendor", "V3", "TIRE"): (1, 0.5, 2.0)}


def test_revisions_list_changed_fields(spark):
    first = event("F", failure=failure("F1"), shift="day")
    second = event("F", failure=failure("F1", severity="LOW"), tags=["t", 'quoted "u"'])
    third = event("F", failure=None, tags=["t", 'quoted "u"'])
    rows = diagnosis.event_revisions(lines_frame(spark, [
        (second, at(2), "b"), (first, at(1), "a"), (first, at(1), "a"), (third, at(3), "c"),
        (event("other"), at(1), "a"), ("broken", at(1), "a")])).collect()
    changes = {(r.revision, r.field_path): (r.old_value, r.new_value) for r in rows}
    assert {r.event_id for r in rows} == {"F"} and {r.revision for r in rows} == {3, 4}
    assert changes[3, "failure.severity"] == ('"HIGH"', '"LOW"')
    assert [json.loads(v) for v in changes[3, "tags"]] == [["t"], ["t", 'quoted "u"']]
    assert len([k for k in changes if k[0] == 3]) == 2
    assert changes[4, "failure.diagnostics.sensor_readings.engine_temp_f"] == ("200.0", None)


def test_days_to_next_failure_skip_the_same_day(spark):
    features = spark.createDataFrame([("T", at(1).date()), ("T", at(4).date()), ("U", at(1).date())],
                                     "truck_id string, feature_date date")
    failures = spark.createDataFrame([("T", at(1, 9)), ("T", at(4, 1)), ("T", at(4, 5))],
                                     "truck_id string, failure_timestamp timestamp")
    found = forecasts.days_to_next_failure(features, failures).collect()
    assert {(r.truck_id, r.feature_date.day, r.days_to_failure) for r in found} == {
        ("T", 1, 3), ("T", 4, None), ("U", 1, None)}
