"""Core jobs on the copy of the tables with NULLs, repeated rows and repeated keys."""

from fleetlake.plans import maintenance, revenue


def test_core_jobs_keep_their_grain_on_odd_rows(spark, odd_dir):
    failures = maintenance.failure_events_table(spark, odd_dir)
    assert failures.count() == failures.select("event_id").distinct().count()
    fact = maintenance.fact_failure_event_table(spark, odd_dir)
    assert fact.count() == failures.count()
    trips = revenue.current_trips_table(spark, odd_dir)
    assert trips.count() == trips.select("trip_id").distinct().count()
    assert revenue.fact_trip_table(spark, odd_dir).count() == trips.count()
    day = revenue.fact_truck_day_table(spark, odd_dir)
    assert day.count() == day.select("truck_id", "date_key").distinct().count()
