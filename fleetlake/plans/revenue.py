"""The revenue model over current trips, and the named revenue jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import haulage, revenue, scorecards
from fleetlake.operators.downtime import downtime_intervals
from fleetlake.operators.reliability import repair_durations
from fleetlake.plans.maintenance import MaintenanceModel
from fleetlake.sources.tables import read_table


class RevenueModel:
    """Revenue tables over the stored tables under ``root``.

    ``trips`` may be given as the current-trips table; by default it is the
    latest version of each trip in the stored change feed.
    """

    def __init__(self, spark: SparkSession, root: str, trips: DataFrame | None = None,
                 maintenance: MaintenanceModel | None = None):
        self.spark = spark
        self.root = root
        self._trips = trips
        self.maintenance = maintenance or MaintenanceModel(spark, root)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def trips(self) -> DataFrame:
        if self._trips is not None:
            return self._trips
        return revenue.current_trips(self.table("trips"))

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @cached_property
    def dim_driver(self) -> DataFrame:
        return revenue.dim_driver(self.table("drivers"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return revenue.dim_customer(self.table("customers"))

    @cached_property
    def dim_pricing_model(self) -> DataFrame:
        return revenue.dim_pricing_model(self.table("pricing_models"))

    @cached_property
    def dim_job(self) -> DataFrame:
        return revenue.dim_job(self.jobs)

    @cached_property
    def dim_job_type(self) -> DataFrame:
        return revenue.dim_job_type(self.jobs)

    @cached_property
    def keyed_trips(self) -> DataFrame:
        m = self.maintenance
        return revenue.trip_keys(self.trips, self.jobs, m.dim_truck, self.dim_driver,
                                 self.dim_customer, self.dim_job, self.dim_pricing_model,
                                 m.dim_site)

    @cached_property
    def fact_trip(self) -> DataFrame:
        return revenue.fact_trip(self.keyed_trips)

    @cached_property
    def fact_truck_day(self) -> DataFrame:
        return revenue.fact_truck_day(self.keyed_trips, self.maintenance.dim_truck)

    @cached_property
    def fact_job(self) -> DataFrame:
        return revenue.fact_job(self.jobs, self.fact_trip, self.dim_job, self.dim_customer,
                                self.dim_pricing_model, self.dim_job_type)


def current_trips_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).trips


def dim_driver_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).dim_driver


def dim_customer_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).dim_customer


def dim_pricing_model_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).dim_pricing_model


def dim_job_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).dim_job


def dim_job_type_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).dim_job_type


def fact_trip_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).fact_trip


def fact_truck_day_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).fact_truck_day


def fact_job_table(spark: SparkSession, root: str) -> DataFrame:
    return RevenueModel(spark, root).fact_job


def revenue_kpis_table(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_kpis(RevenueModel(spark, root).fact_truck_day)


def cost_kpis_table(spark: SparkSession, root: str) -> DataFrame:
    return revenue.cost_kpis(RevenueModel(spark, root).trips)


def pricing_effectiveness_table(spark: SparkSession, root: str) -> DataFrame:
    r = RevenueModel(spark, root)
    return revenue.pricing_effectiveness(r.fact_job, r.jobs, r.table("pricing_models"))


def truck_day_idle_hours_table(spark: SparkSession, root: str) -> DataFrame:
    return revenue.truck_day_idle_hours(RevenueModel(spark, root).trips)


def monthly_fleet_scorecard_table(spark: SparkSession, root: str) -> DataFrame:
    r = RevenueModel(spark, root)
    m = r.maintenance
    return scorecards.monthly_fleet_scorecard(m.failures, m.fact_repair_event,
                                              m.fact_truck_downtime, r.trips)


def site_scorecard_table(spark: SparkSession, root: str) -> DataFrame:
    r = RevenueModel(spark, root)
    m = r.maintenance
    return scorecards.site_scorecard(r.table("sites"), m.failures, m.repairs,
                                     m.fact_truck_downtime, r.trips)


def truck_scorecard_table(spark: SparkSession, root: str) -> DataFrame:
    r = RevenueModel(spark, root)
    m = r.maintenance
    return scorecards.truck_scorecard(m.failures, repair_durations(m.repairs),
                                      m.fact_truck_downtime, r.trips)


def customer_billing_table(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customer bills from the whole trip change feed."""
    r = RevenueModel(spark, root)
    return haulage.customer_billing(r.table("trips"), r.jobs, r.table("customers"))


def empty_runs_table(spark: SparkSession, root: str) -> DataFrame:
    """Empty against loaded miles per truck and month."""
    r = RevenueModel(spark, root)
    return haulage.empty_runs(r.trips, r.table("sites"))


def downtime_cost_table(spark: SparkSession, root: str) -> DataFrame:
    """Revenue lost to unplanned downtime per truck and cause."""
    r = RevenueModel(spark, root)
    return haulage.downtime_cost(r.maintenance.fact_truck_downtime, r.trips)


def capacity_kpis_table(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per ton of load capacity, per truck and month."""
    m = RevenueModel(spark, root)
    return revenue.capacity_kpis(m.trips, m.maintenance.dim_truck)


def reprice_jobs_table(spark: SparkSession, root: str) -> DataFrame:
    """Every job's revenue under each pricing model."""
    m = RevenueModel(spark, root)
    return revenue.reprice_jobs(m.trips, m.jobs, m.table("pricing_models"))


def trip_conflicts_table(spark: SparkSession, root: str) -> DataFrame:
    """Trips that can't have happened as recorded."""
    m = RevenueModel(spark, root)
    return haulage.trip_conflicts(m.trips, downtime_intervals(
        m.maintenance.failures, m.maintenance.failure_downtime, m.maintenance.outages))
