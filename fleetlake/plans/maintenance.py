"""The maintenance model: landed lines to silver tables and the gold star schema.

:class:`MaintenanceModel` wires the operators together lazily over one folder
of stored tables; the module-level functions are the named jobs, each taking
``(spark, root)`` and returning the DataFrame it computes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import (audits, diagnosis, dimensions, downtime, exploration, facts,
                                 reliability, restated, sequences, silver, survival)
from fleetlake.sources import export
from fleetlake.session import new_work_dir
from fleetlake.sources.events import bronze_events
from fleetlake.sources.tables import read_table, stored


class MaintenanceModel:
    """Lazily built maintenance tables over the stored tables under ``root``.

    ``rescue=False`` skips computing ``_rescued_data`` for jobs that never
    read it; every other column is unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, rescue: bool = False,
                 lines: DataFrame | None = None, snapshots: DataFrame | None = None,
                 bronze: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.rescue = rescue
        self._lines = lines
        self._snapshots = snapshots
        self._bronze = bronze

    @cached_property
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else read_table(
            self.spark, self.root, "event_lines")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._snapshots if self._snapshots is not None else read_table(
            self.spark, self.root, "truck_snapshots")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def bronze(self) -> DataFrame:
        if self._bronze is not None:
            return self._bronze
        return bronze_events(self.lines, rescue=self.rescue)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return silver.events_deduplicated(self.bronze)

    @cached_property
    def clean(self) -> DataFrame:
        return silver.events_clean(self.bronze)

    @cached_property
    def failures(self) -> DataFrame:
        return silver.failure_events(self.clean)

    @cached_property
    def repairs(self) -> DataFrame:
        return silver.repair_events(self.clean)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.failures, self.repairs)

    @cached_property
    def dim_truck(self) -> DataFrame:
        return dimensions.dim_truck(self.snapshots)

    @cached_property
    def dim_site(self) -> DataFrame:
        return dimensions.dim_site(self.failures)

    @cached_property
    def dim_failure_type(self) -> DataFrame:
        return dimensions.dim_failure_type(self.failures)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return dimensions.dim_vendor(self.repairs)

    @cached_property
    def dim_weather_condition(self) -> DataFrame:
        return dimensions.dim_weather_condition(self.failures)

    @cached_property
    def fact_failure_event(self) -> DataFrame:
        return facts.fact_failure_event(self.failures, self.dim_truck, self.dim_site,
                                        self.dim_failure_type, self.dim_weather_condition)

    @cached_property
    def fact_repair_event(self) -> DataFrame:
        return facts.fact_repair_event(self.repairs, self.dim_truck, self.dim_site,
                                       self.dim_vendor)

    @cached_property
    def current_open_failures(self) -> DataFrame:
        return facts.current_open_failures(self.failures, self.repairs)

    @cached_property
    def outages(self) -> DataFrame:
        return self.table("outages")

    @cached_property
    def failure_downtime(self) -> DataFrame:
        return downtime.failure_downtime(self.failures, self.repairs)

    @cached_property
    def fact_truck_downtime(self) -> DataFrame:
        return downtime.fact_truck_downtime(self.failures, self.failure_downtime, self.outages)

    @cached_property
    def failure_recurrence(self) -> DataFrame:
        return downtime.failure_recurrence(self.failures)

    @cached_property
    def repair_outcomes(self) -> DataFrame:
        return downtime.repair_outcomes(self.repairs, self.failures, self.dim_failure_type)


def events_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated events (39 columns, with ``_rescued_data``)."""
    return MaintenanceModel(spark, root, rescue=True).clean


def failure_events_table(spark: SparkSession, root: str) -> DataFrame:
    """The silver failure table."""
    return MaintenanceModel(spark, root).failures


def repair_events_table(spark: SparkSession, root: str) -> DataFrame:
    """The silver repair table."""
    return MaintenanceModel(spark, root).repairs


def dim_date_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).dim_date


def dim_truck_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).dim_truck


def dim_site_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).dim_site


def dim_failure_type_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).dim_failure_type


def dim_vendor_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).dim_vendor


def dim_weather_condition_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).dim_weather_condition


def fact_failure_event_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).fact_failure_event


def fact_repair_event_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).fact_repair_event


def current_open_failures_table(spark: SparkSession, root: str) -> DataFrame:
    """Which trucks are down right now: failures no repair addresses yet."""
    return MaintenanceModel(spark, root).current_open_failures


def failure_downtime_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Downtime per failure: wait, hands-on repair and total hours."""
    m = MaintenanceModel(spark, root)
    return downtime.failure_downtime(m.failures, m.repairs, as_of)


def dim_downtime_cause_table(spark: SparkSession, root: str) -> DataFrame:
    m = MaintenanceModel(spark, root)
    return downtime.dim_downtime_cause(m.failures, m.outages)


def fact_truck_downtime_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).fact_truck_downtime


def failure_recurrence_table(spark: SparkSession, root: str) -> DataFrame:
    return MaintenanceModel(spark, root).failure_recurrence


def repair_effectiveness_table(spark: SparkSession, root: str) -> DataFrame:
    m = MaintenanceModel(spark, root)
    return downtime.repair_effectiveness(m.repairs, m.failures, m.dim_failure_type)


def downtime_kpis_table(spark: SparkSession, root: str) -> DataFrame:
    return downtime.downtime_kpis(MaintenanceModel(spark, root).fact_truck_downtime)


def downtime_anomalies_table(spark: SparkSession, root: str) -> DataFrame:
    return downtime.downtime_anomalies(MaintenanceModel(spark, root).failure_downtime)


def truck_reliability_table(spark: SparkSession, root: str) -> DataFrame:
    m = MaintenanceModel(spark, root)
    return reliability.truck_reliability(m.failure_recurrence, m.repairs)


def fleet_reliability_table(spark: SparkSession, root: str) -> DataFrame:
    m = MaintenanceModel(spark, root)
    return reliability.fleet_reliability(m.failure_recurrence, m.repairs,
                                         m.current_open_failures)


def failure_patterns_table(spark: SparkSession, root: str) -> DataFrame:
    return reliability.failure_patterns(MaintenanceModel(spark, root).failures)


def vendor_performance_table(spark: SparkSession, root: str) -> DataFrame:
    m = MaintenanceModel(spark, root)
    return reliability.vendor_performance(m.repair_outcomes, m.repairs, m.dim_vendor)


# Labor rate used by the scheduled cost report, in dollars per labor hour.
DEFAULT_LABOR_RATE = 95.0


def maintenance_cost_table(spark: SparkSession, root: str,
                           labor_rate: float = DEFAULT_LABOR_RATE) -> DataFrame:
    return reliability.maintenance_cost(MaintenanceModel(spark, root).repairs, labor_rate)


def latest_event_time(failures: DataFrame) -> DataFrame:
    """One-row frame with the greatest failure time, the default "now" of reports."""
    from pyspark.sql import functions as F
    return failures.agg(F.max("failure_timestamp").alias("as_of"))


def fleet_triage_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trucks down now; ``as_of`` defaults to the latest failure time in the data."""
    m = MaintenanceModel(spark, root)
    if as_of is None:
        as_of = latest_event_time(m.failures).first()["as_of"]
    return reliability.fleet_triage(m.current_open_failures, as_of)


def technician_workload_table(spark: SparkSession, root: str) -> DataFrame:
    return reliability.technician_workload(MaintenanceModel(spark, root).repairs)


def parts_usage_table(spark: SparkSession, root: str) -> DataFrame:
    return reliability.parts_usage(MaintenanceModel(spark, root).repairs)


def top_fault_codes_table(spark: SparkSession, root: str) -> DataFrame:
    return reliability.top_fault_codes(MaintenanceModel(spark, root).failures)


def sensor_quantiles_table(spark: SparkSession, root: str) -> DataFrame:
    return reliability.sensor_quantiles(MaintenanceModel(spark, root).failures)


def approx_active_trucks_table(spark: SparkSession, root: str) -> DataFrame:
    return reliability.approx_active_trucks(MaintenanceModel(spark, root).clean)


def rule_violation_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every quality rule on the rows it guards."""
    m = MaintenanceModel(spark, root)
    return audits.rule_violation_counts(m.deduplicated, m.failure_downtime)


def quarantine_events_table(spark: SparkSession, root: str) -> DataFrame:
    return audits.quarantine_events(MaintenanceModel(spark, root).deduplicated)


def rescued_field_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return audits.rescued_field_counts(MaintenanceModel(spark, root).lines)


def duplicate_deliveries_table(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_deliveries(MaintenanceModel(spark, root).lines)


def ingestion_latency_table(spark: SparkSession, root: str) -> DataFrame:
    return audits.ingestion_latency(MaintenanceModel(spark, root).lines)


def orphan_repairs_table(spark: SparkSession, root: str) -> DataFrame:
    m = MaintenanceModel(spark, root)
    return audits.orphan_repairs(m.repairs, m.failures)


def audit_event_contract_table(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_event_contract(MaintenanceModel(spark, root).lines)


def audit_references_table(spark: SparkSession, root: str) -> DataFrame:
    """Key values referenced by events, extracts, outages, trips and jobs but never defined."""
    m = MaintenanceModel(spark, root)
    t = m.table
    sites, snaps = t("sites"), m.snapshots
    clean, outages, trips, jobs = m.clean, t("outages"), t("trips"), t("jobs")
    return audits.audit_references([
        ("event_location_site", clean, "location_site_id", sites, "site_id"),
        ("event_home_site", clean, "truck_home_site_id", sites, "site_id"),
        ("event_truck", clean, "truck_id", snaps, "truck_id"),
        ("snapshot_home_site", snaps, "home_site_id", sites, "site_id"),
        ("outage_site", outages, "site_id", sites, "site_id"),
        ("outage_truck", outages, "truck_id", snaps, "truck_id"),
        ("trip_job", trips, "job_id", jobs, "job_id"),
        ("trip_driver", trips, "driver_id", t("drivers"), "driver_id"),
        ("trip_truck", trips, "truck_id", snaps, "truck_id"),
        ("trip_pickup_site", trips, "pickup_site_id", sites, "site_id"),
        ("trip_drop_site", trips, "drop_site_id", sites, "site_id"),
        ("job_customer", jobs, "customer_id", t("customers"), "customer_id"),
        ("job_pricing_model", jobs, "pricing_model_id", t("pricing_models"), "pricing_model_id"),
    ])


def explore_event_schema_table(spark: SparkSession, root: str) -> DataFrame:
    return exploration.explore_event_schema(MaintenanceModel(spark, root).lines)


def land_event_files_table(spark: SparkSession, root: str, target: str | None = None,
                           mode: str = "overwrite") -> DataFrame:
    """Write current events as JSON lines to ``target`` (a new folder by default).

    Returns the written lines in file order.
    """
    events = export.current_event_lines(MaintenanceModel(spark, root).bronze)
    export.write_json_lines(events, target or new_work_dir(spark, "landed-events"), mode)
    return events


def open_failures_as_of_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Failures open at ``as_of`` (default: the latest failure time in the data)."""
    m = MaintenanceModel(spark, root)
    if as_of is None:
        as_of = latest_event_time(m.failures).first()["as_of"]
    return facts.open_failures_as_of(m.failures, m.repairs, as_of)


def fleet_as_of_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The fleet on date ``as_of`` (default: the latest extract date)."""
    from pyspark.sql import functions as F
    m = MaintenanceModel(spark, root)
    if as_of is None:
        as_of = m.snapshots.agg(F.to_date(F.max("extracted_at"))).first()[0]
    return facts.fleet_as_of(m.dim_truck, as_of)


def root_cause_candidates_table(spark: SparkSession, root: str) -> DataFrame:
    """Circumstances under which a failure type is more frequent than its share explains."""
    m = MaintenanceModel(spark, root)
    return diagnosis.root_cause_candidates(m.failures, m.repairs)


def event_revisions_table(spark: SparkSession, root: str) -> DataFrame:
    """Fields that changed between deliveries of the same event."""
    return diagnosis.event_revisions(MaintenanceModel(spark, root).lines)


def downtime_shifts_table(spark: SparkSession, root: str) -> DataFrame:
    """The day from which each truck was down more than before."""
    return downtime.downtime_shifts(stored(MaintenanceModel(spark, root).fact_truck_downtime,
                                           "truck-downtime"))


def failure_sequences_table(spark: SparkSession, root: str) -> DataFrame:
    """Failure codes that follow one another within a week on many trucks."""
    return sequences.failure_sequences(MaintenanceModel(spark, root).failures)


def failure_survival_table(spark: SparkSession, root: str) -> DataFrame:
    """How long trucks of each model run before failing again."""
    return survival.failure_survival(stored(MaintenanceModel(spark, root).failures, "failures"))


def parts_stock_levels_table(spark: SparkSession, root: str) -> DataFrame:
    """Units of each part that a site must hold for a week of repairs."""
    return reliability.parts_stock_levels(MaintenanceModel(spark, root).repairs)


def restated_failures_table(spark: SparkSession, root: str) -> DataFrame:
    """Weekly failures as they were known 1, 7 and 14 days after the week."""
    return restated.restated_failures(MaintenanceModel(spark, root).bronze)
