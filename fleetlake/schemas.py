"""The fixed maintenance event contract and the silver column layouts."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I = T.StringType(), T.DoubleType(), T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCER = _struct(("system", S), ("region", S), ("site_id", S), ("device_id", S))
TRUCK = _struct(("truck_id", S), ("vin", S), ("make", S), ("model", S), ("year", I),
                ("capacity_tons", D), ("home_site_id", S), ("status", S),
                ("odometer_miles", D), ("engine_hours", D))
LOCATION = _struct(("site_id", S), ("site_name", S), ("latitude", D), ("longitude", D),
                   ("geofence_zone", S), ("city", S), ("state", S))
WEATHER = _struct(("condition", S), ("temperature_f", D), ("humidity_pct", D),
                  ("wind_mph", D), ("visibility_miles", D), ("severity_level", S))
SENSOR_COLUMNS = ["battery_voltage", "engine_temp_f", "hydraulic_pressure_psi",
                  "brake_line_pressure_psi", "oil_pressure_psi", "tire_pressure_psi"]
SENSOR_READINGS = _struct(*[(name, D) for name in SENSOR_COLUMNS])
DIAGNOSTICS = _struct(("fault_codes", T.ArrayType(S)), ("sensor_readings", SENSOR_READINGS))
# symptoms is declared as a list: producers send a JSON array of strings.
FAILURE = _struct(("failure_id", S), ("failure_timestamp", S), ("failure_type", S),
                  ("failure_code", S), ("severity", S), ("symptoms", T.ArrayType(S)),
                  ("diagnostics", DIAGNOSTICS))
REPAIR = _struct(("repair_id", S), ("addresses_failure_id", S), ("repair_status", S),
                 ("repair_category", S), ("labor_hours", D),
                 ("repair_start_timestamp", S), ("repair_end_timestamp", S))
TECHNICIAN = _struct(("technician_id", S), ("name", S), ("certification_level", S))
PART = _struct(("part_id", S), ("part_name", S), ("quantity", I), ("unit_cost", D))
SERVICE = _struct(("vendor_id", S), ("vendor_name", S),
                  ("technicians", T.ArrayType(TECHNICIAN)), ("parts_used", T.ArrayType(PART)))
NOTES = _struct(("driver_note", S), ("dispatcher_note", S), ("maintenance_note", S))

# The 13 declared event fields, in declared order.
EVENT_SCHEMA = _struct(
    ("event_id", S), ("event_type", S), ("event_version", S), ("event_timestamp", S),
    ("producer", PRODUCER), ("truck", TRUCK), ("location", LOCATION), ("weather", WEATHER),
    ("failure", FAILURE), ("repair", REPAIR), ("service", SERVICE), ("notes", NOTES),
    ("tags", T.ArrayType(S)),
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Fields the contract declares NOT NULL (geofence_zone is the one optional member).
REQUIRED_TOP_LEVEL = ["event_id", "event_type", "event_version", "event_timestamp"]
REQUIRED_STRUCTS = {
    "producer": PRODUCER.names,
    "truck": TRUCK.names,
    "location": [n for n in LOCATION.names if n != "geofence_zone"],
    "weather": WEATHER.names,
}

# Enumerations of the event contract.
EVENT_TYPES = ["FAILURE", "REPAIR"]
FAILURE_TYPES = ["HYDRAULIC", "BRAKE", "ENGINE", "TIRE", "ELECTRICAL"]
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
WEATHER_CONDITIONS = ["CLEAR", "WINDY", "HEAVY_RAIN", "FOG", "SNOW"]
REPAIR_STATUSES = ["COMPLETED", "IN_PROGRESS"]
# The pressure sensor each failure type must carry (ELECTRICAL carries none).
TYPE_SENSOR = {
    "HYDRAULIC": "hydraulic_pressure_psi",
    "BRAKE": "brake_line_pressure_psi",
    "ENGINE": "oil_pressure_psi",
    "TIRE": "tire_pressure_psi",
}

# Timestamps travel as text of exactly this form, always UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

TRUCK_COLUMNS = ["truck_id"] + [f"truck_{n}" for n in TRUCK.names if n != "truck_id"]
LOCATION_COLUMNS = [f"location_{n}" for n in LOCATION.names]
WEATHER_COLUMNS = [f"weather_{n}" for n in WEATHER.names]
PRODUCER_COLUMNS = [f"producer_{n}" for n in PRODUCER.names]

CLEAN_COLUMNS = (["event_id", "event_type", "event_version", "event_timestamp"]
                 + PRODUCER_COLUMNS + TRUCK_COLUMNS + LOCATION_COLUMNS + WEATHER_COLUMNS
                 + ["failure", "repair", "service", "notes", "tags",
                    "_ingestion_timestamp", "_source_file", "_rescued_data"])

FAILURE_COLUMNS = (["event_id", "event_timestamp"] + TRUCK_COLUMNS + LOCATION_COLUMNS
                   + ["failure_id", "failure_timestamp", "failure_type", "failure_code",
                      "severity", "symptoms", "fault_codes"]
                   + SENSOR_COLUMNS + WEATHER_COLUMNS
                   + ["_ingestion_timestamp", "_source_file"])

REPAIR_COLUMNS = ["event_id", "event_timestamp", "truck_id", "truck_vin", "truck_make",
                  "truck_model", "truck_year", "truck_status", "location_site_id",
                  "location_site_name", "location_city", "location_state", "repair_id",
                  "addresses_failure_id", "repair_status", "repair_category", "labor_hours",
                  "repair_start_timestamp", "repair_end_timestamp", "vendor_id",
                  "vendor_name", "technicians", "parts_used", "_ingestion_timestamp",
                  "_source_file"]

TRACKED_TRUCK_ATTRIBUTES = ["vin", "make", "model", "year", "capacity_tons", "truck_type",
                            "status", "home_site_id"]
