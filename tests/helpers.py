"""Small helpers shared by the tests: landed lines built in memory and comparisons."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def event(event_id, event_type="FAILURE", ts="2026-01-01T08:00:00Z", truck="T1", site="A",
          failure=None, repair=None, service=None, **extra):
    """A well-formed event object; tests override the parts they exercise."""
    e = {
        "event_id": event_id, "event_type": event_type, "event_version": "1.0",
        "event_timestamp": ts,
        "producer": {"system": "gw", "region": "R", "site_id": site, "device_id": "D"},
        "truck": None if truck is None else {
            "truck_id": truck, "vin": "V" + str(truck), "make": "M", "model": "X",
            "year": 2020, "capacity_tons": 20.0, "home_site_id": site, "status": "IN_SERVICE",
            "odometer_miles": 1000.0, "engine_hours": 100.0},
        "location": {"site_id": site, "site_name": "Site " + str(site), "latitude": 1.0,
                     "longitude": 2.0, "geofence_zone": None, "city": "C", "state": "S"},
        "weather": {"condition": "CLEAR", "temperature_f": 71.0, "humidity_pct": 50.0,
                    "wind_mph": 3.0, "visibility_miles": 9.0, "severity_level": "LOW"},
        "failure": failure, "repair": repair, "service": service,
        "notes": {"driver_note": None, "dispatcher_note": None, "maintenance_note": None},
        "tags": ["t"],
    }
    e.update(extra)
    return e


def failure(fid, ftype="BRAKE", ts="2026-01-01T08:00:00Z", severity="HIGH", **sensors):
    readings = {"battery_voltage": 12.5, "engine_temp_f": 200.0}
    readings.update(sensors)
    return {"failure_id": fid, "failure_timestamp": ts, "failure_type": ftype,
            "failure_code": "BR-1", "severity": severity, "symptoms": ["noise"],
            "diagnostics": {"fault_codes": ["BR-1"], "sensor_readings": readings}}


def repair(rid, fid, start, end, status="COMPLETED", labor=1.0):
    return {"repair_id": rid, "addresses_failure_id": fid, "repair_status": status,
            "repair_category": "BRAKE_REPAIR", "labor_hours": labor,
            "repair_start_timestamp": start, "repair_end_timestamp": end}


def service(vendor="V1", name="Vendor", parts=(), techs=()):
    return {"vendor_id": vendor, "vendor_name": name,
            "technicians": [dict(t) for t in techs],
            "parts_used": [dict(p) for p in parts]}


def lines_frame(spark, rows):
    """rows: (text or dict, landed_at datetime, source_file)."""
    out = []
    for i, (value, landed, source) in enumerate(rows):
        text = value if value is None or isinstance(value, str) else json.dumps(value)
        out.append((i, source, i + 1, landed, text))
    return spark.createDataFrame(out, LINES_SCHEMA)


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)
