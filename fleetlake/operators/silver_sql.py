"""DuckDB statements of the silver tables, used to check the Spark operators.

They read the stored ``event_lines`` table and restate, independently of the
Spark code, how a line becomes a clean event: a repeated key takes its last
value, a value of the wrong JSON type becomes NULL, timestamps must have the
exact ``YYYY-MM-DDTHH:MM:SSZ`` form, and the latest-landed copy of an event
wins.  Shared by the checks of every maintenance table built on silver.
"""

from __future__ import annotations

from pyspark.sql import types as T

from fleetlake.schemas import (FAILURE_COLUMNS, LOCATION, PRODUCER, REPAIR_COLUMNS,
                               SENSOR_COLUMNS, TRUCK, WEATHER, PART, TECHNICIAN)


def _scalar(base: str, path: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return (f"CASE WHEN json_type({base}, '{path}') IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST({base}->>'{path}' AS INTEGER) END")
    if isinstance(dtype, T.DoubleType):
        return (f"CASE WHEN json_type({base}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN TRY_CAST({base}->>'{path}' AS DOUBLE) END")
    return f"({base}->>'{path}')"


def _struct_array(base: str, path: str, element: T.StructType) -> str:
    fields = ", ".join(f"'{f.name}': {_scalar('x', '$.' + f.name, f.dataType)}"
                       for f in element.fields)
    return (f"CASE WHEN json_type({base}, '{path}') = 'ARRAY' THEN list_transform("
            f"CAST({base}->'{path}' AS JSON[]), lambda x: CASE WHEN json_type(x) = 'OBJECT' "
            f"THEN {{{fields}}} END) END")


def _string_array(base: str, path: str) -> str:
    return (f"CASE WHEN json_type({base}, '{path}') = 'ARRAY' THEN list_transform("
            f"CAST({base}->'{path}' AS JSON[]), lambda x: x->>'$') END")


def _ts(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
            f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END")


def _flat_columns() -> list[str]:
    cols = []
    for struct, prefix, fields in [("producer", "producer_", PRODUCER.fields),
                                   ("truck", "truck_", TRUCK.fields),
                                   ("location", "location_", LOCATION.fields),
                                   ("weather", "weather_", WEATHER.fields)]:
        for f in fields:
            name = "truck_id" if (struct == "truck" and f.name == "truck_id") else prefix + f.name
            cols.append(f"{_scalar('j', f'$.{struct}.{f.name}', f.dataType)} AS {name}")
    return cols


# The deduplicated events (before rules) and the two splits, as CTEs.
SILVER_CTES = f"""
parsed AS (
  SELECT landed_at, source_file, line_no, value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM event_lines
),
flat AS (
  SELECT
    CASE WHEN regexp_matches(value, '"event_id":\\s*"[^"]*",\\s*"event_id":')
         THEN regexp_extract(value, '"event_id":\\s*"[^"]*",\\s*"event_id":\\s*"([^"]*)"', 1)
         ELSE j->>'$.event_id' END AS event_id,
    j->>'$.event_type' AS event_type,
    j->>'$.event_version' AS event_version,
    {_ts("j->>'$.event_timestamp'")} AS event_timestamp,
    {", ".join(_flat_columns())},
    CASE WHEN json_type(j, '$.failure') = 'OBJECT' THEN 1 END AS has_failure,
    CASE WHEN json_type(j, '$.repair') = 'OBJECT' THEN 1 END AS has_repair,
    j, landed_at AS _ingestion_timestamp, source_file AS _source_file, line_no
  FROM parsed
),
dedup AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY event_id
          ORDER BY _ingestion_timestamp DESC, _source_file DESC, line_no DESC) = 1
),
clean AS (
  SELECT * FROM dedup
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL
    AND event_timestamp IS NOT NULL AND truck_id IS NOT NULL
),
failures_all AS (
  SELECT event_id, event_timestamp, {", ".join(FAILURE_COLUMNS[2:19])},
    j->>'$.failure.failure_id' AS failure_id,
    {_ts("j->>'$.failure.failure_timestamp'")} AS failure_timestamp,
    j->>'$.failure.failure_type' AS failure_type,
    j->>'$.failure.failure_code' AS failure_code,
    j->>'$.failure.severity' AS severity,
    {_string_array('j', '$.failure.symptoms')} AS symptoms,
    {_string_array('j', '$.failure.diagnostics.fault_codes')} AS fault_codes,
    {", ".join(_scalar('j', '$.failure.diagnostics.sensor_readings.' + s, T.DoubleType()) + ' AS ' + s for s in SENSOR_COLUMNS)},
    weather_condition, weather_temperature_f, weather_humidity_pct, weather_wind_mph,
    weather_visibility_miles, weather_severity_level, _ingestion_timestamp, _source_file
  FROM clean WHERE event_type = 'FAILURE'
),
failure_events AS (SELECT * FROM failures_all WHERE failure_id IS NOT NULL),
repairs_all AS (
  SELECT {", ".join(REPAIR_COLUMNS[:12])},
    j->>'$.repair.repair_id' AS repair_id,
    j->>'$.repair.addresses_failure_id' AS addresses_failure_id,
    j->>'$.repair.repair_status' AS repair_status,
    j->>'$.repair.repair_category' AS repair_category,
    {_scalar('j', '$.repair.labor_hours', T.DoubleType())} AS labor_hours,
    {_ts("j->>'$.repair.repair_start_timestamp'")} AS repair_start_timestamp,
    {_ts("j->>'$.repair.repair_end_timestamp'")} AS repair_end_timestamp,
    j->>'$.service.vendor_id' AS vendor_id,
    j->>'$.service.vendor_name' AS vendor_name,
    {_struct_array('j', '$.service.technicians', TECHNICIAN)} AS technicians,
    {_struct_array('j', '$.service.parts_used', PART)} AS parts_used,
    _ingestion_timestamp, _source_file
  FROM clean WHERE event_type = 'REPAIR'
),
repair_events AS (SELECT * FROM repairs_all WHERE repair_id IS NOT NULL)
"""

FAILURE_EVENTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM failure_events"

REPAIR_EVENTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM repair_events"

CURRENT_OPEN_FAILURES_SQL = f"""WITH {SILVER_CTES}
SELECT f.* FROM failure_events f
WHERE NOT EXISTS (SELECT 1 FROM repair_events r WHERE r.addresses_failure_id = f.failure_id)
"""
