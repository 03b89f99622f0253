"""Bronze ingestion of landed maintenance event lines.

A landed line is one JSON object.  It is parsed against the fixed event
contract; whatever the contract cannot hold is kept in ``_rescued_data`` so
that nothing is lost and the schema never changes.  Lineage columns record the
file each row came from and when that file landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.functions.json import (is_json_object, rescue_parts, rescued_data,
                                     top_level_members, with_columns_once)
from fleetlake.schemas import EVENT_SCHEMA

BRONZE_LINEAGE = ["_rescued_data", "_ingestion_timestamp", "_source_file", "_line_no"]


def parse_event_json(text: Column) -> Column:
    """The typed event struct of a JSON line (a repeated key takes its last value)."""
    return F.from_json(text, EVENT_SCHEMA)


def bronze_events(lines: DataFrame, rescue: bool = True) -> DataFrame:
    """Parse landed lines into bronze rows.

    ``lines`` holds ``value`` (the text), ``source_file``, ``landed_at`` and
    optionally ``line_no``.  The result has the 13 event fields, then
    ``_rescued_data``, ``_ingestion_timestamp`` (when the file landed),
    ``_source_file`` and ``_line_no``.  A broken line gives a row of NULL
    fields whose text is kept whole in ``_rescued_data``.  Map-only work: no
    shuffle.
    """
    line_no = F.col("line_no") if "line_no" in lines.columns else F.lit(None).cast("int")
    parsed = F.when(is_json_object(F.col("value")), parse_event_json(F.col("value")))
    once = with_columns_once(
        lines.select(F.col("value"), F.col("landed_at").alias("_ingestion_timestamp"),
                     F.col("source_file").alias("_source_file"),
                     line_no.cast("int").alias("_line_no")),
        _e=parsed)
    if rescue:
        once = with_columns_once(once, _m=F.when(F.col("_e").isNotNull(),
                                                top_level_members(F.col("value"))))
        once = with_columns_once(once, _r=rescue_parts(F.col("value"), F.col("_e"), EVENT_SCHEMA,
                                                       F.col("_m")))
        rescued = rescued_data(F.col("value"), F.col("_r"))
    else:
        rescued = F.lit(None).cast("string")
    return once.select(
        *[F.col("_e")[f.name].alias(f.name) for f in EVENT_SCHEMA.fields],
        rescued.alias("_rescued_data"), "_ingestion_timestamp", "_source_file", "_line_no",
    )
