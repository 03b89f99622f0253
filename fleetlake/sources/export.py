"""Export of current events as time-ordered JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlake.functions.keys import latest_per_key
from fleetlake.functions.timestamps import parse_event_time
from fleetlake.operators.silver import COPY_ORDER
from fleetlake.schemas import EVENT_FIELDS


def current_event_lines(bronze: DataFrame) -> DataFrame:
    """The latest copy of every non-NULL event id as one JSON line, in file order.

    Columns: ``event_id``, ``event_timestamp`` (parsed), ``line``: the 13
    declared fields in declared order, NULL members written as explicit
    nulls, unknown fields left out, text values as sent.
    """
    b = bronze.filter(F.col("event_id").isNotNull()).select(
        *EVENT_FIELDS, *[F.col(c) for c in COPY_ORDER])
    latest = latest_per_key(b, ["event_id"], [F.col(c) for c in COPY_ORDER])
    return latest.select(
        "event_id",
        parse_event_time("event_timestamp").alias("event_timestamp"),
        F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"}).alias("line"),
    ).orderBy(F.asc_nulls_first("event_timestamp"), F.asc("event_id"))


def write_json_lines(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write the ``line`` column of ordered events as text files (append or overwrite).

    The global sort range-partitions the rows, so part files follow each
    other in event-time order and no task holds more than its range.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    events.select("line").write.mode(mode).text(path)
