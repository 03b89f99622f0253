"""Live views of failures, kept in keyed streaming state.

Open failures pass through two queries.  The first remembers the current copy of each event
and passes on only what changed in it; the second remembers each failure's repairs and places
and passes on how the number of open failures moved at a site.  Late repairs, corrected copies and
copies that arrive out of order are settled as in the batch tables, which the sums equal.

Events and failures are dealt out to groups with a common state each.  A trigger works on the groups that
its new lines touch.

All queries append to files with a checkpoint, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlake.functions.quality import CLEAN_RULES, drop_rules
from fleetlake.operators.silver import flatten_events
from fleetlake.plans.versioned import path_exists
from fleetlake.sources.events import bronze_events

#: A call with state costs as much as thousands of rows, so keys share this many states.
GROUPS = 1024
HELD = "held string"
CHANGES = "event_id string, sign int, role string, failure_id string, site_id string"
MOVES = "site_id string, open_failures long"


def landed_order(ingested: str = "_ingestion_timestamp") -> list:
    """When a copy landed, its file and its line, as plain values that sort like the copies."""
    return [F.unix_micros(ingested).alias("landed"), F.coalesce("_source_file", F.lit("")).alias("file"),
            F.coalesce("_line_no", F.lit(-1)).cast("long").alias("line")]


def event_links(lines: DataFrame) -> DataFrame:
    """Each copy of an event with the failure that it reports or repairs, if it counts as either."""
    events = flatten_events(bronze_events(lines, rescue=False)).filter("event_id IS NOT NULL")
    valid = reduce(lambda a, b: a & b, [r.passes() for r in drop_rules(CLEAN_RULES)])
    fails = valid & (F.col("event_type") == "FAILURE") & F.col("failure.failure_id").isNotNull()
    repairs = (valid & (F.col("event_type") == "REPAIR") & F.col("repair.repair_id").isNotNull()
               & F.col("repair.addresses_failure_id").isNotNull())
    return events.select(
        "event_id", *landed_order(), F.when(fails, "failure").when(repairs, "repair").alias("role"),
        F.when(fails, F.col("failure.failure_id")).when(
            repairs, F.col("repair.addresses_failure_id")).alias("failure_id"),
        F.when(fails, F.col("location_site_id")).alias("site_id"))


def in_groups(rows: DataFrame, key: str) -> GroupedData:
    """Deal the keys out to ``GROUPS`` groups with a common state each."""
    return rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("_group")


def values(frames: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    """The rows of the frames as plain values."""
    for frame in frames:
        frame = frame[list(columns)].astype(object)
        yield from zip(*(frame[c].where(frame[c].notna(), None).tolist() for c in columns))


def held_keys(state: GroupState) -> dict:
    """What the group remembers of each of its keys."""
    return json.loads(state.get[0]) if state.exists else {}


def current_copies(group: tuple, frames: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
    """Withdraw each event's earlier copy and pass on the new one, if what it says differs."""
    held, newest, changes = held_keys(state), {}, []
    for event, *copy in values(frames, "event_id", "landed", "file", "line", "role", "failure_id", "site_id"):
        if event not in newest or copy[:3] > newest[event][:3]:
            newest[event] = copy
    for event, copy in newest.items():
        before = held.get(event, [-1, "", -1, None, None, None])
        if copy[:3] > before[:3]:
            held[event] = copy
            if copy[3:] != before[3:]:
                changes += [(event, sign, *c[3:]) for sign, c in ((-1, before), (1, copy)) if c[3]]
    state.update((json.dumps(held),))
    if changes:
        yield pd.DataFrame(changes, columns=["event_id", "sign", "role", "failure_id", "site_id"])


def open_moves(group: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How changes of failures move the number of open failures at their sites."""
    held, changed, moves = held_keys(state), {}, Counter()
    for failure, role, site, sign in values(frames, "failure_id", "role", "site_id", "sign"):
        changed.setdefault(failure, Counter())[role, site if role == "failure" else None] += sign
    for failure, changes in changed.items():
        repairs, places = held.pop(failure, (0, []))
        sites = Counter(dict(places))
        if repairs == 0:
            moves.subtract(sites)
        for (role, site), n in changes.items():
            if role == "repair":
                repairs += n
            else:
                sites[site] += n
        if repairs == 0:
            moves.update(sites)
        places = [(site, n) for site, n in sites.items() if n]
        if repairs or places:
            held[failure] = repairs, places
    state.update((json.dumps(held),))
    moved = [(site, n) for site, n in moves.items() if n]
    if moved:
        yield pd.DataFrame(moved, columns=["site_id", "open_failures"])


def appended(frame: DataFrame, folder: str, name: str, available_now: bool):
    writer = frame.writeStream.format("parquet").outputMode("append").option(
        "path", os.path.join(folder, name)).option(
        "checkpointLocation", os.path.join(folder, "_checkpoints", name))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_event_changes(lines: DataFrame, folder: str, available_now: bool = True):
    """Start the query that appends to ``folder`` what changed in each event."""
    changes = in_groups(event_links(lines), "event_id").applyInPandasWithState(
        current_copies, CHANGES, HELD, "append", GroupStateTimeout.NoTimeout)
    return appended(changes, folder, "changes", available_now)


def start_open_failures(spark: SparkSession, folder: str, available_now: bool = True):
    """Start the query that turns the changes in ``folder`` into moves of the open failures."""
    changes = spark.readStream.schema(CHANGES).parquet(os.path.join(folder, "changes"))
    moves = in_groups(changes, "failure_id").applyInPandasWithState(
        open_moves, MOVES, HELD, "append", GroupStateTimeout.NoTimeout)
    return appended(moves, folder, "moves", available_now)


def update_open_failures(lines: DataFrame, folder: str) -> None:
    """Take in all new lines once, then stop."""
    start_event_changes(lines, folder).awaitTermination()
    if path_exists(lines.sparkSession, os.path.join(folder, "changes")):
        start_open_failures(lines.sparkSession, folder).awaitTermination()


def open_failures_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """The live view: open failures of every site that has any."""
    path = os.path.join(folder, "moves")
    moves = (spark.read.schema(MOVES).parquet(path) if path_exists(spark, path)
             else spark.createDataFrame([], MOVES))
    return moves.groupBy("site_id").agg(F.sum("open_failures").alias("open_failures")).filter(
        "open_failures != 0")


ALERTS = ("failure_id string, truck_id string, site_id string, severity string, "
          "reported_at timestamp, due_at timestamp")


def start_unattended_failures(lines: DataFrame, folder: str, hours: int = 24,
                              available_now: bool = True):
    """Start the query that appends an alert when a failure has waited ``hours`` for a repair.

    The clock is the landing time of the lines, which must arrive in that order.  A failure
    is due ``hours`` after its first report; the alert has its last report until then.  Each
    failure raises one alert at most, whatever is delivered again.
    """
    wait = hours * 3_600_000_000

    def follow(group: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Of a failure: its first report and the last one until it is due; None once it is settled.
        held, reports, repaired, alerts = held_keys(state), {}, {}, []
        for failure, role, *report in values(() if state.hasTimedOut else frames, "failure_id", "role", "landed",
                                             "file", "line", "truck_id", "site_id", "severity"):
            if held.get(failure, report) is None:
                continue
            if role == "failure":
                reports.setdefault(failure, []).append(report)
            else:
                repaired[failure] = min(report[0], repaired.get(failure, report[0]))
        for failure, copies in reports.items():
            first, *last = held.get(failure) or [min(r[0] for r in copies)]
            held[failure] = [first, *max([*([last] if last else []), *(
                r for r in copies if r[0] <= first + wait)], key=lambda r: r[:3])]
        for failure, landed in repaired.items():
            if failure not in held or landed <= held[failure][0] + wait:
                held[failure] = None
        clock = state.getCurrentWatermarkMs()
        for failure, kept in held.items():
            if kept and (kept[0] + wait) // 1000 < clock:
                alerts.append((failure, *kept[4:], *(pd.Timestamp(t, unit="us", tz="UTC")
                                                     for t in (kept[0], kept[0] + wait))))
                held[failure] = None
        state.update((json.dumps(held),))
        waiting = [kept[0] for kept in held.values() if kept]
        if waiting:
            state.setTimeoutTimestamp((min(waiting) + wait) // 1000)
        if alerts:
            yield pd.DataFrame(alerts, columns=[c.split()[0] for c in ALERTS.split(", ")])

    events = bronze_events(lines, rescue=False)
    fails = (F.col("event_type") == "FAILURE") & F.col("failure.failure_id").isNotNull()
    repairs = (F.col("event_type") == "REPAIR") & F.col("repair.addresses_failure_id").isNotNull()
    links = events.withWatermark("_ingestion_timestamp", "0 seconds").filter(fails | repairs).select(
        F.when(fails, F.col("failure.failure_id")).otherwise(
            F.col("repair.addresses_failure_id")).alias("failure_id"),
        F.col("_ingestion_timestamp").alias("landed_at"), F.when(fails, "failure").otherwise("repair")
        .alias("role"), *landed_order(), F.col("truck.truck_id").alias("truck_id"),
        F.col("location.site_id").alias("site_id"), F.col("failure.severity").alias("severity"))
    alerts = in_groups(links, "failure_id").applyInPandasWithState(
        follow, ALERTS, HELD, "append", GroupStateTimeout.EventTimeTimeout)
    return appended(alerts, folder, "alerts", available_now)


def unattended_failures(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts raised so far."""
    path = os.path.join(folder, "alerts")
    return (spark.read.schema(ALERTS).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], ALERTS))
