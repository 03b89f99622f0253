"""Survival, sequences, shifts, stock, conflicts, restatements and trends against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from fleetlake.operators import (downtime, haulage, ml, reliability, restated, revenue, sequences,
                                 survival)
from fleetlake.plans.maintenance import MaintenanceModel
from fleetlake.sources.tables import stored

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def fleet(spark, odd_dir):
    """The maintenance tables of the odd rows: repeated keys, missing values, broken lines."""
    model = MaintenanceModel(spark, odd_dir)
    model.failures = stored(model.failures, "test-failures")
    model.repairs = stored(reliability.repair_durations(model.repairs), "test-repairs")
    return model


def intervals(failures):
    """(failure, length, failed again) by walking through each truck's failures."""
    known = sorted((f for f in failures if f.truck_id and f.failure_timestamp),
                   key=lambda f: (f.truck_id, f.failure_timestamp, f.event_id))
    end = max(f.failure_timestamp for f in known)
    for f, after in zip(known, [*known[1:], None]):
        again = after is not None and after.truck_id == f.truck_id
        yield f, (after.failure_timestamp if again else end) - f.failure_timestamp, again


def test_survival_counts_trucks_that_have_not_failed_since(fleet):
    lasted = defaultdict(list)
    for f, length, again in intervals(fleet.failures.collect()):
        model = f"{f.truck_make} {f.truck_model}" if f.truck_make and f.truck_model else None
        lasted[model].append((length // DAY, again))
    wanted = {}
    for model, rows in lasted.items():
        share = 1.0
        for day in sorted({d for d, again in rows if again}):
            at_risk = sum(d >= day for d, _ in rows)
            failed = sum(d == day and again for d, again in rows)
            share *= 1 - failed / at_risk
            wanted[model, day] = (at_risk, failed, pytest.approx(share))
    got = survival.failure_survival(fleet.failures).collect()
    assert {(r.truck_model, r.day): tuple(r)[2:] for r in got} == wanted and len(got) == len(wanted)


def test_failure_time_model_reaches_the_greatest_likelihood(spark):
    dice = np.random.default_rng(4)
    traits = dice.uniform(0, 3, (800, 3))
    hours = np.exp(4 - 0.4 * traits[:, 0] + 0.2 * traits[:, 1] + 0.7 * np.log(dice.exponential(size=800)))
    cut = dice.uniform(20, 200, 800)
    rows = [(*map(float, x), float(min(h, c)), float(h <= c)) for x, h, c in zip(traits, hours, cut)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in
                                                  [*survival.TRAITS, "hours", "censor"]))
    terms = survival.failure_time_drivers(frame, survival.fit_failure_times(frame)).collect()

    data = np.array(rows)
    x, t, ended = np.c_[np.ones(800), data[:, :3]], np.log(data[:, 3]), data[:, 4]

    def likelihood(b):
        z = (t - x @ b[:-1]) / b[-1]
        return (ended * (z - t - math.log(b[-1])) - np.exp(z)).sum()

    found = np.array([r.coefficient for r in terms])
    assert terms[0].log_likelihood == pytest.approx(likelihood(found), rel=1e-9)
    assert (terms[0].intervals, terms[0].failures) == (800, int(ended.sum()))
    for k, step in product(range(5), (1e-3, -1e-3, 1e-2, -1e-2)):  # no neighbour is better
        near = found.copy()
        near[k] += step
        assert likelihood(near) <= likelihood(found) + 1e-6 * abs(likelihood(found))


def test_sequences_equal_a_search_of_all_histories(spark):
    dice = np.random.default_rng(8)
    rows = [(f"T{dice.integers(12)}", dt.datetime(2026, 1, 1) + int(dice.integers(60 * 8)) * 3 * HOUR,
             "ABCD"[dice.integers(4)]) for _ in range(150)]
    rows += [(None, rows[0][1], "A"), ("T1", None, "A"), ("T1", rows[0][1], None), rows[3]]
    frame = spark.createDataFrame(rows, "truck_id string, failure_timestamp timestamp, failure_code string")
    history = defaultdict(set)
    for truck, at, code in rows:
        if truck and at and code:
            history[truck].add((at, code))

    def follows(truck, pattern):
        ends = {at for at, code in history[truck] if code == pattern[0]}
        for code in pattern[1:]:
            ends = {at for at, c in history[truck] if c == code
                    and any(dt.timedelta(0) < at - e <= 7 * DAY for e in ends)}
        return bool(ends)

    wanted, level = {}, [()]
    while level:
        longer = [(*p, c) for p in level for c in "ABCD"]
        counts = {p: sum(follows(t, p) for t in history) for p in longer}
        level = [p for p, n in counts.items() if n >= max(5, 0.05 * len(history))]
        wanted |= {p: (counts[p], counts[p] / len(history),
                       counts[p] / wanted[p[:-1]][0] if p[1:] else None) for p in level}
    got = sequences.failure_sequences(frame, least=5).collect()
    assert {tuple(r.pattern): tuple(r)[1:] for r in got} == wanted and len(got) == len(wanted)
    assert max(map(len, wanted)) > 2
    assert sequences.failure_sequences(frame.limit(0)).collect() == []


def test_sequences_keep_only_ends_of_listed_patterns(spark, monkeypatch):
    # Made up: one truck fails every hour with any of ten codes, five others only with A, then B.
    rows = [("busy", dt.datetime(2026, 1, 1) + k * HOUR, "ABCDEFGHIJ"[k % 10]) for k in range(300)]
    rows += [(f"T{t}", dt.datetime(2026, 1, 1 + day), code) for t in range(5) for day, code in ((0, "A"), (1, "B"))]
    frame = spark.createDataFrame(rows, "truck_id string, failure_timestamp timestamp, failure_code string")
    ends = []

    def counted(df, name):
        kept = stored(df, name)
        if name == "pattern-ends":
            ends.append(kept.count())
        return kept

    monkeypatch.setattr(sequences, "stored", counted)
    got = {tuple(r.pattern): r.trucks for r in sequences.failure_sequences(frame).collect()}
    assert got == {("A",): 6, ("B",): 6, ("A", "B"): 6}
    assert ends == [30 + 30 + 10, 30 + 5]


def test_shifts_equal_day_by_day_sums(spark, fleet):
    daily = stored(fleet.fact_truck_downtime, "test-downtime")
    # Made up: one truck that gets much worse, one that is steady, one with planned downtime only.
    more = [("worse", dt.date(2026, 2, 1) + k * DAY, 9.0) for k in range(40)]
    more += [("planned", dt.date(2026, 2, 1), 0.0)]
    rows = daily.select("truck_id", "downtime_date", "unplanned_hours")
    rows = stored(rows.union(spark.createDataFrame(more, rows.schema)), "test-shifts")
    hours, dates = defaultdict(Counter), [r.downtime_date for r in rows.collect()]
    for r in rows.collect():
        hours[r.truck_id][r.downtime_date] += r.unplanned_hours
    first, n = min(dates), (max(dates) - min(dates)).days + 1
    wanted = {}
    for truck, x in hours.items():
        x = np.array([x[first + k * DAY] for k in range(n)])
        sums = np.r_[0, (x - x.mean()).cumsum()[:-1]]
        k, spread = int(np.argmin(np.round(sums, 9))), x.std(ddof=1)
        wanted[truck] = (None, None, None, 0.0, False) if k == 0 or spread == 0 else (
            first + k * DAY, pytest.approx(x[:k].mean()), pytest.approx(x[k:].mean()),
            pytest.approx(score := -sums[k] / (spread * n ** 0.5)), bool(score > 1.36))
    got = {r.truck_id: tuple(r)[1:] for r in downtime.downtime_shifts(rows).collect()}
    assert got == wanted and got["worse"][4] and got["worse"][0] == dt.date(2026, 2, 1)


def test_stock_covers_the_wanted_share_of_all_weeks(fleet):
    demand = defaultdict(Counter)
    for r in fleet.repairs.collect():
        for part in r.parts_used or []:
            if None not in (part.part_id, part.quantity, r.location_site_id, r.repair_start_timestamp):
                demand[r.location_site_id, part.part_id][r.repair_start_timestamp.date()] += part.quantity
    dates = [d for days in demand.values() for d in days]
    first, n = min(dates), (max(dates) - min(dates)).days + 1
    wanted = {}
    for key, days in demand.items():
        x = [days[first + k * DAY] for k in range(n)]
        runs = sorted(sum(x[k:k + 7]) for k in range(max(n - 6, 1)))
        wanted[key] = (sum(x), runs[-1], runs[math.ceil(len(runs) * 95 / 100) - 1])
    got = reliability.parts_stock_levels(fleet.repairs).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == wanted and len(got) == len(wanted)


def test_conflicts_equal_minutes_counted_one_by_one(spark):
    dice = np.random.default_rng(2)
    start = dt.datetime(2026, 1, 5, 20)
    minute = dt.timedelta(minutes=1)
    span = lambda: (at := start + int(dice.integers(700)) * minute, at + int(dice.integers(0, 90)) * minute)
    trips = [(n, f"T{dice.integers(3)}", int(dice.integers(4)), *span(), None if n % 5 else 1.5)
             for n in range(40)]
    trips += [(40, "T9", 9, start, start + HOUR, 2.0), (41, "T9", 9, start + HOUR, start + 2 * HOUR, 2.0),
              (42, "T9", 8, start, None, 2.0), (43, None, None, start, start + HOUR, 2.0)]
    down = [(f"T{dice.integers(4)}", *span()) for _ in range(12)] + [("T0", start, start + 50 * HOUR)]
    down = [d for d in down if d[2] > d[1]]
    minutes = lambda a, b: {a + k * minute for k in range((b - a) // minute)} if a and b else set()
    wanted = {}
    for n, truck, driver, a, b, money in trips:
        others = [t for t in trips if t[0] != n]
        for conflict, busy in (
                ("truck_busy", [minutes(t[3], t[4]) for t in others if truck is not None and t[1] == truck]),
                ("driver_busy", [minutes(t[3], t[4]) for t in others if driver is not None and t[2] == driver]),
                ("truck_down", [minutes(*d[1:]) for d in down if d[0] == truck])):
            if covered := len(minutes(a, b) & set().union(*busy)):
                wanted[n, conflict] = (truck, driver, money, pytest.approx(covered / 60))
    got = haulage.trip_conflicts(
        spark.createDataFrame(trips, "trip_id long, truck_id string, driver_id long, departed_at timestamp, "
                                     "arrived_at timestamp, trip_revenue double"),
        spark.createDataFrame(down, "truck_id string, start timestamp, end timestamp")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == wanted and len(got) == len(wanted)


def test_restated_weeks_equal_a_replay(fleet):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in restated.restated_failures(fleet.bronze).collect()}
    last = fleet.bronze.agg({"_ingestion_timestamp": "max"}).first()[0]
    assert all(dt.datetime.combine(week + (7 + after) * DAY, dt.time()) <= last for week, after in got)
    for week, after in [min(got), max(got), sorted(got)[len(got) // 2]]:
        known_at = dt.datetime.combine(week + (7 + after) * DAY, dt.time())
        known = MaintenanceModel(fleet.spark, fleet.root, lines=fleet.lines.filter(
            fleet.lines.landed_at <= known_at))
        in_week = lambda rows: [f for f in rows.collect() if f.failure_timestamp
                                and week <= f.failure_timestamp.date() < week + 7 * DAY]
        failures = in_week(known.failures)
        assert got[week, after] == (len(failures), sum(f.severity == "CRITICAL" for f in failures),
                                    len(in_week(known.current_open_failures)))


def test_cost_trends_equal_fitted_lines(fleet):
    features = stored(ml.equipment_features(fleet.failures, fleet.repairs), "test-features")
    repairs = [r for r in fleet.repairs.collect() if r.repair_start_timestamp and r.repair_cost]
    got = ml.cost_trends(features, fleet.repairs).collect()
    assert len(got) == features.count()
    for row in got:
        for days, slope in ((30, row.cost_trend_30d), (90, row.cost_trend_90d)):
            cost = [0.0] * days
            for r in repairs:
                at = days - (row.feature_date - r.repair_start_timestamp.date()).days
                if r.truck_id == row.truck_id and 0 <= at < days and r.event_timestamp.date() < row.feature_date:
                    cost[at] += r.repair_cost
            assert slope == pytest.approx(np.polyfit(range(days), cost, 1)[0], abs=1e-6)


def test_capacity_and_repricing_of_a_few_trips(spark):
    january, february = dt.datetime(2026, 1, 9), dt.datetime(2026, 2, 1)
    trips = spark.createDataFrame([
        (1, 1, "T", january, 10.0, 25.0, 100.0), (2, 1, "T", january, 30.0, 10.0, None),
        (3, 2, "T", february, 5.0, 10.0, 90.0), (4, 3, "T", february, 15.0, None, 60.0),
        (5, 9, "U", january, 1.0, 1.0, 1.0)],
        "trip_id long, job_id long, truck_id string, departed_at timestamp, trip_miles double, "
        "load_tons double, trip_revenue double")
    versions = spark.createDataFrame(
        [("T", january.date(), february.date(), 20.0), ("T", february.date(), None, 10.0),
         ("U", january.date(), None, None)],
        "truck_id string, effective_start_date date, effective_end_date date, capacity_tons double")
    got = {(r.truck_id, r.month.month): tuple(r)[2:] for r in revenue.capacity_kpis(trips, versions).collect()}
    assert got == {("T", 1): (2, 0, 1, 40.0, 35.0, 100.0, 0.875, 2.5),
                   ("T", 2): (2, 0, 0, 20.0, 10.0, 150.0, 0.5, 7.5),
                   ("U", 1): (1, 1, 0, 0.0, 0.0, 0.0, None, None)}

    jobs = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "job_id long, pricing_model_id int")
    models = spark.createDataFrame([(1, "load"), (2, "mile"), (3, "month"), (4, "ton")],
                                   "pricing_model_id int, rate_unit string")
    offers = {tuple(r)[:2]: tuple(r)[2:] for r in revenue.reprice_jobs(trips, jobs, models).collect()}
    assert offers == {
        (1, 1): (True, 100.0, 100.0, False), (1, 2): (False, 100.0, 180.0, True),
        (2, 1): (False, 90.0, 100.0, True), (2, 2): (True, 90.0, 90.0, False),
        (3, 1): (False, 60.0, 100.0, False), (3, 2): (False, 60.0, 270.0, True),
        **{(job, model): (False, money, None, False)
           for job, money in ((1, 100.0), (2, 90.0), (3, 60.0)) for model in (3, 4)}}
