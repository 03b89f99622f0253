"""Operators on the stored tables, checked against DuckDB statements and brute force."""

import glob
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.functions.keys import surrogate_keys
from fleetlake.operators import downtime, ml, silver_sql
from fleetlake.plans.maintenance import MaintenanceModel
from fleetlake.plans.upserts import apply_trip_changes, merge_truck_snapshots, read_current_trips
from fleetlake.plans.versioned import read_version
from fleetlake.operators.revenue import current_trips
from fleetlake.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark, sf_small):
    return MaintenanceModel(spark, sf_small)


def duck(root, sql):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(root, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con.sql(sql).df()


def test_silver_matches_duckdb(model, sf_small):
    for df, sql, key in [(model.failures, silver_sql.FAILURE_EVENTS_SQL, "event_id"),
                         (model.current_open_failures, silver_sql.CURRENT_OPEN_FAILURES_SQL,
                          "event_id")]:
        got = df.select(key, "failure_id", "truck_id", "severity", "engine_temp_f",
                        "location_site_id").toPandas().sort_values(key).reset_index(drop=True)
        want = duck(sf_small, sql)[got.columns].sort_values(key).reset_index(drop=True)
        pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_repairs_match_duckdb(model, sf_small):
    cols = ["event_id", "repair_id", "addresses_failure_id", "labor_hours", "vendor_id"]
    got = model.repairs.select(*cols).toPandas().sort_values("event_id").reset_index(drop=True)
    want = duck(sf_small, silver_sql.REPAIR_EVENTS_SQL)[cols].sort_values(
        "event_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_truck_downtime_counts_union_once(model):
    fact = model.fact_truck_downtime.toPandas()
    assert (fact.groupby(["truck_id", "downtime_date"]).total_hours.sum() <= 24 + 1e-9).all()
    iv = downtime.downtime_intervals(model.failures, model.failure_downtime,
                                     model.outages).toPandas()
    union = 0.0
    for _, g in iv.groupby("truck_id"):
        end = None
        for s, e in sorted(zip(g.start, g.end)):
            if end is None or s > end:
                union += (e - s).total_seconds()
                end = e
            elif e > end:
                union += (e - end).total_seconds()
                end = e
    assert abs(fact.total_hours.sum() - union / 3600) < 1e-6


def test_recurrence_matches_brute_force(model):
    got = model.failure_recurrence.toPandas().set_index("event_id")
    f = model.failures.select("event_id", "truck_id", "failure_type",
                              "failure_timestamp").toPandas()
    f = f.dropna(subset=["truck_id", "failure_timestamp"])
    for _, g in f.groupby("truck_id"):
        g = g.sort_values(["failure_timestamp", "event_id"]).reset_index(drop=True)
        for i, row in g.iterrows():
            prev = g.iloc[:i]
            hours = None if i == 0 else (row.failure_timestamp
                                         - prev.failure_timestamp.iloc[-1]).total_seconds() / 3600
            same = prev[(prev.failure_type == row.failure_type)
                        & (row.failure_timestamp - prev.failure_timestamp
                           <= pd.Timedelta(days=7))]
            repeat = row.failure_type is not None and len(same) > 0
            r = got.loc[row.event_id]
            assert bool(r.is_repeat_failure) == repeat
            if hours is None:
                assert pd.isna(r.time_since_last_failure_hours)
            else:
                assert abs(r.time_since_last_failure_hours - hours) < 1e-9


def test_repair_effectiveness_matches_brute_force(model):
    got = downtime.repair_effectiveness(model.repairs, model.failures,
                                        model.dim_failure_type).toPandas().set_index("event_id")
    f = model.failures.select("failure_id", "event_id", "truck_id", "failure_type",
                              "failure_timestamp").toPandas()
    r = model.repairs.select("event_id", "truck_id", "addresses_failure_id",
                             "repair_end_timestamp").toPandas()
    for _, rep in r.iterrows():
        own = f[f.failure_id == rep.addresses_failure_id].sort_values("event_id")
        ftype = own.failure_type.iloc[-1] if len(own) else None
        out = got.loc[rep.event_id]
        if ftype is None or pd.isna(rep.repair_end_timestamp):
            assert pd.isna(out.recurred)
            continue
        later = f[(f.truck_id == rep.truck_id) & (f.failure_type == ftype)
                  & (f.failure_timestamp > rep.repair_end_timestamp)
                  & (f.failure_timestamp <= rep.repair_end_timestamp + pd.Timedelta(days=7))]
        assert bool(out.recurred) == (len(later) > 0)


def test_surrogate_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7 % 5000).alias("k"))
    keyed = surrogate_keys(df, [F.col("k")], "sk").toPandas().sort_values("k")
    assert keyed.sk.tolist() == list(range(1, 5001))


def test_exact_auc_matches_pairwise_count(spark):
    rows = [(0.1, 0.0), (0.4, 1.0), (0.35, 0.0), (0.8, 1.0), (0.4, 0.0), (0.9, 1.0), (0.2, 1.0)]
    df = spark.createDataFrame(rows, "failure_probability double, label double") \
              .withColumn("g", F.lit(1))
    auc = ml.exact_auc(df, ["g"]).first()["auc"]
    pos = [p for p, y in rows if y == 1.0]
    neg = [p for p, y in rows if y == 0.0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(auc - pairs / (len(pos) * len(neg))) < 1e-12


def test_trip_upsert_is_idempotent_and_equals_latest(spark, sf_small, tmp_path):
    trips = read_table(spark, sf_small, "trips")
    t = F.unix_micros("updated_at")
    mid = trips.select(F.percentile(t, 0.5)).first()[0]
    table = str(tmp_path / "current_trips")
    assert apply_trip_changes(spark, table, trips.filter(t < mid), 1)
    assert not apply_trip_changes(spark, table, trips.filter(t < mid), 1)
    assert apply_trip_changes(spark, table, trips.filter(t >= mid), 2)
    got = read_current_trips(spark, table)
    want = current_trips(trips)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_truck_history_merge_equals_full_build(spark, sf_small, model, tmp_path):
    snaps = read_table(spark, sf_small, "truck_snapshots")
    t = F.unix_micros("extracted_at")
    mid = snaps.select(F.percentile(t, 0.5)).first()[0]
    dim, arch = str(tmp_path / "dim"), str(tmp_path / "arch")
    merge_truck_snapshots(spark, dim, arch, snaps.filter(t < mid), 1)
    first = read_version(spark, dim).select("truck_id", "effective_start_date", "truck_sk")
    merge_truck_snapshots(spark, dim, arch, snaps.filter(t >= mid), 2)
    merged = read_version(spark, dim)
    cols = [c for c in merged.columns if c != "truck_sk"]
    full = model.dim_truck.select(*cols)
    assert merged.select(*cols).exceptAll(full).count() == 0
    assert full.exceptAll(merged.select(*cols)).count() == 0
    assert merged.select("truck_sk").distinct().count() == merged.count()
    kept = first.join(merged.select("truck_id", "effective_start_date",
                                    F.col("truck_sk").alias("after")),
                      ["truck_id", "effective_start_date"])
    assert kept.filter(F.col("truck_sk") != F.col("after")).count() == 0
