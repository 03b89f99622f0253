"""Repair clusters: at rest, and equal however rows are spread."""

import random

import pytest

from fleetlake.operators.ml import cluster_repairs, cluster_summary

POINTS = "repair_event_id string, duration_hours double, cost_usd double"


@pytest.fixture(scope="module")
def points(spark):
    draw = random.Random(5)
    return spark.createDataFrame(
        [(f"R{n}", draw.random() * 90 + n % 3, round(draw.expovariate(1 / 800), 2)) for n in range(3000)]
        + [("same", 4.0, 100.0)] * 400, POINTS)


def test_rows_sit_at_their_nearest_mean(points):
    rows = cluster_repairs(points).collect()
    members = [[(r.duration_hours, r.cost_usd) for r in rows if r.cluster == c] for c in range(3)]
    assert len(rows) == 3400 and all(members)
    means = [tuple(sum(axis) / len(m) for axis in zip(*m)) for m in members]
    assert [cost for _, cost in means] == sorted(cost for _, cost in means)
    for r in rows:
        far = [(r.duration_hours - h) ** 2 + (r.cost_usd - c) ** 2 for h, c in means]
        assert far[r.cluster] <= min(far) * (1 + 1e-6) + 1e-6


def test_clusters_do_not_depend_on_how_rows_are_spread(points):
    found = [sorted(map(tuple, cluster_repairs(points.repartition(parts)).collect())) for parts in (1, 7)]
    assert found[0] == found[1]


def test_few_points(spark, points):
    assert cluster_repairs(points.limit(0)).count() == 0
    two = spark.createDataFrame([("a", 1.0, 5.0), ("b", 1.0, 5.0), ("c", 2.0, 900.0)], POINTS)
    assert {r.repair_event_id: r.cluster for r in cluster_repairs(two).collect()} == {"a": 0, "b": 0, "c": 1}
    assert [r.event_count for r in cluster_summary(cluster_repairs(two)).collect()] == [2, 1]
