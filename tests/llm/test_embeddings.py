"""Links between embeddings against all pairs of small tables."""

import numpy as np
import pytest

from fleetlake.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, cosine=0.9):
    """Links and components by comparing all pairs."""
    width = max(len(v) for _, v, _ in rows if v)
    data = np.array([[*v, *[0] * (width - len(v))] if v and None not in v else [0] * width
                     for _, v, _ in rows], np.float32).astype(float)
    with np.errstate(all="ignore"):
        units = data / np.linalg.norm(data, axis=1, keepdims=True)
        near = np.nan_to_num(units @ units.T) >= cosine
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    while True:
        after = np.array([min([label[k], *label[near[k]]]) for k in range(len(rows))])
        if (after == label).all():
            break
        label = after
    ids = [r[0] for r in rows]
    first = {k: min(ids[x] for x in np.flatnonzero(label == k)) for k in set(label.tolist())}
    return sorted((i, int(n), first[k], i == first[k])
                  for i, n, k in zip(ids, near.sum(1), label.tolist()))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    out = [rng.normal(size=12) for _ in range(60)]
    out += [out[0] + rng.normal(size=12) * 0.2 for _ in range(40)]  # a large group of near copies
    out += [out[k] + rng.normal(size=12) * 0.25 for k in range(20)]
    out += [out[3]] * 15 + [out[4] * 2]
    vectors = [v.tolist() for v in out]
    vectors += [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf"), *[1.0] * 11],
                [None, *[1.0] * 11], [1.0, 2.0], [1.0, 2.0, *[0.0] * 10], [-0.0, 3.0]]
    return [(1000 - 3 * n, v, n % 3) for n, v in enumerate(vectors)]


def test_small_tables_equal_all_pairs(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, embeddings.near_duplicate_vectors(frame).collect()))
    assert got == brute_force(rows)


def test_crowded_places_are_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, embeddings.near_duplicate_vectors(frame).collect()))
    assert got == brute_force(rows)


def test_pairs_at_the_threshold_are_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PLACE", 32)  # as many bits as a much larger table would take
    rng = np.random.default_rng(1)
    units = embeddings.directions(rng.normal(size=(1500, 48)))
    away = rng.normal(size=units.shape)
    away = embeddings.directions(away - (away * units).sum(1, keepdims=True) * units)
    near = 0.905 * units + np.sqrt(1 - 0.905 ** 2) * away
    rows = [(n, v.tolist(), 0) for n, v in enumerate(np.concatenate([units, near]))]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas()
    wanted = brute_force(rows)
    assert got.n_links.sum() >= 0.9 * sum(r[1] for r in wanted)
    most = {r[0]: r[1] for r in wanted}
    assert all(n <= most[i] for i, n in zip(got.vec_id, got.n_links))


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 0), (1, [0.0], 0), (None, [], 0)]):
        got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted(map(tuple, got), key=str) == sorted(((i, 0, i, True) for i, *_ in rows), key=str)
