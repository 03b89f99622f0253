"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned (ITQ) that turns vectors into balanced binary codes, so that similar vectors
differ in few bits.  Each table takes some of the bits; vectors that agree on them meet there.
Pairs whose whole codes are close are then compared by their original vectors, so no wrong
link is made.  The number of bits follows the number of vectors and so keeps the places where they
meet small.  Tables are added until pairs at the threshold itself, made from sampled vectors, meet
with the wanted probability; closer pairs meet more often.

Equal vectors count as one with their number.  A place that many vectors share is dealt out in
blocks, each pair of which is a task's work.  Links are counted where a pair meets first, and only
a spanning forest of them leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.llm.simhash import connect, forest
from fleetlake.sources.tables import read_table, stored

COSINE = 0.9
#: Share of pairs at the threshold that must meet, and of those, how many may lie beyond the radius.
RECALL, BEYOND = 0.97, 0.005
#: Most vectors that the codes are learned from.
SAMPLE = 10_000
#: Vectors wanted at one place of a table, on average, and compared there as one block at most.
PLACE, BLOCK = 2048, 4096
ROTATIONS, ROUNDS = 2, 30


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros; missing components are NaN."""
    sizes = np.diff(column.offsets.to_numpy()) * column.is_valid().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), flat.dtype if flat.dtype.kind == "f" else float)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors with length 1, in double precision."""
    wide = vectors.astype(float)
    wide /= np.abs(wide).max(1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


@dataclass
class Codes:
    """Binary codes of 64-bit words, and the tables: for each, a mask that selects its bits."""

    mean: np.ndarray
    axes: np.ndarray  # one column for each bit
    masks: np.ndarray  # one row for each table
    radius: int = 0

    def __call__(self, units: np.ndarray) -> np.ndarray:
        bits = (units - self.mean) @ self.axes > 0
        words = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
        return words.view(np.uint64)


def rotation(data: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A rotation that brings the data close to the corners of a cube, from a random start."""
    turn = np.linalg.qr(rng.normal(size=(data.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.sign(data @ turn).T @ data)
        turn = (left @ right).T
    return turn


def learn_codes(units: np.ndarray, count: int, cosine: float, recall: float = RECALL) -> Codes:
    """Codes learned from a sample, with tables for ``count`` vectors."""
    rng = np.random.default_rng(7)
    mean = units.mean(0)
    _, _, axes = np.linalg.svd(units - mean, full_matrices=False)
    axes = axes[:64].T
    data = (units - mean) @ axes
    codes = Codes(mean, np.hstack([axes @ rotation(data, rng) for _ in range(ROTATIONS)]),
                  np.zeros((0, 0), np.uint64))
    away = rng.normal(size=units.shape)
    away -= (away * units).sum(1, keepdims=True) * units
    length = np.linalg.norm(away, axis=1, keepdims=True)
    pairs = cosine * units + np.sqrt(1 - cosine ** 2) * away / np.where(length, length, 1)
    differ = codes(units) ^ codes(pairs)
    distance = np.bitwise_count(differ).sum(1, dtype=int)
    codes.radius = int(np.quantile(distance, 1 - BEYOND, method="higher"))
    near = distance <= codes.radius
    width = codes.axes.shape[1]
    size = min(int(np.log2(max(count / PLACE, 1))), width)
    masks, met = [], np.zeros(len(units), bool)
    while (met & near).mean() < recall:
        own = np.zeros((1, 64 * differ.shape[1]), bool)
        own[0, rng.choice(width, size, replace=False)] = True
        masks.append(np.packbits(own, axis=1).view(np.uint64)[0])
        met |= ~(differ & masks[-1]).any(1)
    codes.masks = np.array(masks)
    return codes


def usable_vectors(rows: DataFrame, width: int) -> DataFrame:
    """``vec_id``, ``vector`` as bytes and its digest ``key``; NULL where it can't be compared."""
    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width) + 0  # makes -0 equal 0
            good = np.isfinite(vectors).all(1) & vectors.any(1)
            made = [v.tobytes() if ok else None for v, ok in zip(vectors, good)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(made, pa.binary()),
                 pa.array([v and md5(v).digest() for v in made], pa.binary())],
                ["vec_id", "vector", "key"])
    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "embedding").mapInArrow(
        taken, f"vec_id {kind}, vector binary, key binary")


def met_links(own: dict, other: dict, same: bool, table: int, codes: Codes,
              cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between two blocks, or inside one, that no earlier table finds."""
    step = max(1, (1 << 20) // len(other["unit"]))
    for at in range(0, len(own["unit"]), step):
        differ = [a[at:at + step, None] ^ b for a, b in zip(own["code"].T, other["code"].T)]
        near = sum(np.bitwise_count(x).astype(np.uint8) for x in differ) <= codes.radius
        if same:
            near &= np.arange(at, at + len(near))[:, None] < np.arange(near.shape[1])
        a, b = np.nonzero(near)
        if len(a) * 8 > near.size:
            close = (own["unit"][at:at + step] @ other["unit"].T)[a, b] >= cosine
        else:
            close = np.concatenate([np.empty(0, bool)] + [
                np.einsum("ij,ij->i", own["unit"][at + a[k:k + 65536]],
                          other["unit"][b[k:k + 65536]]) >= cosine for k in range(0, len(a), 65536)])
        a, b = a[close], b[close]
        words = np.stack([x[a, b] for x in differ], 1)
        first = ~(words & codes.masks[table]).any(1)
        for mask in codes.masks[:table]:
            first &= (words & mask).any(1)
        yield at + a[first], b[first]


def found_links(distinct: DataFrame, codes: Codes, width: int, cosine: float) -> DataFrame:
    """Rows with ``n`` vectors linked to ``a``, and rows with links ``a``, ``b`` that connect."""
    sent = distinct.sparkSession.sparkContext.broadcast(codes)

    def numbers(column: pa.Array) -> np.ndarray:
        data = b"".join(column.to_pylist())
        wide = len(data) == 8 * width * len(column)
        return directions(np.frombuffer(data, float if wide else np.float32).reshape(-1, width))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = sent.value
        odd = np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            made = codes(numbers(batch.column("vector")))
            for table, mask in enumerate(codes.masks):
                place = np.zeros(len(made), np.uint64)
                for word in (made & mask).T:
                    place = (place ^ word) * odd
                    place ^= place >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(made), table, np.int32)), pa.array(place.view(np.int64)),
                     *[batch.column(c) for c in ("key", "n", "vector")]],
                    ["table", "place", "key", "n", "vector"])

    def compared(group: pa.Table) -> pa.Table:
        codes, group = sent.value, group.combine_chunks()
        units = numbers(group["vector"])
        print_, block = codes(units), group["block"].to_numpy()
        table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
        sides = [np.flatnonzero(block == x) for x in (low, high)]
        own, other = ({"unit": units[s], "code": print_[s]} for s in sides)
        weight, links = group["n"].to_numpy(), np.zeros(len(units), np.int64)
        edges, held = [], 0
        for a, b in met_links(own, other, low == high, table, codes, cosine):
            a, b = sides[0][a], sides[1][b]
            links += np.bincount(a, weight[b], len(units)).astype(np.int64)
            links += np.bincount(b, weight[a], len(units)).astype(np.int64)
            edges.append((a, b))
            held += len(a)
            if held > 1 << 21:
                edges, held = [forest(*map(np.concatenate, zip(*edges)))], 0
        a, b = forest(*map(np.concatenate, zip(*edges))) if edges else (links[:0], links[:0])
        some, keys = np.flatnonzero(links), group["key"].combine_chunks()
        return pa.table({
            "a": pa.concat_arrays([keys.take(pa.array(some)), keys.take(pa.array(a))]),
            "b": pa.concat_arrays([pa.nulls(len(some), pa.binary()), keys.take(pa.array(b))]),
            "n": np.concatenate([links[some], np.zeros(len(a), np.int64)])})

    rows = distinct.select("key", "n", "vector").mapInArrow(
        placed, "table int, place long, key binary, n long, vector binary")
    crowded = rows.groupBy("table", "place").agg(F.count("*").alias("held")).filter(
        F.col("held") > BLOCK).select("table", "place", F.ceil(F.col("held") / BLOCK).alias("blocks"))
    crowded = stored(crowded, "crowded-places")
    rows = rows.join(crowded, ["table", "place"], "left").withColumn(
        "block", F.when(F.col("blocks").isNull(), 0).otherwise(
            F.pmod(F.xxhash64("key"), F.col("blocks"))))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    return (rows.withColumn("with", met)
            .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
            .groupBy("table", "place", "low", "high")
            .applyInArrow(compared, "a binary, b binary, n long"))


def near_duplicate_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link at a cosine of ``cosine`` or more, equal ones included; ids may repeat.  Shorter vectors
    count as if zeros followed.  Vectors that are NULL, zero or not finite link with nothing.
    """
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    vectors = stored(usable_vectors(rows, max(width, 1)), "vectors")
    distinct = stored(vectors.filter("key IS NOT NULL").groupBy("key").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector")),
        "distinct-vectors")
    count = distinct.count()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # Digests come in no order that has to do with the vectors.
    sample = distinct.orderBy("key").limit(SAMPLE).select("vector").toPandas()["vector"]
    kind = np.float32 if len(sample[0]) == 4 * max(width, 1) else float
    units = directions(np.frombuffer(b"".join(sample), kind).reshape(len(sample), -1))
    found = stored(found_links(distinct, learn_codes(units, count, cosine), max(width, 1), cosine),
                   "vector-links")
    linked = found.filter("b IS NULL").groupBy("a").agg(F.sum("n").alias("linked"))
    groups = connect(found.filter("b IS NOT NULL").select("a", "b"))
    named = distinct.join(groups, distinct["key"] == groups["node"], "left").select(
        "key", "n", "first_id", F.coalesce("label", "key").alias("label"))
    least = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    result = named.join(least, "label").join(linked, named["key"] == linked["a"], "left").select(
        F.col("key").alias("own"), "component_id",
        (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return vectors.join(result, F.col("key") == F.col("own"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("own").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
        .alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links and the group that they connect it to."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
