"""Mixing sources to target weights by balanced sampling with the cube method.

Each document should be taken ``target / source size`` times on average.  The whole part of
that rate is taken outright; for the fraction, the cube method moves the inclusion
probabilities of three documents at a time along the direction that changes neither the
expected number of words nor of documents, until one of them becomes 0 or 1.  That runs in
bounded blocks of a source.  What stays undecided, a dozen documents of each block, goes through
the same flight again in blocks as large, made of what hundreds of blocks left, until a source has
one block; of its last dozen, the choice closest to the expected totals is taken.
"""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlake.sources.tables import read_table, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Documents in a block of the first flight, on average.
BLOCK = 4_000
#: Documents that each flight leaves for the landing, spread over all sizes.
HELD = 10
#: Blocks whose undecided documents make up one of the next flight: ``HELD`` and at most two each.
MERGED = BLOCK // (HELD + 2)
EPSILON = 1e-9


def n_words(text):
    """Number of words in a text column; 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    for c in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.size(F.array_remove(F.split(text, " "), "")).cast("long")


def source_targets(sizes: dict[str | None, int],
                   weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """What each source contributes, given the words that each one has.

    Sources in code point order, None last, weigh ``weights`` in turn and share the total size.
    No target exceeds ``MAX_REPEATS`` times its source's size; what is over goes to the others
    by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, rest, open_weight = {}, float(sum(sizes.values())), float(sum(weight.values()))
    for s in sorted(order, key=lambda s: MAX_REPEATS * sizes[s] / weight[s]):
        targets[s] = min(float(MAX_REPEATS * sizes[s]), rest * weight[s] / open_weight)
        rest, open_weight = rest - targets[s], open_weight - weight[s]
    return targets


def fly(sizes: list[float], shares: list[float], dice: random.Random) -> None:
    """Move ``shares`` until at most two lie strictly between 0 and 1."""
    open_units: list[int] = []
    for unit, share in enumerate(shares):
        if not EPSILON < share < 1 - EPSILON:
            shares[unit] = float(round(share))
            continue
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        a, b, c = (sizes[i] for i in open_units)
        move(shares, open_units, [b - c, c - a, a - b] if a != b or b != c else [1, -1, 0], dice)
        open_units = [i for i in open_units if 0 < shares[i] < 1]


def move(shares: list[float], units: list[int], way: list[float], dice: random.Random) -> None:
    """One random step along ``way`` or back that decides a unit and keeps expectations."""
    reach = []
    for sign in (1, -1):
        reach.append(min(((1 - shares[i]) if sign * w > 0 else shares[i]) / abs(w)
                         for i, w in zip(units, way) if w))
    step = reach[0] if dice.random() * (reach[0] + reach[1]) < reach[1] else -reach[1]
    for i, w in zip(units, way):
        share = shares[i] + step * w
        shares[i] = 0.0 if share < EPSILON else 1.0 if share > 1 - EPSILON else share


def land(sizes: list[float], shares: list[float]) -> None:
    """Settle the last units by the choice that comes closest to the expected totals."""
    left = [i for i, s in enumerate(shares) if 0 < s < 1]
    choices = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    size, share = np.array([sizes[i] for i in left]), np.array([shares[i] for i in left])
    off = np.abs((choices - share) @ size) + np.abs((choices - share).sum(1))
    for i, taken in zip(left, choices[off.argmin()]):
        shares[i] = float(taken)


UNIT = "doc_id {}, source string, size long, text_hash long, copy int, block long, share double"


def flight(group: pd.DataFrame, blocks: int) -> pd.DataFrame:
    """The cube method over one of at most ``blocks`` blocks of a source; a single one lands."""
    group = group.sort_values(["size", "doc_id", "text_hash", "copy"],
                              ascending=[False, True, True, True], ignore_index=True)
    sizes, shares = group["size"].astype(float).tolist(), group["share"].tolist()
    held = {len(sizes) * k // HELD for k in range(HELD)}
    flown = [i for i in range(len(sizes)) if i not in held]
    moved = [shares[i] for i in flown]
    fly([sizes[i] for i in flown], moved,
        random.Random(f"{group.source[0]}|{group.block[0]}|{blocks}"))
    for i, share in zip(flown, moved):
        shares[i] = share
    if blocks == 1:
        land(sizes, shares)
    return group.assign(share=np.array(shares, float))


def fly_blocks(units: DataFrame, blocks: int) -> DataFrame:
    """All blocks of ``units`` after a flight each."""
    return units.groupBy("source", "block").applyInPandas(
        lambda group: flight(group, blocks),
        UNIT.format(units.schema["doc_id"].dataType.simpleString()))


def numbered_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_hash`` and ``copy``, which number rows of equal id and text."""
    same = Window.partitionBy("doc_id", "text_hash").orderBy("source")
    return docs.withColumn("text_hash", F.xxhash64("text")).withColumn(
        "copy", F.row_number().over(same))


def mix(docs: DataFrame) -> DataFrame:
    """How often the mix takes each row of ``docs``: ``repeats``, beside what decides it.

    Returns ``doc_id``, ``text_hash``, ``copy``, ``size``, ``source_size``, ``target`` and
    ``repeats``.  Texts without words are taken at their source's rate and add nothing to its
    size.  A NULL source is a source of its own.  The same rows give the same mix.  One row per
    source reaches the driver.
    """
    units = stored(numbered_copies(docs.select(
        "doc_id", "source", n_words(F.col("text")).alias("size"), "text").select(
        "doc_id", "source", "size", F.xxhash64("text").alias("text"))), "sizes").drop("text")
    found = units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sources = {r.source: r for r in found.collect()}
    targets = source_targets({s: r["size"] for s, r in sources.items()})
    plan = docs.sparkSession.createDataFrame(
        [(s, r["size"], targets[s], targets[s] / r["size"] if r["size"] else 0.0,
          r.n // BLOCK + 1) for s, r in sources.items()],
        "of string, source_size long, target double, rate double, blocks long")
    whole = F.floor(F.col("rate") + EPSILON)
    planned = units.join(plan, units["source"].eqNullSafe(plan["of"]))
    flown = planned.select(
        "doc_id", "source", "size", "text_hash", "copy",
        F.pmod(F.xxhash64("doc_id", "text_hash"), "blocks").alias("block"),
        F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("share"))
    undecided = (F.col("share") > 0) & (F.col("share") < 1)
    blocks = max((r.n // BLOCK + 1 for r in sources.values()), default=1)
    done = []
    while blocks > 1:
        flown = stored(fly_blocks(flown, blocks), "flight")
        done.append(flown.filter(~undecided))
        flown = flown.filter(undecided).withColumn("block", F.floor(F.col("block") / MERGED))
        blocks = -(-blocks // MERGED)
    settled = reduce(DataFrame.unionByName, done, fly_blocks(flown, 1))
    return settled.join(plan, settled["source"].eqNullSafe(plan["of"])).select(
        "doc_id", "text_hash", "copy", "size", "source_size", "target",
        (whole + F.col("share")).cast("long").alias("repeats"))


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats"))
        .alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    keys = ["doc_id", "text_hash", "copy"]
    rows = numbered_copies(docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        docs["doc_id"].alias("doc_id"), docs["source"].alias("source"),
        F.xxhash64(docs["text"]).alias("text")))
    taken = mix(docs).filter("repeats > 0").select(
        *[F.col(k).alias(f"of_{k}") for k in keys], "repeats")
    match = [rows[k].eqNullSafe(taken[f"of_{k}"]) for k in keys]
    return rows.join(taken, match).select(
        "row", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select("row.*")
