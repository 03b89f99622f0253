"""Near-duplicate documents by SimHash, found through anchor points.

A fingerprint is the majority vote of its shingles' hashes, bit by bit.  Two fingerprints
that differ in at most three bits differ in at most one bit in one of their halves.  Each
half is covered by the codewords of the (31, 26) Hamming code: every value lies within one
bit of exactly one codeword, its home anchor.  A fingerprint is sent to every anchor within
two bits (covering radius plus threshold), 16 per half, so linked fingerprints always meet
at the home anchor of either one.  Equal fingerprints are merged before, and an anchor
returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from fleetlake.sources.tables import read_table, stored

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Pairs compared at once in a task, and in one anchor before it is searched step by step.
PAIRS_AT_ONCE, PAIRS_PER_ANCHOR = 1 << 21, 1 << 12


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words)]
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Adds ``text_hash``, which tells rows apart that share an id or have none."""
    return docs.withColumn("text_hash", F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long) of every row."""
    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column(2).to_pylist()],
                              np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_text_hash(docs).select("doc_id", "text_hash", "text").mapInArrow(
        taken, f"doc_id {kind}, text_hash binary, fingerprint long")


#: For each syndrome but 0, the 15 pairs of the positions 1 to 31 that have it, as bit masks.
FLIPS = np.array([[0] * 15] + [[(1 << (a - 1)) | (1 << ((a ^ s) - 1)) for a in range(1, 32)
                                if a < a ^ s] for s in range(1, 32)], np.uint64)
CHECKS = [np.uint64(sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)) for k in range(5)]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, fingerprint and whether it is the home anchor, for all anchors within two bits."""
    out = []
    for half in (0, 1):
        low = (prints >> np.uint64(32 * half)) & np.uint64((1 << 31) - 1)
        syndrome = sum((np.bitwise_count(low & c) & 1).astype(np.int64) << k
                       for k, c in enumerate(CHECKS))
        name = np.uint64(half << 32)
        single = np.where(syndrome > 0, np.uint64(1) << np.maximum(syndrome - 1, 0).astype(
            np.uint64), np.uint64(0))
        out.append(((low ^ single) | name, prints, np.ones(len(prints), bool)))
        off = syndrome > 0
        away = (low[off, None] ^ FLIPS[syndrome[off]]) | name
        out.append((away.ravel(), np.repeat(prints[off], 15), np.zeros(away.size, bool)))
    return tuple(np.concatenate(x) for x in zip(*out))


def search(homes: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is linked at one anchor, each fingerprint reached once."""
    while len(homes):
        queue, homes = [(homes[0], True)], homes[1:]
        while queue:
            at, home = queue.pop()
            if home:
                near = np.bitwise_count(others ^ at) <= MAX_BITS
                found, others = others[near], others[~near]
            else:
                near = np.bitwise_count(homes ^ at) <= MAX_BITS
                found, homes = homes[near], homes[~near]
            if len(found):
                yield np.full(len(found), at), found
                queue += [(x, not home) for x in found]


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with the smallest one that these links connect it to."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if (root == before).all():
            own = root != np.arange(len(nodes))
            return nodes[own], nodes[root[own]]


def links_at_anchors(anchor: np.ndarray, prints: np.ndarray,
                     home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between fingerprints that share these anchors."""
    order = np.argsort(anchor[home], kind="stable")
    home_anchor, homes = anchor[home][order], prints[home][order]
    first = np.searchsorted(home_anchor, anchor, "left")
    count = np.searchsorted(home_anchor, anchor, "right") - first
    met = np.flatnonzero(count)
    met = met[np.argsort(anchor[met], kind="stable")]
    starts = np.flatnonzero(np.r_[True, anchor[met][1:] != anchor[met][:-1]]) if len(met) else met
    sizes = np.diff(np.r_[starts, len(met)])
    large = sizes * count[met[starts]] > PAIRS_PER_ANCHOR
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for s, n in zip(starts[large], sizes[large]):
        rows = met[s:s + n]
        lo = first[rows[0]]
        for a, b in search(homes[lo:lo + count[rows[0]]], prints[rows]):
            left.append(a)
            right.append(b)
    rows = met[~np.repeat(large, sizes)]
    for part in np.array_split(rows, count[rows].sum() // PAIRS_AT_ONCE + 1):
        n = count[part]
        at = np.repeat(first[part] - np.r_[0, n.cumsum()[:-1]], n) + np.arange(n.sum())
        a, b = homes[at], np.repeat(prints[part], n)
        near = (a != b) & (np.bitwise_count(a ^ b) <= MAX_BITS)
        left.append(a[near])
        right.append(b[near])
    return forest(np.concatenate(left), np.concatenate(right))


def linked(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within three bits."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, values, home = anchors(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(values.view(np.int64)), pa.array(home)],
                ["anchor", "fingerprint", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            t = pa.Table.from_batches(parts)
            a, b = links_at_anchors(t["anchor"].to_numpy().view(np.uint64),
                                    t["fingerprint"].to_numpy().view(np.uint64),
                                    t["home"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (prints.select("fingerprint").mapInArrow(
        spread, "anchor long, fingerprint long, home boolean")
        .repartition("anchor").mapInArrow(compare, "a long, b long"))


def connect(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node reachable from it as ``label``.

    Labels pass along links and then jump to the label of the node they name, so long chains
    shorten by half each time.
    """
    both = stored(links.union(links.select("b", "a")).toDF("a", "b").distinct(), "links")
    now = stored(both.select(F.col("a").alias("node")).distinct()
                 .withColumn("label", F.col("node")), "labels")
    while True:
        passed = both.join(now, both["a"] == now["node"]).groupBy("b").agg(F.min("label")
                                                                           .alias("near"))
        nearer = now.join(passed, now["node"] == passed["b"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        nearer = stored(nearer, "labels")
        named = nearer.select(F.col("node").alias("name"), F.col("label").alias("jump"))
        after = stored(nearer.join(named, nearer["label"] == named["name"]).select(
            "node", F.least("label", "jump").alias("label"), "old"), "labels")
        if after.filter("label != old").isEmpty():
            return after.select("node", "label")
        now = after.select("node", "label")


def grouped(prints: DataFrame) -> DataFrame:
    """Each distinct ``fingerprint``, its group's ``label`` and the ``first`` of its own rows.

    Rows come in the order of their ids, NULL last, and then of their texts' hashes.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")),
                      "distinct-fingerprints")
    groups = connect(linked(distinct))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("label", "fingerprint").alias("label"), "first")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Every row counts, texts without words share the fingerprint zero, and a NULL id is never
    a group's smallest unless the group has no other.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    groups = grouped(prints)
    least = groups.groupBy("label").agg(F.min("first").alias("least"))
    final = groups.join(least, "label").select(
        "fingerprint", F.col("least.doc_id").alias("component_id"))
    return prints.join(final, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the group that it belongs to."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group: that with the smallest id, then text hash."""
    kept = grouped(fingerprints(docs)).groupBy("label").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    rows = with_text_hash(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                                      "doc_id", "text"))
    return rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"])
                     & (rows["text_hash"] == kept["kept_hash"]), "left_semi") \
        .dropDuplicates(["doc_id", "text_hash"]).select("row.*")
