"""Byte-balanced shards for indivisible groups by Karmarkar-Karp differencing.

Documents with equal texts form a group and stay together.  Every task differences its own
groups: it keeps partial partitions into as many bins as there are shards, and again and again
joins the two with the largest spread, the fullest bins of one onto the emptiest of the other.
That leaves one partial partition per task, and the driver differences these few in the same way.
Only a group that would fill more than a shard by itself is split into even pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.functions.keys import number_rows
from fleetlake.sources.tables import read_table, stored

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def difference(parts: np.ndarray) -> np.ndarray:
    """Where each bin of each partial partition ends up; ``parts`` has a row of sums for each."""
    count, bins = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    place = np.argsort(order, axis=1)  # of a part's own bin among its sorted ones
    sums = list(np.take_along_axis(parts, order, 1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sums[a] + sums[b][::-1]
        rank = np.argsort(-joined, kind="stable")
        sums[a] = sums[b] = None
        sums.append(joined[rank])
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
        merges.append((a, b, np.argsort(rank).astype(np.int16)))
    final = {len(sums) - 1: np.arange(bins, dtype=np.int16)}
    for node in range(len(sums) - 1, count - 1, -1):
        a, b, to = merges[node - count]
        above = final.pop(node)[to]
        final[a], final[b] = above, above[::-1]
    return np.stack([final[i][place[i]] for i in range(count)]) if count else parts.astype(np.int16)


def bin_groups(batches: Iterator[pd.DataFrame], bins: int) -> Iterator[pd.DataFrame]:
    """One task's groups in bins of a partial partition of their own."""
    held = [b for b in batches if len(b)]
    if held:
        groups = pd.concat(held, ignore_index=True).sort_values(["text_key", "piece"])
        sizes = np.zeros((len(groups), bins), np.int64)
        sizes[:, 0] = groups["bytes"]
        yield groups.assign(part=TaskContext.get().partitionId(), bin=difference(sizes)[:, 0])


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Slots count from 0 within a shard, by id.  A NULL text equals an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("text_key")), "sizes")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most one group per shard can be that large.
    large = groups.filter(F.col("bytes") * shards > total).select(
        "text_key", F.ceil(2 * F.col("bytes") * shards / F.lit(max(total, 1))).alias("pieces"))
    rows = rows.join(F.broadcast(large), "text_key", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0)).cast("int"))
    binned = stored(
        rows.groupBy("text_key", "piece").agg(F.sum("size").alias("bytes")).mapInPandas(
            lambda b: bin_groups(b, shards),
            "text_key binary, piece int, bytes long, part int, bin int"), "bins")
    sums = binned.groupBy("part", "bin").agg(F.sum("bytes").alias("bytes")).collect()
    parts = sorted({r.part for r in sums})
    table = np.zeros((len(parts), shards), np.int64)
    for r in sums:
        table[parts.index(r.part), r.bin] = r["bytes"]
    goal = docs.sparkSession.createDataFrame(
        [(p, b, int(s)) for p, to in zip(parts, difference(table)) for b, s in enumerate(to)],
        "part int, bin int, shard int")
    placed = rows.join(binned.join(goal, ["part", "bin"]).select("text_key", "piece", "shard"),
                       ["text_key", "piece"]).select("doc_id", "size", "text_crc32", "shard")
    numbered = number_rows(placed, [F.col("shard"), F.col("doc_id"), F.col("text_crc32")], "row")
    first = numbered.groupBy(F.col("shard").alias("of")).agg(F.min("row").alias("first"))
    return numbered.join(F.broadcast(first), F.col("shard") == F.col("of")).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def sharding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard, balanced by bytes."""
    return shard_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
