"""Line deduplication that can be undone.

Lines found in many documents (menus, licence notices, footers) lose all their copies.
An exact table counts in how many documents each line key occurs.  Beside it, each shard
of keys has a cuckoo filter of its frequent keys; unlike a Bloom filter it can forget, so
documents can be added to and deleted from the index.  The filters are small enough to be
sent to every task, which then cleans texts where they lie instead of shuffling them.

A key is a line without ``[\\x20\\x09-\\x0D]`` at its ends, in lower case (A-Z only).
Blank lines have no key and always stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_128_digest

from fleetlake.sources.tables import read_table, stored

MIN_DOCUMENTS = 10
SHARDS = 64
#: Filters larger than this in total are not sent to the tasks; a join finds the lines then.
FILTER_BYTES = 64 << 20
#: Likewise for keys that a filter takes for frequent though they aren't.
MISTAKES = 100_000
KEY = "shard int, key binary"


def line_key(line: bytes) -> bytes:
    """Digest of a line's key, empty for a blank line."""
    key = line.strip().lower()
    return xxh3_128_digest(key) if key else b""


class CuckooFilter:
    """Set of 16-byte digests with 32-bit fingerprints, four to a bucket."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, 4)

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter of ``keys`` with room for about half as many more."""
        size = 1 << max(2, (len(keys) * 3 // 8).bit_length())
        while True:
            made = cls(np.zeros(size * 4, np.uint32))
            if all(made.add(k) for k in keys):
                return made
            size *= 2

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints of keys (rows of two uint64) and their two buckets."""
        mask = np.uint64(len(self.slots) - 1)
        prints = (keys[:, 0] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        first = keys[:, 1] & mask
        return prints, first, first ^ self.jump(prints.astype(np.uint64), mask)

    @staticmethod
    def jump(prints: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return ((prints * np.uint64(0x9E3779B1)) >> np.uint64(7)) & mask

    def __contains__(self, key: bytes) -> bool:
        return bool(self.has(np.frombuffer(key, np.uint64).reshape(1, 2))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(keys)
        return ((self.slots[first] == prints[:, None]).any(1)
                | (self.slots[second] == prints[:, None]).any(1))

    def add(self, key: bytes) -> bool:
        """False if the filter is too full."""
        prints, first, second = self.places(np.frombuffer(key, np.uint64).reshape(1, 2))
        mask, item, at = np.uint64(len(self.slots) - 1), prints[0], first[0]
        for bucket in (first[0], second[0]):
            free = np.flatnonzero(self.slots[bucket] == 0)
            if len(free):
                self.slots[bucket, free[0]] = item
                return True
        for step in range(500):
            item, self.slots[at, step % 4] = self.slots[at, step % 4], item
            at ^= self.jump(np.uint64(item), mask)
            free = np.flatnonzero(self.slots[at] == 0)
            if len(free):
                self.slots[at, free[0]] = item
                return True
        return False

    def remove(self, key: bytes) -> None:
        """Forget one copy of a key that was added before."""
        prints, first, second = self.places(np.frombuffer(key, np.uint64).reshape(1, 2))
        for bucket in (first[0], second[0]):
            held = np.flatnonzero(self.slots[bucket] == prints[0])
            if len(held):
                self.slots[bucket, held[0]] = 0
                return


@dataclass
class LineIndex:
    """``counts``: shard, key, documents.  ``filters``: shard, slots of its frequent keys."""

    counts: DataFrame
    filters: DataFrame
    min_documents: int


def shard_of(key: bytes) -> int:
    return key[15] % SHARDS


def document_keys(docs: DataFrame) -> DataFrame:
    """One row for each document and distinct key in it; NULL texts have none."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k for text in batch.column(0).to_pylist() if text
                     for k in {line_key(x) for x in text.encode().split(b"\n")} if k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(shard_of, found), pa.int32()), pa.array(found, pa.binary())],
                ["shard", "key"])
    return docs.select("text").mapInArrow(keys, KEY)


def edit_filter(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """Bring one shard's filter in line with its frequent keys."""
    wanted = list(keys.key[keys.now])
    made = None
    if len(old):
        made = CuckooFilter(np.frombuffer(old.slots[0], np.uint32).copy())
        for key in keys.key[keys.before & ~keys.now]:
            made.remove(key)
        if not all(made.add(k) for k in keys.key[keys.now & ~keys.before]):
            made = None
    made = made or CuckooFilter.of(wanted)
    shard = (keys if len(keys) else old).shard[0]
    return pd.DataFrame({"shard": [shard], "slots": [made.slots.tobytes()]})


def update_index(index: LineIndex | None, added: DataFrame | None = None,
                 removed: DataFrame | None = None,
                 min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """The index after adding and deleting documents; None is the empty index.

    Deleting what was added before gives back the earlier index.  Rows with the same id
    count as documents of their own.
    """
    limit = index.min_documents if index else min_documents
    changes = [document_keys(docs).groupBy("shard", "key").agg(F.count("*").alias("n"))
               .select("shard", "key", F.lit(0).cast("long").alias("before"),
                       (sign * F.col("n")).alias("change"))
               for docs, sign in ((added, 1), (removed, -1)) if docs is not None]
    if index:
        changes.append(index.counts.select("shard", "key", F.col("documents").alias("before"),
                                           F.lit(0).cast("long").alias("change")))
    total = changes[0]
    for more in changes[1:]:
        total = total.unionByName(more)
    if len(changes) > 1:
        total = total.groupBy("shard", "key").agg(F.sum("before").alias("before"),
                                                  F.sum("change").alias("change"))
    merged = stored(total.withColumn("documents", F.col("before") + F.col("change")),
                    "line-counts")
    frequent = merged.select("shard", "key", (F.col("before") >= limit).alias("before"),
                             (F.col("documents") >= limit).alias("now")).filter("before or now")
    old = index.filters if index else frequent.sparkSession.createDataFrame(
        [], "shard int, slots binary")
    filters = stored(frequent.groupBy("shard").cogroup(old.groupBy("shard"))
                     .applyInPandas(edit_filter, "shard int, slots binary"), "line-filters")
    counts = merged.filter("documents > 0").select("shard", "key", "documents")
    return LineIndex(counts, filters, limit)


class Screen:
    """All shards' filters in one task."""

    def __init__(self, filters: dict[int, bytes]):
        self.filters = {s: CuckooFilter(np.frombuffer(b, np.uint32)) for s, b in filters.items()}

    def passing(self, keys: set[bytes]) -> set[bytes]:
        by_shard: dict[int, list[bytes]] = {}
        for key in keys:
            by_shard.setdefault(shard_of(key), []).append(key)
        return {k for s, own in by_shard.items() if s in self.filters
                for k, hit in zip(own, self.filters[s].has(
                    np.frombuffer(b"".join(own), np.uint64).reshape(-1, 2))) if hit}


def screen_of(index: LineIndex) -> tuple[dict[int, bytes], set[bytes]] | None:
    """The filters and the rare keys that they take for frequent; None if too large to send."""
    if (index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0) > FILTER_BYTES:
        return None
    filters = {r.shard: bytes(r.slots) for r in index.filters.collect()}

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        screen = Screen(filters)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(screen.passing(set(batch.column(0).to_pylist())), pa.binary())], ["key"])

    rare = index.counts.filter(F.col("documents") < index.min_documents).select("key")
    mistakes = rare.mapInArrow(mistaken, "key binary").limit(MISTAKES + 1).collect()
    return None if len(mistakes) > MISTAKES else (filters, {bytes(r.key) for r in mistakes})


def drop_frequent_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` as one struct ``row``, with ``clean``, ``n_lines`` and ``n_dropped`` beside it.

    ``clean`` is the text without its frequent lines, the others joined by a line feed.  A NULL
    or empty text is one blank line.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       docs["text"].alias("text"))
    sent = screen_of(index)
    if sent is None:
        frequent = index.counts.filter(F.col("documents") >= index.min_documents)
        rows = rows.withColumn("id", F.sha2(F.coalesce("text", F.lit("")), 256))
        lines = rows.select("id", "text").dropDuplicates(["id"]).select("id", F.explode(
            line_keys_udf()("text")).alias("key"))
        found = lines.join(frequent, "key", "left_semi").groupBy("id").agg(
            F.collect_set("key").alias("drop"))
        rows = rows.join(found, "id", "left").select("row", "text", "drop")
    else:
        rows = rows.withColumn("drop", F.lit(None).cast("array<binary>"))

    def clean(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        screen = Screen(sent[0]) if sent else None
        split = [(text or "").split("\n") for text in texts]
        keys = [[line_key(x.encode()) for x in lines] for lines in split]
        if screen:
            shared = screen.passing({k for own in keys for k in own if k}) - sent[1]
            gone = [shared] * len(keys)
        else:
            gone = [set() if d is None else set(map(bytes, d)) for d in drops]
        kept = [[x for x, k in zip(lines, own) if k not in g]
                for lines, own, g in zip(split, keys, gone)]
        return pd.DataFrame({"clean": ["\n".join(x) for x in kept],
                             "n_lines": [len(x) for x in split],
                             "n_dropped": [len(x) - len(y) for x, y in zip(split, kept)]})

    cleaned = F.pandas_udf(clean, "clean string, n_lines long, n_dropped long")
    return rows.select("row", cleaned("text", "drop").alias("c")).select("row", "c.*")


def line_keys_udf():
    """A function from a text to the array of its distinct keys."""
    return F.pandas_udf(lambda texts: texts.map(lambda t: [
        k for k in {line_key(x.encode()) for x in (t or "").split("\n")} if k]), "array<binary>")


def frequent_lines_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many lines it loses and a digest of what is left."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    index = update_index(None, added=docs)
    return drop_frequent_lines(docs, index).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("clean", 256).alias("kept_sha256"))


def without_frequent_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their columns, frequent lines removed and ``n_chars`` counted anew."""
    cleaned = drop_frequent_lines(docs, update_index(None, added=docs))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return cleaned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
