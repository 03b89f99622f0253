"""Removing repeated passages: a depth-limited radix sort of suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier in the corpus.  Such
strings are the groups of suffixes that agree to that depth, so suffixes need no order beyond it.

Sorting every suffix would multiply the corpus.  The first pass therefore deals out stretches of
neighbouring suffixes: each string is filed under the ``GRAM`` bytes in it with the smallest hash,
which equal strings choose alike.  Stretches without a partner end there, and of equal stretches all
but the first are repeated as a whole.  What remains, stretches that agree in part, is sorted
suffix by suffix, eight bytes a pass from the most significant on; a suffix that is alone drops out.

Where many texts hold a passage amid different text, the stretches at its edges share a gram but all
differ.  Such grams are found in a sample of the texts, and each string under them is dealt out by its
own hash instead, so no task has to hold them together.  The sample decides only where strings meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.sources.tables import read_table, stored

LENGTH = 100
GRAM = 24
#: One text in so many is sampled; a gram with so many different stretches there is dealt out by string.
SAMPLE, CROWDED = 64, 100
#: Bytes of text handled at once in a task.
CHUNK = 1 << 21
ODD = np.uint64(0x9E3779B97F4A7C15)
ORDER = ["doc_id", "text_hash", "first"]
STRETCH = ("doc_id long, text_hash long, first int, last int, gram long, stretch long, ahead int, "
           "repeated boolean")


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def span_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, built from spans of half the size."""
    # Mixed before they are added up, or pairs such as "ff" and "gc" would hash alike.
    made, have, span = None, 0, mixed(np.arange(1, 257, dtype=np.uint64) * ODD)[data]
    size = 1
    while size <= width:
        if width & size:
            made = span if made is None else mixed(made[:len(span) - have]
                                                   * np.uint64(5) + span[have:])
            have += size
        span = mixed(span[:-size] * np.uint64(3) + span[size:]) if len(span) > size else span[:0]
        size *= 2
    return made[:max(0, len(data) - width + 1)]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def stretches(texts: list[bytes], crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of strings with the same smallest gram: text, first and last start, gram, hash,
    and bytes from the first start to the gram.  Under a crowded gram each string is a stretch,
    with its own hash in place of the gram."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = sizes.cumsum() - sizes
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    grams = span_hashes(data, GRAM)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    at = (window_minima((grams & ~low) | np.arange(len(grams), dtype=np.uint64),
                        LENGTH - GRAM + 1) & low).astype(np.int64)
    of = np.repeat(np.arange(len(texts)), sizes)[:len(at)]
    inside = np.arange(len(at)) + LENGTH <= (begins + sizes)[of]
    new = np.r_[True, (at[1:] != at[:-1]) | (of[1:] != of[:-1])] & inside
    first = np.flatnonzero(new)
    if not len(first):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    whole = span_hashes(data, LENGTH)
    gram = grams[at[first]]
    apart = np.isin(gram, crowded)
    if apart.any():
        single = apart[np.maximum(new.cumsum() - 1, 0)] & inside
        new |= single
        first = np.flatnonzero(new)
        gram = np.where(single[first], whole[first], grams[at[first]])
    ends = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True])
    stretch = mixed(whole[first] * np.uint64(7) + whole[ends]) + (ends - first).astype(np.uint64)
    return (of[first], first - begins[of[first]], ends - begins[of[first]],
            gram.view(np.int64), stretch.view(np.int64), at[first] - first)


def repeats(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which of these sorted stretches equal an earlier one, and which come first of theirs."""
    group = rows.groupby(["gram", "stretch", "ahead"], sort=False)
    leader = group[ORDER].transform("first")
    first = ~rows.duplicated(["gram", "stretch", "ahead"]).to_numpy()
    return (leader != rows[ORDER]).any(axis=1).to_numpy(), first


def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[bytes]]]:
    ids, hashes, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(doc_id)
            hashes.append(text_hash)
            texts.append(text.encode())
            size += len(texts[-1])
            if size >= CHUNK:
                yield ids, hashes, texts
                ids, hashes, texts, size = [], [], [], 0
    if ids:
        yield ids, hashes, texts


def crowded_grams(texts: DataFrame) -> np.ndarray:
    """Grams that many different stretches share, from a sample of the texts."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, some in chunked(batches):
            _, _, _, gram, stretch, _ = stretches(some, np.empty(0, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(stretch)],
                                             ["gram", "stretch"])

    shared = (texts.filter(F.pmod("text_hash", F.lit(SAMPLE)) == 0)
              .mapInArrow(sampled, "gram long, stretch long").distinct().groupBy("gram").count()
              .filter(F.col("count") >= CROWDED).select("gram").toPandas())
    return shared.gram.to_numpy(np.int64).view(np.uint64)


def deal(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """First pass: all stretches, those that repeat within the chunk already marked."""
    for ids, hashes, texts in chunked(batches):
        of, first, last, gram, stretch, ahead = stretches(texts, crowded)
        rows = pd.DataFrame({"doc_id": np.array(ids, np.int64)[of],
                             "text_hash": np.array(hashes, np.int64)[of], "first": first,
                             "last": last, "gram": gram, "stretch": stretch, "ahead": ahead})
        again = rows.duplicated(["gram", "stretch", "ahead"], keep=False).to_numpy()
        rows["repeated"] = False
        if again.any():
            some = rows[again].sort_values(ORDER)
            repeated, _ = repeats(some)
            rows.loc[some.index[repeated], "repeated"] = True
            # These are settled; a key of their own keeps a frequent passage out of one task.
            rows.loc[some.index[repeated], "gram"] = some.doc_id[repeated] * 31 + some["first"][
                repeated]
            # Neighbours that are settled go on as one.
            goes = rows.repeated.to_numpy()
            joined = np.r_[False, goes[1:] & goes[:-1] & (of[1:] == of[:-1])
                           & (first[1:] == last[:-1] + 1)]
            begins = np.flatnonzero(~joined)
            rows = rows.iloc[begins].assign(last=last[np.r_[begins[1:], len(rows)] - 1])
        yield pa.RecordBatch.from_pandas(rows.astype({"first": "int32", "last": "int32",
                                                      "ahead": "int32"}), preserve_index=False)


def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep repeated stretches, and first ones that share their gram with a different one."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    settled = table["repeated"].to_numpy()
    gram = table["gram"].to_numpy()
    order = np.sort(gram[~settled])
    shared = np.unique(order[1:][order[1:] == order[:-1]])
    if len(shared):
        at = np.minimum(np.searchsorted(shared, gram), len(shared) - 1)
        partner = ~settled & (shared[at] == gram)
        rows = table.filter(pa.array(partner)).to_pandas().sort_values(ORDER)
        repeated, first = repeats(rows)
        kinds = rows[first].groupby("gram")["first"].transform("size")
        rows["repeated"] = repeated
        keep = repeated.copy()
        keep[np.flatnonzero(first)[kinds.to_numpy() > 1]] = True
        yield pa.RecordBatch.from_pandas(rows[keep], preserve_index=False)
    if settled.any():
        yield from table.filter(pa.array(settled)).combine_chunks().to_batches()


def sort_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
    """Radix passes over the suffixes of stretches that share a gram; the repeated starts."""
    rows = rows.sort_values(ORDER, ignore_index=True)
    counts = (rows["last"] - rows["first"] + 1).to_numpy()
    lengths = counts + LENGTH - 1
    data = np.frombuffer(b"".join(rows.passage) + bytes(8), np.uint8)
    words = sum(data[k:len(data) - 8 + k].astype(np.uint64) << np.uint64(8 * k) for k in range(8))
    row = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(row)) - np.repeat(counts.cumsum() - counts, counts)
    at = np.repeat(lengths.cumsum() - lengths, counts) + offset
    name = mixed(rows.gram.to_numpy().view(np.uint64)[row]
                 + (rows.ahead.to_numpy()[row] - offset).astype(np.uint64) * ODD)
    for depth in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        name = mixed(name * np.uint64(3) + words[at + depth])
        order = np.sort(name)
        shared = np.unique(order[1:][order[1:] == order[:-1]])
        if not len(shared):
            return rows.iloc[:0][ORDER].assign(last=0)
        stay = shared[np.minimum(np.searchsorted(shared, name), len(shared) - 1)] == name
        name, at, row, offset = name[stay], at[stay], row[stay], offset[stay]
    _, leader, group = np.unique(name, return_index=True, return_inverse=True)
    lead = leader[group]
    start = rows["first"].to_numpy()[row] + offset
    doc, text = rows.doc_id.to_numpy()[row], rows.text_hash.to_numpy()[row]
    later = (doc != doc[lead]) | (text != text[lead]) | (start != start[lead])
    row, start = row[later], start[later]
    new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][:len(row)]
    ends = np.r_[new[1:], True][:len(row)]
    return rows.iloc[row[new]][["doc_id", "text_hash"]].assign(first=start[new], last=start[ends])


def by_text(found: DataFrame, *columns: str) -> DataFrame:
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*columns)).alias("at"))


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are yet to be sorted."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for doc_id, text_hash, packed, at in zip(*(c.to_pylist() for c in batch.columns)):
            text = unpack(packed)
            out += [(doc_id, text_hash, s["first"], s["last"], s["gram"], s["ahead"],
                     text[s["first"]:s["last"] + LENGTH]) for s in at]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=[
            "doc_id", "text_hash", "first", "last", "gram", "ahead", "passage"]).astype(
                {"doc_id": "int64", "text_hash": "int64", "first": "int32", "last": "int32",
                 "gram": "int64", "ahead": "int32", "passage": "object"}), preserve_index=False)


def sort_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if held:
        rows = pa.Table.from_batches(held).to_pandas().sort_values("gram", ignore_index=True)
        # Whole grams, about a million suffixes at a time.
        load = (rows["last"] - rows["first"] + 1).cumsum() // (1 << 20)
        part = load.groupby(rows.gram).transform("first")
        for _, some in rows.groupby(part):
            yield pa.RecordBatch.from_pandas(sort_suffixes(some).astype(
                {"first": "int32", "last": "int32"}), preserve_index=False)


def packed_texts(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda t: pack(t.encode()))


def remove(packed: pd.Series, at: pd.Series) -> pd.DataFrame:
    """Texts without the strings that start in these ranges."""
    unpack, out = zstandard.ZstdDecompressor().decompress, []
    for item, ranges in zip(packed, at):
        text = unpack(item) if item else b""
        kept, end, spans, gone = [], 0, 0, 0
        stop = -1
        for first, last in sorted((r["first"], r["last"] + LENGTH) for r in
                                  (ranges if ranges is not None else [])):
            if first > stop:
                spans += 1
                kept.append(text[end:first])
            gone += max(0, last - max(first, end))
            end = stop = max(end, last)
        kept.append(text[end:])
        out.append((len(text), gone, spans, b"".join(kept)))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every row.

    ``doc_id`` must be a long.  Texts come in its order, NULL last; of rows with the same id, that
    of the text's hash, and rows that are equal in both keep or lose the same bytes.  A removed
    passage may end within a character, so ``kept`` is binary.  A NULL text is empty.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_grams(texts))
    found = stored(texts.mapInArrow(lambda batches: deal(batches, crowded.value), STRETCH)
                   .repartition("gram").mapInArrow(match, STRETCH), "stretches")
    packed = texts.select("doc_id", "text_hash",
                          F.pandas_udf(packed_texts, "binary")("text").alias("packed"))
    passages = packed.join(by_text(found.filter("not repeated"), "first", "last", "gram", "ahead"),
                           ["doc_id", "text_hash"]).mapInArrow(
        cut_passages, "doc_id long, text_hash long, first int, last int, gram long, ahead int, "
                      "passage binary")
    ranges = "doc_id long, text_hash long, first int, last int"
    parts = passages.repartition("gram").mapInArrow(sort_passages, ranges)
    gone = by_text(found.filter("repeated").select("doc_id", "text_hash", "first", "last")
                   .union(parts), "first", "last")
    cleaned = F.pandas_udf(remove, "n_bytes long, n_removed long, n_spans long, kept binary")
    return packed.join(gone, ["doc_id", "text_hash"], "left").select(
        F.nullif("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"),
        cleaned("packed", "at").alias("c")).select("doc_id", "c.*")


def repeated_windows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what goes as repeated and a digest of what is left."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
