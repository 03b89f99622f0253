"""Alignment of two tokenizers' tokens over the same texts.

Wherever a token of each tokenizer ends at the same byte, the text is cut; the tokens between two
cuts form a group, and each of its first tokens is linked with each of its second ones.

A range of text is a fragment: closed groups between an open prefix and an open suffix, which need
the neighbouring ranges.  Fragments compose associatively: the left one's suffix and the right
one's prefix become groups as soon as a place closes them.  Such places are spaces that follow
other characters, since no token of either kind reaches across their left side.  A text of
ordinary length is a single fragment.  Very long ones are split into ranges that any task can
take, and a tree of reductions joins their fragments again.  A stretch between two such places
always has the same groups, so each task remembers those it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlake.sources.tables import read_table, stored

#: Characters of a range, and how many fragments one reduction joins.
RANGE, FAN = 1 << 16, 8
#: Texts that a task handles at once, and stretches that it remembers.
TEXTS = 200
MEMORY = 80_000
#: Pairs with at least this share of all documents' pairs are looked up in the tasks.
COMMON_SHARE = 2e-6
CLOSING = re.compile(r"(?<=\S) (?!\Z)")
SPACES = re.compile(r"\s ")
#: A pair of ids as one number.
SECOND = 1 << 20


def stretches(text: str) -> list[str]:
    """The parts of a text between closing places, without the space that each starts with."""
    if text[:1].isspace() or text.endswith(" ") or SPACES.search(text):
        return CLOSING.split(text)
    return text.split(" ")


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the spans that start at ``starts``, one span after the other."""
    ends = sizes.cumsum()
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each one's ``times``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(times[order], first) if len(keys) else times


class Aligner:
    """Groups and links of stretches of text, each of which is encoded once."""

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second)
        # The byte-level alphabet: printable bytes stand for themselves, the others follow at 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        alphabet = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        names = self.first.get_vocab()
        a = [b""] * (max(names.values()) + 1)
        for name, at in names.items():
            a[at] = bytes(alphabet[c] for c in name) if set(name) <= alphabet.keys() else b""
        b = [bytes([int(name[3:5], 16)]) if self.second.is_byte(at)
             else name.replace("▁", " ").encode()
             for at, name in enumerate(map(self.second.id_to_piece, range(len(self.second))))]
        self.tokens = [(ids, np.array([len(x) for x in ids])) for ids in (a, b)]
        self.names = [np.array([f"{at}{mark}".encode() for at in range(len(ids))], object)
                      for ids, marks in ((a, ",|"), (b, ",;")) for mark in marks]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: For each stretch: both kinds of tokens, groups, links, and whether it is not encodable.
        self.counts, self.groups = array("q"), []
        #: For each stretch, from ``starts`` on: the linked pairs and how often each occurs.
        self.starts, self.pairs, self.times = array("q", [0]), array("q"), array("q")

    def learn(self, new: list[str]) -> None:
        # A space at the end would join the next stretch's, so such stretches are encoded apart.
        together = [s for s in new if s and not s[-1].isspace()]
        apart = [[s] for s in new if not s or s[-1].isspace()]
        lines = [together[at:at + 1000] for at in range(0, len(together), 1000)] + apart
        for line in lines:
            text = " ".join(line)
            [made] = self.first.encode_batch_fast([" " + text], add_special_tokens=False)
            self.align(line, text, made.ids, self.second.encode(text))

    def align(self, line: list[str], text: str, *ids: list[int]) -> None:
        """Remember the groups of these stretches, which were encoded as one text."""
        data = b" " + text.encode()
        same = all(b"".join(map(tokens.__getitem__, own)) == data
                   for (tokens, _), own in zip(self.tokens, ids))
        stops = np.cumsum([len(s.encode()) + 1 for s in line])
        a, b = (np.array(own, np.int64) for own in ids)
        ends_a, ends_b = (sizes[own].cumsum() for (_, sizes), own in zip(self.tokens, (a, b)))
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True) if same else stops[:0]
        if not np.isin(stops, cuts).all():
            if len(line) > 1:
                for one, x, y in zip(line, self.first.encode_batch_fast(
                        [" " + s for s in line], add_special_tokens=False),
                        self.second.encode(line, num_threads=1)):
                    self.align([one], one, x.ids, y)
                return
            self.remember(line, np.array([[0, 0, 0, 0, 1]]), [b""], *[stops[:0]] * 3)
            return
        of_a, of_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        n_a, n_b = np.bincount(of_a), np.bincount(of_b)
        home = np.searchsorted(stops, cuts)
        # Names of all tokens in order: each group's first kind, then its second.
        names = np.empty(len(a) + len(b), object)
        last_a, last_b = n_a.cumsum(), n_b.cumsum()
        put = np.arange(len(a)) + (last_b - n_b)[of_a]
        names[put] = self.names[0][a]
        names[put[last_a - 1]] = self.names[1][a[last_a - 1]]
        put = np.arange(len(b)) + last_a[of_b]
        names[put] = self.names[2][b]
        names[put[last_b - 1]] = self.names[3][b[last_b - 1]]
        tokens_in = [np.bincount(home, n, len(line)).astype(np.int64) for n in (n_a, n_b)]
        ends = np.append(0, sum(tokens_in).cumsum()).tolist()
        names = names.tolist()
        # Equal tokens of a group count once with their number, so that long runs stay small.
        (at_a, times_a), (at_b, times_b) = (
            summed(of * SECOND + own, np.ones(len(own), np.int64)) for of, own in ((of_a, a), (of_b, b)))
        kinds = np.bincount(at_b // SECOND, minlength=len(cuts))
        of = at_a // SECOND
        left = np.repeat(np.arange(len(at_a)), kinds[of])
        right = spans((kinds.cumsum() - kinds)[of], kinds[of])
        links = (home[of[left]] << 40) | (at_a[left] % SECOND * SECOND + at_b[right] % SECOND)
        keys, times = summed(links, times_a[left] * times_b[right])
        of = keys >> 40
        self.remember(line, np.stack([
            *tokens_in, np.bincount(home, minlength=len(line)),
            np.bincount(home, n_a * n_b, len(line)).astype(np.int64),
            np.zeros(len(line), np.int64)], 1),
            [b"".join(names[x:y]) for x, y in zip(ends, ends[1:])],
            np.bincount(of, minlength=len(line)), keys & ((1 << 40) - 1), times)

    def remember(self, line: list[str], counts: np.ndarray, groups: list[bytes],
                 sizes: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        self.known.update(zip(line, range(len(self.known), len(self.known) + len(line))))
        self.counts.frombytes(counts.astype(np.int64).tobytes())
        self.groups += groups
        sizes = sizes if len(sizes) else np.zeros(len(line), np.int64)
        self.starts.frombytes((self.starts[-1] + sizes.cumsum()).astype(np.int64).tobytes())
        self.pairs.frombytes(pairs.astype(np.int64).tobytes())
        self.times.frombytes(times.astype(np.int64).tobytes())

    def __call__(self, texts: list[list[str]]) -> Iterator[dict]:
        """Counts, groups and linked pairs of each list of stretches."""
        if len(self.known) > MEMORY:
            self.forget()
        flat = list(chain.from_iterable(texts))
        self.learn(list(set(flat).difference(self.known)))
        number = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        ends = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
        counts = np.frombuffer(self.counts or b"", np.int64).reshape(-1, 5)
        total = np.concatenate([np.zeros((1, 5), np.int64), counts[number].cumsum(0)])
        total = total[ends[1:]] - total[ends[:-1]]
        keys, often = np.unique(np.repeat(np.arange(len(texts)) << 32, np.diff(ends)) | number,
                                return_counts=True)
        starts = np.frombuffer(self.starts, np.int64)
        stretch = keys & 0xFFFFFFFF
        sizes = starts[stretch + 1] - starts[stretch]
        at = spans(starts[stretch], sizes)
        pairs, times = (np.frombuffer(x or b"", np.int64)[at] for x in (self.pairs, self.times))
        of, times = np.repeat(keys >> 32, sizes), times * np.repeat(often, sizes)
        pairs, times = summed(of << 40 | pairs, times)
        cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) << 40)
        pairs &= (1 << 40) - 1
        names, places = list(map(self.groups.__getitem__, number.tolist())), ends.tolist()
        for k, (n_a, n_b, n_groups, n_links, broken) in enumerate(total.tolist()):
            own = slice(cuts[k], cuts[k + 1])
            yield {"broken": broken, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                   "n_links": n_links, "groups": b"".join(names[places[k]:places[k + 1]]),
                   "pairs": pairs[own], "times": times[own]}


@lru_cache(1)
def aligner(first: str, second: str) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(first, second)


SUMS = ["broken", "n_a", "n_b", "n_groups", "n_links"]


def joined(parts: list[dict]) -> dict:
    """Counts, groups and pairs of texts that follow each other."""
    pairs, times = summed(*(np.concatenate([np.asarray(p[c], np.int64) for p in parts])
                            for c in ("pairs", "times")))
    return {c: sum(p[c] for p in parts) for c in SUMS} | {
        "groups": b"".join(p["groups"] for p in parts), "pairs": pairs, "times": times}


def fragment(text: str, align: Aligner) -> dict:
    """The fragment of a range of text.  Without a closing place it is all ``prefix``."""
    first, *closed = CLOSING.split(text)
    suffix = " " + closed.pop() if closed else None
    return {"prefix": first, "suffix": suffix} | next(align([closed]))


def compose(left: dict, right: dict, align: Aligner) -> dict:
    """The fragment of two neighbouring ranges."""
    if left["suffix"] is None:
        prefix, *closed = CLOSING.split(left["prefix"] + right["prefix"])
    else:  # The suffix starts at a closing place.
        prefix, closed = left["prefix"], CLOSING.split(left["suffix"][1:] + right["prefix"])
    suffix = right["suffix"]
    if suffix is None and closed:
        suffix = " " + closed.pop()
    return {"prefix": prefix, "suffix": suffix} | joined([left, next(align([closed])), right])


def whole(part: dict, align: Aligner) -> dict:
    """Counts, groups and pairs of a text from its only fragment."""
    ends = [[part["prefix"]], [] if part["suffix"] is None else [part["suffix"][1:]]]
    first, last = align(ends)
    return joined([first, part, last])


def summary(part: dict) -> dict:
    """What is kept of a document: no tokens at all if either kind does not give its bytes."""
    if part["broken"] or not part["n_a"]:
        return dict.fromkeys(SUMS[1:], 0) | {"groups_sha256": "", "pairs": [], "times": []}
    return {c: part[c] for c in (*SUMS[1:], "pairs", "times")} | {
        "groups_sha256": sha256(memoryview(part["groups"])[:-1]).hexdigest()}


TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
         "array<long>": pa.list_(pa.int64())}
SUMMARY = {c: "long" for c in SUMS[1:]} | {
    "groups_sha256": "string", "pairs": "array<long>", "times": "array<long>"}
PART = {"row": "long", "part": "long", "prefix": "string", "suffix": "string",
        **{c: "long" for c in SUMS}, "groups": "binary", "pairs": "array<long>",
        "times": "array<long>"}


def spelled(columns: dict[str, str]) -> str:
    return ", ".join(f"{c} {kind}" for c, kind in columns.items())


def rows_of(ids: pa.Array, rows: list[dict], columns: dict[str, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, *[pa.array([r[c] for r in rows], TYPES[kind]) for c, kind in columns.items()]],
        ["doc_id", *columns])


def align_long_texts(docs: DataFrame, first: str, second: str, size: int) -> DataFrame:
    """What ``align_texts`` gives, with each text's ranges spread over tasks and then reduced."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(batch.num_rows):
                text, own = batch.column(1)[at].as_py(), batch.column(0).slice(at, 1)
                for part, start in enumerate(range(0, len(text), size)):
                    yield rows_of(own, [{"row": row, "part": part, "text": text[start:start + size]}],
                                  {"row": "long", "part": "long", "text": "string"})
                row += 1

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(first, second)
        for batch in batches:
            for at, r in enumerate(batch.select(["row", "part", "text"]).to_pylist()):
                yield rows_of(batch.column(0).slice(at, 1), [r | fragment(r["text"], align)], PART)

    def reduced(table: pa.Table) -> pa.Table:
        align = aligner(first, second)
        parts = table.sort_by("part").select(list(PART)).to_pylist()
        made = reduce(lambda x, y: compose(x, y, align), parts)
        made |= {"row": parts[0]["row"], "part": parts[0]["part"] // FAN}
        return pa.Table.from_batches(
            [rows_of(table["doc_id"].slice(0, 1).combine_chunks(), [made], PART)])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(first, second)
        for batch in batches:
            for at, r in enumerate(batch.select(list(PART)).to_pylist()):
                yield rows_of(batch.column(0).slice(at, 1), [summary(whole(r, align))], SUMMARY)

    parts = stored(docs.select("doc_id", "text").mapInArrow(
        ranges, f"doc_id {kind}, row long, part long, text string"), "text-ranges")
    last = parts.agg(F.max("part")).first()[0] or 0
    parts = parts.repartition("row", "part").mapInArrow(fragments, f"doc_id {kind}, {spelled(PART)}")
    while last:
        parts = parts.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(
            reduced, f"doc_id {kind}, {spelled(PART)}")
        last //= FAN
    return parts.mapInArrow(finished, f"doc_id {kind}, {spelled(SUMMARY)}")


def align_texts(docs: DataFrame, first: str, second: str, size: int = RANGE) -> DataFrame:
    """Counts and ``groups_sha256`` of each row, and its linked ``pairs`` with their ``times``.

    ``first`` is the file of a byte-level tokenizer, ``second`` that of a piece model.  A pair is
    the first tokenizer's id times ``SECOND`` plus the second one's.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(first, second)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                ids, texts = (c.slice(at, TEXTS) for c in batch.columns)
                made = align([stretches(t) if t else [] for t in texts.to_pylist()])
                yield rows_of(ids, [summary(x) for x in made], SUMMARY)

    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    short = docs.filter(~is_long).select("doc_id", "text").mapInArrow(
        summaries, f"doc_id {kind}, {spelled(SUMMARY)}")
    return short.union(align_long_texts(docs.filter(is_long), first, second, size))


def linked_documents(docs: DataFrame, first: str, second: str, size: int = RANGE) -> DataFrame:
    """How well each document's links agree with those of the whole corpus.

    A pair of ids counts once for each document that links it.  ``n_best`` are the document's
    links whose pair has the highest count of all pairs with the same first id; ``count_sum`` adds
    up the counts of all its links.  Rows with equal ids are documents of their own.  Texts that
    are NULL or empty, or whose tokens do not spell them, have zeros and an empty digest.
    """
    texts = stored(align_texts(docs, first, second, size), "aligned-texts")
    counts = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("n"))
    of_first = Window.partitionBy(F.shiftright("pair", 20))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(of_first)), "pair-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.filter(F.col("n") >= max(total * COMMON_SHARE, 1)).orderBy(
        F.desc("n"), "pair").limit(int(1 / COMMON_SHARE)).toPandas().sort_values("pair")
    sent = docs.sparkSession.sparkContext.broadcast(tuple(
        np.append(common[c].to_numpy(np.int64), end) for c, end in
        (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", 0))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = sent.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            pairs, times = (batch.column(c) for c in ("pairs", "times"))
            sizes = np.diff(pairs.offsets.to_numpy())
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.searchsorted(pair, pairs)
            hit = pair[at] == pairs
            ends = np.append(0, sizes.cumsum())
            found = [np.diff(np.append(0, (hit * times * x[at]).cumsum())[ends]) for x in (best, n)]
            own = np.arange(batch.num_rows) + row
            rare = np.flatnonzero(~hit)
            of = np.repeat(own, sizes)[rare]
            none = pa.nulls(len(rare), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [own, batch.column("doc_id"), batch.column("groups_sha256"),
                 pa.nulls(len(own), pa.int64()), pa.nulls(len(own), pa.int64()),
                 *[batch.column(c) for c in sums[:4]], *map(pa.array, found)], names)
            yield pa.RecordBatch.from_arrays(
                [of, pa.nulls(len(rare), batch.column("doc_id").type),
                 pa.nulls(len(rare), pa.string()), pairs[rare], times[rare], *[none] * 6], names)
            row += batch.num_rows

    names = ["row", "doc_id", "groups_sha256", "pair", "times", *sums]
    parts = texts.mapInArrow(looked_up, f"row long, doc_id {kind}, groups_sha256 string, pair long, "
                             "times long, " + ", ".join(f"{c} long" for c in sums))
    met = parts.join(counts.withColumnRenamed("pair", "known"), F.col("pair") == F.col("known"), "left")
    extra = {"n_best": F.when(F.col("best"), F.col("times")), "count_sum": F.col("times") * F.col("n")}
    return met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("groups_sha256").alias("groups_sha256"),
        *[F.sum(F.coalesce(c, extra.get(c, F.lit(None)), F.lit(0))).alias(c) for c in sums]
    ).select("doc_id", *sums, "groups_sha256")


def alignment_report(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's alignment between the two tokenizers in ``folder``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return linked_documents(read_table(spark, sf_dir, "documents"),
                            os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
