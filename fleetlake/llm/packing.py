"""Packing documents into training sequences by order-preserving dynamic programming.

Documents keep their order; each task cuts the stream of its tokens into windows of at most
``length`` tokens.  A cut may fall between documents (free), between sentences or, only where
a sentence is long, inside one (penalties in tokens).  The cheapest cuts minimise padding plus
penalties.  As a window's padding is linear in its ends, the best previous cut is a sliding
window minimum, kept in a monotone queue: each possible cut enters and leaves it once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from fleetlake.sources.tables import read_table

LENGTH = 4096
END = 2
#: Cost in tokens of a cut between two sentences of a document, and of one inside a sentence.
SENTENCE_CUT, INNER_CUT = 24, 48
#: Longest stretch without a possible cut.
STRIDE = 128
#: Tokens that are cut at once; the last window of a block goes on in the next.
BLOCK = 1 << 20
#: Words whose ids a task remembers.
MEMORY = 400_000
#: Characters that Python takes for white space and tokenizers don't, and the words beside them.
SEPARATORS, WORDS = re.compile("[\x1c-\x1f]"), re.compile("[^ \t\n\x0b\f\r]+")
#: Punctuation that can stand at the end of a word.
MARKS = "[.,!?;:*$%&#|]"


def marks_after_letters(tokenizer: Tokenizer) -> re.Pattern:
    """Finds punctuation at the end of a word that the tokenizer parts from the letter before it.

    Some letters become a letter and an accent that is none, such as a dotted capital I in lower
    case.  The accent and the marks behind it are one piece, so such words stay whole.
    """
    letters = [c for c in map(chr, range(0x110000)) if c.isalnum()]
    made = letters if tokenizer.normalizer is None else [
        *tokenizer.normalizer.normalize_str(" ".join(letters)).split(" ")]
    apart = "".join(c for c, x in zip(letters, made, strict=True) if not x[-1:].isalnum())
    return re.compile(rf"{MARKS}(?<=[^\W_{apart}].){MARKS}*(?!\S)")


class WordEncoder:
    """Encodes texts word by word, remembering each word's ids.

    Exact for tokenizers that drop white space before they look for pieces, since no piece then
    reaches across it.  Trailing punctuation after a letter or digit is a piece of its own and is
    looked up apart, so that the same word is not encoded once for every mark behind it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = marks_after_letters(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.sentence_ends = np.array(sorted(
            i for t, i in vocabulary.items()
            if t.removesuffix("</w>") and set(t.removesuffix("</w>")) <= set(".!?")), np.uint32)
        self.forget()

    def forget(self) -> None:
        """Start with no known words: their numbers, where each one's ids start, and all ids."""
        self.known: dict[str, int] = {}
        self.starts, self.ids = array("q", [0]), array("I")

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        if len(self.known) > MEMORY:
            self.forget()
        split = [self.pieces(t) for t in texts]
        pieces = list(chain.from_iterable(split))
        self.learn(list(set(pieces).difference(self.known)))
        word = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        starts = np.frombuffer(self.starts, np.int64)
        ids = np.frombuffer(self.ids or b"", np.uint32)
        sizes = starts[word + 1] - starts[word]
        ends = np.append(0, sizes.cumsum())
        joined = ids[np.repeat(starts[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(joined, ends[np.cumsum([len(p) for p in split], dtype=int)[:-1]])

    def pieces(self, text: str) -> list[str]:
        text = self.marks.sub(r" \g<0>", text)
        return text.split() if not SEPARATORS.search(text) else WORDS.findall(text)

    def learn(self, new: list[str]) -> None:
        """Remember the ids of new pieces; plain words are encoded many at a time."""
        plain = [p for p in new if p.isalpha()]
        lines = [plain[at:at + 1000] for at in range(0, len(plain), 1000)]
        for words, made in zip(lines, self.tokenizer.encode_batch_fast(
                [" ".join(words) for words in lines], add_special_tokens=False)):
            self.learn_words(words, made.ids)
        self.learn_apart([p for p in new if not p.isalpha()])

    def learn_words(self, words: list[str], made: list[int]) -> None:
        """Words of letters end with a token marked so; where that doesn't add up, go one by one."""
        ends = np.flatnonzero(self.word_ends[made]) + 1
        if len(ends) != len(words):
            self.learn_apart(words)
            return
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts.frombytes((ends + len(self.ids)).tobytes())
        self.ids.extend(made)

    def learn_apart(self, pieces: list[str]) -> None:
        for piece, made in zip(pieces, self.tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False)):
            self.known[piece] = len(self.known)
            self.ids.extend(made.ids)
            self.starts.append(len(self.ids))


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def possible_cuts(ids: np.ndarray, ends: np.ndarray,
                  is_end: Callable[[np.ndarray], np.ndarray],
                  stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, and what each costs; ``ends`` are the documents' ends."""
    cost = np.full(len(ids) + 1, -1)
    cost[1:][is_end(ids)] = SENTENCE_CUT
    cost[ends] = 0
    known = np.append(0, np.flatnonzero(cost >= 0))
    gaps = np.diff(known)
    for a, n in zip(known[:-1][gaps > stride].tolist(), gaps[gaps > stride].tolist()):
        cost[a + stride:a + n:stride] = INNER_CUT
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def best_cuts(at: list[int], cost: list[int], length: int) -> list[int]:
    """Ends of the windows that minimise padding plus costs; gaps in ``at`` are below ``length``."""
    places = [0, *at]
    total, back = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # total + place, index; ascending
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - length:
            queue.popleft()
        least, back[j] = queue[0]
        total[j] = least + length - place + cost[j - 1]
        entry = total[j] + place
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


class Packer:
    """Cuts a stream of documents into windows, block by block."""

    def __init__(self, length: int, is_end: Callable[[np.ndarray], np.ndarray], first: int):
        self.length, self.is_end, self.sequence = length, is_end, first
        self.docs: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens, ids
        self.held = 0

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[tuple]:
        for start in range(0, len(ids), BLOCK):
            self.docs.append((doc_id, start, len(ids), ids[start:start + BLOCK]))
            self.held += len(self.docs[-1][3])
            if self.held >= BLOCK:
                yield from self.flush(False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        """Pieces of the finished windows; the last one stays open unless this is the end."""
        if not self.docs:
            return
        ids = np.concatenate([d[3] for d in self.docs])
        ends = np.cumsum([len(d[3]) for d in self.docs])
        at, cost = possible_cuts(ids, ends, self.is_end, min(STRIDE, self.length))
        cuts = best_cuts(at.tolist(), cost.tolist(), self.length)
        cuts = cuts if last else cuts[:-1]
        done, begin, window = 0, 0, 0
        rest = []
        for (doc_id, start, tokens, own), end in zip(self.docs, ends.tolist()):
            at = begin
            while at < end and window < len(cuts):
                stop = min(end, cuts[window])
                piece = own[at - begin:stop - begin]
                yield (doc_id, start + at - begin, tokens, self.sequence + window, at - done,
                       piece.tobytes(), stop - at)
                if stop == cuts[window]:
                    done, window = stop, window + 1
                at = stop
            if at < end:
                rest.append((doc_id, start + at - begin, tokens, own[at - begin:]))
            begin = end
        self.sequence += window
        self.docs, self.held = rest, sum(len(d[3]) for d in rest)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pieces of documents and their place in sequences of at most ``length`` tokens.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers; ``start`` counts
    its document's tokens before it, ``offset`` its sequence's.  Each text is followed by the token
    ``end``, so an empty or NULL text is that token alone.  The order is that of the input's
    partitions, which are packed apart: nothing is shuffled, and only the last sequence of each
    partition may be short.  Rows with the same id are documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, doc_tokens long, sequence_id long, offset long, "
              "ids binary, length long")
    names = [c.split()[0] for c in schema.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(length, lambda ids: np.isin(ids, encode.sentence_ends),
                        TaskContext.get().partitionId() << 33)
        doc_type = None

        def made(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(names)
            types = [doc_type, *[pa.int64()] * 4, pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            doc_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = encode([t or "" for t in part.column(1).to_pylist()])
                yield made([piece for doc_id, ids in zip(part.column(0).to_pylist(), texts)
                            for piece in packer.add(doc_id, np.append(ids, np.uint32(end)))])
        if doc_type is not None:
            yield made(list(packer.flush()))

    return docs.select("doc_id", "text").mapInArrow(packed, schema)


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    pieces = pack(read_table(spark, sf_dir, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
