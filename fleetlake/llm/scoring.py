"""Scoring texts with a probabilistic suffix tree over words.

The tree predicts each word of a text, and its end, from a context of up to ``DEPTH`` words before
it.  Its root is the distribution of all training tokens; words that no training text has are one
unknown word there, as likely as words seen once are.  A longer context enters if it occurs
``MIN_CONTEXT`` times and its next-word distribution diverges from that of the longest kept context
within it by more than the new parameters cost.  Kept distributions are smoothed with the root's,
so all texts together have a probability of one.  Every token takes its probability from the
longest kept context before it.  Beside it stands a base score from the counts alone.

The minimum counts are fixed, so the tree grows with the corpus.  It is a table.  Its contexts and
the most frequent words after them, ``TREE_LIMIT`` entries in all, are sent to the tasks; only tokens that are
missing there are joined to the rest.  If the contexts alone are more, all tokens are joined; scores are the same.
Words and contexts are compared by 64-bit hash.  The most frequent words are looked up in the tasks,
the others by a join, which so has no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from fleetlake.sources.tables import read_table, stored

DEPTH = 2
#: How often a context must occur, and a word after it, to be told apart.
MIN_CONTEXT = 200
MIN_SEEN = 4
TREE_LIMIT = 2_000_000
#: Entries seen this often are as good as contexts when the tree is shared out.
OFTEN = 10_000
#: Bits of a key that are marked, at most, for the entries left to a join; other tokens needn't ask for them.
MARKED_BITS = 28
#: How many tokens' sequences are added up at once, at most.
PART_TOKENS = 2_000_000
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of text handled at once in a task.
CHUNK = 1 << 21
#: The end of a text hashes as the empty word, and is also the context of a text's first word.
END = np.uint64(xxh3_64_intdigest(b""))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Values of the first column, and the words of the text in the second, some texts at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = (text or "").encode().lower()
            ids.append(key)
            texts.append(text.split())
            size += len(text)
            if size >= CHUNK or len(ids) >= 10_000:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def tokens(texts: list[list[bytes]]) -> np.ndarray:
    """Hashes of each text's words and of its end."""
    end = int(END)
    return np.fromiter((h for words in texts for h in (*map(xxh3_64_intdigest, words), end)),
                       np.uint64, sum(map(len, texts)) + len(texts))


def turned(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys << np.uint64(bits) | keys >> np.uint64(64 - bits)


def turned_column(key: Column, bits: int) -> Column:
    return F.shiftleft(key, bits).bitwiseOR(F.shiftrightunsigned(key, 64 - bits))


# A context's key joins its words' hashes, each turned by its distance; 0 is no context at all.
WORD, ENTRY, STATE = 13, 29, 47
MIXER = np.uint64(0x9E3779B97F4A7C15)


def contexts(words: np.ndarray, depth: int) -> np.ndarray:
    """Key of the ``depth`` words before each token, 0 where the text has fewer."""
    keys, inside = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    for k in range(1, depth + 1):
        before = np.concatenate([np.full(min(k, len(words)), END), words[:-k]])
        keys ^= turned(before, WORD * (k - 1)) if k > 1 else before
        if k < depth:
            inside &= before != END
    return np.where(inside, keys, np.uint64(0))


class HashTable:
    """Numbers by 64-bit key, NaN where there is none."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        size = 1 << bits
        self.mask, self.shift = np.uint64(size - 1), np.uint64(64 - bits)
        self.keys, self.values = np.zeros(size, np.uint64), np.full(size, np.nan, np.float32)
        at, left = self.slot(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at[left]] == 0
            self.keys[at[left[free]]] = keys[left[free]]
            left = left[self.keys[at[left]] != keys[left]]
            at[left] = (at[left] + np.uint64(1)) & self.mask
        self.values[at] = values

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys ^ keys >> np.uint64(29)) * MIXER >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self.slot(keys)
        held = self.keys[at]
        out = np.where(held == keys, self.values[at], np.float32(np.nan))
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            at[left] = (at[left] + np.uint64(1)) & self.mask
            held = self.keys[at[left]]
            hit = held == keys[left]
            out[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (held != 0)]
        return out


def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    context, word, n = map(np.concatenate, zip(*parts))
    parts.clear()  # they are large
    keys = turned(context, ENTRY) ^ word
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    n = np.add.reduceat(n[order], first) if len(first) else n
    order = order[first]
    return context[order], word[order], n


def numbered(table: HashTable, keys: np.ndarray) -> np.ndarray:
    """The small number that ``table`` has for each key, or the key itself."""
    found, out = table.find(keys), keys.copy()
    known = ~np.isnan(found)
    out[known] = found[known]
    return out


def unnumbered(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    out, known = numbers.copy(), numbers < len(keys)
    out[known] = keys[numbers[known]]
    return out


def tallied(batches: Iterator[pa.RecordBatch], depth: int, wanted: HashTable | None = None,
            common: HashTable | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Contexts of ``depth`` words, words after them and how often; large inputs yield some twice.

    Contexts are left out that ``wanted`` lacks.  Both tables give numbers for what they have.
    """
    parts: list[tuple[np.ndarray, ...]] = []
    for _, texts in chunks(batches):
        words = tokens(texts)
        before = contexts(words, depth)
        if depth:
            before = before if wanted is None else wanted.find(before)
            use = before != 0 if wanted is None else ~np.isnan(before)
            words, before = words[use], before[use].astype(np.uint64)
        if common is not None:
            words = numbered(common, words)
        parts.append(merged([(before, words, np.ones(len(words), np.int64))]))
        if sum(len(p[0]) for p in parts) > 3_000_000:
            parts = [merged(parts)]
            if len(parts[0][0]) > 1_500_000:
                yield parts.pop()
    if parts:
        yield merged(parts)


def counted(docs: DataFrame, depth: int) -> DataFrame:
    """``n``, how often each ``word`` follows each ``context`` of ``depth`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in tallied(batches, depth):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in columns], ["context", "word", "n"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "context long, word long, n long").groupBy("context", "word").agg(
        F.sum("n").alias("n"))


def packed(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> bytes:
    """Sequences in few bytes: small numbers leave most bytes zero, and equal places lie together."""
    rows = np.stack([np.diff(context, prepend=np.uint64(0)), word, n.view(np.uint64)])
    return pa.compress(rows.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes(),
                       "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> tuple[np.ndarray, ...]:
    places = np.frombuffer(pa.decompress(data, 24 * size, "zstd"), np.uint8).reshape(3, 8, size)
    steps, word, n = places.transpose(0, 2, 1).copy().view(np.uint64)[..., 0]
    return np.cumsum(steps, dtype=np.uint64), word, n.view(np.int64)


def repeated(docs: DataFrame, depth: int, least: int, wanted: tuple[np.ndarray] | None,
             common: Broadcast, tokens_in_all: int) -> DataFrame:
    """As ``counted``, of sequences that occur ``least`` times or more.

    Contexts that are not among ``wanted`` are left out, if it is given.  Most sequences are rare,
    so tasks exchange many more than are kept.  They do so in packed parts, where ``wanted`` contexts
    and ``common`` words are short numbers.
    """
    parts = min(tokens_in_all // PART_TOKENS + 1, 1 << 16)
    sent = docs.sparkSession.sparkContext.broadcast(wanted and wanted[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [None if keys is None else HashTable(keys, np.arange(len(keys)))
                  for keys in (sent.value, common.value[0])]
        for context, word, n in tallied(batches, depth, *tables):
            part = ((turned(context, ENTRY) ^ word) * MIXER >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part.astype(np.uint16), kind="stable")
            found, starts, sizes = np.unique(part[order], return_index=True, return_counts=True)
            data = [packed(context[at], word[at], n[at]) for at in np.split(order, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                 pa.array(data[:len(found)], pa.binary())], ["part", "size", "data"])

    def add_up(part: pa.Table) -> pa.Table:
        context, word, n = merged([unpacked(data.as_buffer(), size.as_py())
                                   for data, size in zip(part["data"], part["size"])])
        context, word, n = (x[n >= least] for x in (context, word, n))
        context = context if sent.value is None else sent.value[context]
        return pa.table({"context": context.view(np.int64), "word": unnumbered(common.value[0], word).view(np.int64),
                         "n": n})

    return docs.select("doc_id", "text").mapInArrow(
        count, "part int, size int, data binary").groupBy("part").applyInArrow(
        add_up, "context long, word long, n long")


def least_sent(df: DataFrame, n: Column, limit: int) -> tuple[int | None, int]:
    """The least ``n`` from which on there are ``limit`` rows at most, and how many rows there are."""
    sizes = dict(df.groupBy(n).count().collect())
    total, least = 0, None
    for n in sorted(sizes, reverse=True):
        total += sizes[n]
        if total <= limit:
            least = n
    return least, total


def frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, half of ``TREE_LIMIT`` at most, and how often each occurs."""
    least, _ = least_sent(words, F.col("n"), TREE_LIMIT // 2)
    found = words.filter(F.lit(False) if least is None else F.col("n") >= least).select("word", "n").toArrow()
    return found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()


def settled(df: DataFrame, name: str) -> DataFrame:
    """``stored``, and what its tasks exchanged is removed at once, not when the driver collects garbage."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return stored(df, name)
    finally:
        conf.set(CLEANUP, before)


def if_few(df: DataFrame) -> tuple[np.ndarray, ...] | None:
    """Keys and any other columns, or None if there are too many to send to every task."""
    if df.count() > TREE_LIMIT:
        return None
    keys, *others = (column.to_numpy() for column in df.toArrow().columns)
    return keys.view(np.uint64), *others


def grow_tree(docs: DataFrame, words: DataFrame, depth: int = DEPTH,
              min_context: int = MIN_CONTEXT, min_seen: int = MIN_SEEN,
              common: Broadcast | None = None) -> DataFrame:
    """The suffix tree of all texts of ``docs``, as ``key``, ``value``, ``n`` and ``more``.

    ``words`` has the root's ``word``, ``n`` and ``share``; ``common`` are its ``frequent`` ones.
    A value says by what a token's root probability changes (log10): one for each word seen after a kept context, and one for each
    kept context and all other words.  ``n`` says how often the word was seen there (``OFTEN`` for
    contexts), ``more`` by what its value exceeds that of other words.
    """
    # Of every sequence: its share in the longest kept context, and the word's share in the root.
    shares = words.select(F.lit(0).cast("long").alias("context"), F.lit(0).cast("long").alias(
        "shorter"), "word", "n", "share", F.col("share").alias("root"))
    common = common or docs.sparkSession.sparkContext.broadcast(frequent(words))
    total = words.agg(F.sum("n")).first()[0] or 0
    end, levels = int(END.view(np.int64)), []
    for k in range(1, depth + 1):
        longer = shares.filter((F.col("n") >= min_context) & (
            (F.col("word") != end) | F.lit(k == 1))).select(
            turned_column(F.col("context"), WORD).bitwiseXOR(F.col("word")).alias("context"),
            (turned_column(F.col("shorter"), WORD).bitwiseXOR(F.col("word")) if k > 1
             else F.lit(0).cast("long")).alias("shorter"),
            F.col("n").alias("seen"))
        # No sequence occurs more often than the shorter one within it.
        before = shares.filter(F.col("n") >= min_seen).select(
            F.col("context").alias("shorter"), "word", F.col("share").alias("before"), "root")
        # Few contexts go to where their words are, as one of them may have a large share of all words.
        wanted = if_few(longer.select("context"))
        found = settled(repeated(docs, k, min_seen, wanted, common, total).join(
            longer.hint("broadcast") if wanted else longer, "context").join(
            before, ["shorter", "word"]), f"contexts-{k}")
        rest, others = F.first("seen") - F.sum("n"), 1 - F.sum("before")
        gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("seen") / F.col("before"))) + F.when(
            (rest > 0) & (others > 0), rest * F.log(rest / F.first("seen") / others)).otherwise(0)
        kept = found.groupBy("context").agg(
            F.count("*").alias("kinds"), F.sum("n").alias("held"), gain.alias("gain"),
            F.first("seen").alias("of")).filter(
            F.col("gain") > 0.5 * F.col("kinds") * F.log(F.col("of") + 1)).select(
            "context", (F.col("of") + F.col("kinds")).alias("weight"),
            ((F.col("of") - F.col("held") + F.col("kinds")) / (F.col("of") + F.col("kinds")))
            .alias("back"))
        shares = settled(found.join(kept.hint("broadcast") if wanted else kept, "context", "left").select(
            "context", "shorter", "word", "n", "root", "back", F.coalesce(
                F.col("n") / F.col("weight") + F.col("back") * F.col("root"), "before")
            .alias("share")), f"shares-{k}")
        levels += [
            shares.filter("back IS NOT NULL").select(
                turned_column(F.col("context"), ENTRY).bitwiseXOR(F.col("word")).alias("key"),
                F.log10(F.col("share") / F.col("root")).alias("value"), "n",
                F.log10(F.col("share") / F.col("root") / F.col("back")).alias("more")),
            shares.filter("back IS NOT NULL").groupBy("context").agg(
                F.log10(F.first("back")).alias("value")).select(
                turned_column(F.col("context"), STATE).alias("key"), "value",
                F.lit(OFTEN).cast("long").alias("n"), F.lit(0.0).alias("more"))]
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    return settled(tree.select("key", F.col("value").cast("float").alias("value"), "n",
                               F.col("more").cast("float").alias("more")), "suffix-tree")


def shared_out(tree: DataFrame) -> tuple[tuple[np.ndarray, ...] | None, DataFrame | None]:
    """The part of the tree that is sent to the tasks, and the less frequent words left to a join.

    Nothing is sent if the contexts alone are too many.
    """
    least, total = least_sent(tree, F.least("n", F.lit(OFTEN)), TREE_LIMIT)
    if least is None:
        return if_few(tree.select("key", "value")), None
    sent = if_few(tree.filter(F.col("n") >= least).select("key", "value"))
    return sent, tree.filter(F.col("n") < least) if total > TREE_LIMIT else None


def marks(keys: DataFrame) -> np.ndarray:
    """A bit for each value that the first bits of a ``key`` can have, set if one has it."""
    first = min(max((32 * keys.count()).bit_length(), 20), MARKED_BITS)
    place = F.shiftrightunsigned("key", 64 - first) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bits = np.zeros((1 << first - 15, 4096), np.uint8)
    for part, held in zip(parts["part"], parts["bits"]):
        bits[part.as_py() - 1] = np.frombuffer(held.as_py(), np.uint8)
    return bits.ravel()


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether an entry may have each key; if not, none has it."""
    place = keys >> np.uint64(65 - (8 * len(bits)).bit_length())
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def changes(tree: HashTable, words: np.ndarray,
            depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the longest kept context before each token adds to its root score.

    Tokens that ``tree`` doesn't have after that context count as other words there; they follow, with
    the keys that they would have.
    """
    total, left, missing = np.zeros(len(words)), np.arange(len(words)), []
    for k in range(depth, 0, -1):
        before = contexts(words, k)[left]
        back = tree.find(turned(before, STATE))
        kept = ~np.isnan(back)
        keys = turned(before[kept], ENTRY) ^ words[left[kept]]
        value = tree.find(keys)
        other = np.isnan(value)
        total[left[kept]] = np.where(other, back[kept], value)
        missing.append((left[kept][other], keys[other]))
        left = left[~kept]
    return total, *map(np.concatenate, zip(*missing))


def questions(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tree keys that may hold each token's change: the token, the key's rank and the key."""
    at, rank, keys = [], [], []
    for k in range(1, depth + 1):
        before = contexts(words, k)
        use = np.flatnonzero(before)
        at += [use, use]
        rank += [np.full(len(use), 2 * k), np.full(len(use), 2 * k + 1)]
        keys += [turned(before[use], STATE), turned(before[use], ENTRY) ^ words[use]]
    return np.concatenate(at), np.concatenate(rank), np.concatenate(keys)


def score_texts(docs: DataFrame, training: DataFrame, depth: int = DEPTH,
                min_context: int = MIN_CONTEXT, min_seen: int = MIN_SEEN) -> DataFrame:
    """Scores of every row of ``docs`` by models of the texts in ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``,
    both scores as log10 probabilities of the whole text.  An empty or NULL text is its end alone.
    Repeated rows and rows without an id are scored one by one.  Without training texts every
    token is unknown, with a base probability of 1 and half of that in the tree.
    """
    counts = settled(counted(training, 0).select("word", "n"), "word-counts")
    n, v, once = counts.agg(F.sum("n"), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    n = n or 0
    unknown = (once + 0.5) / (n + 1)
    shares = counts.withColumn("share", F.col("n") * F.lit((1 - unknown) / max(n, 1)))
    common = docs.sparkSession.sparkContext.broadcast(frequent(counts))
    table = grow_tree(training, shares, depth, min_context, min_seen, common)
    tree, rest = shared_out(table)
    bits = None if rest is None else marks(rest)
    sent = docs.sparkSession.sparkContext.broadcast((tree, bits))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tree, bits), (words, seen) = sent.value, common.value
        model = None if tree is None else HashTable(*tree)
        ranks = HashTable(words, np.arange(len(words)))
        row, doc_type = TaskContext.get().partitionId() << 33, None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal doc_type
            for batch in batches:
                doc_type = batch.schema.field(0).type
                yield batch

        def asked(rows: np.ndarray, keys: np.ndarray, place=None, rank=None) -> pa.RecordBatch:
            """Rows that wait for a word's count, or for a value of the tree."""
            none = pa.nulls(len(rows), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.nulls(len(rows), doc_type), pa.array(keys.view(np.int64)),
                 none if place is None else pa.array(place), none if rank is None else pa.array(rank),
                 none, none, *[pa.nulls(len(rows), pa.float64())] * 2], names)

        for ids, texts in chunks(typed()):
            hashes, sizes = tokens(texts), np.array([len(t) + 1 for t in texts])
            at = ranks.find(hashes)
            hit = ~np.isnan(at)
            of, none = np.repeat(np.arange(len(texts)), sizes), len(texts)
            times = seen[at[hit].astype(int)]
            score = np.bincount(of[hit], np.log10(times), none).astype(float)
            if model:
                change, place, keys = changes(model, hashes, depth)
                score += np.bincount(of, change, none)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(none)), pa.array(ids, doc_type),
                 pa.array(row + np.arange(none)),  # no word, but no hot key either
                 *[pa.nulls(none, pa.int64())] * 2, pa.array(sizes),
                 pa.array(np.bincount(of[hit], minlength=none)),
                 pa.array(np.bincount(of[hit], np.log10(times + 0.5), none).astype(float)),
                 pa.array(score)], names)
            yield asked(row + of[~hit], hashes[~hit])
            if bits is not None:
                ask = marked(bits, keys)
                yield asked(row + of[place[ask]], keys[ask])
            if not model:
                place, rank, keys = questions(hashes, depth)
                starts = sizes.cumsum() - sizes
                yield asked(row + of[place], keys, place - starts[of[place]], rank)
            row += none

    names = ["row", "doc_id", "word", "place", "rank", "n_tokens", "n_known", "base", "score"]
    parts = docs.select("doc_id", "text").mapInArrow(
        measured, f"row long, doc_id {kind}, word long, place long, rank long, n_tokens long, "
                  "n_known long, base double, score double")
    if tree is None:
        parts = settled(parts, "tokens")
        changed = parts.filter("place IS NOT NULL").join(
            table, F.col("word") == F.col("key")).groupBy("row", "place").agg(
            F.max_by("value", "rank").alias("score"))
        parts = parts.filter("place IS NULL").unionByName(
            changed.groupBy("row").agg(F.first("row").alias("word"), F.sum("score").alias("score")),
            allowMissingColumns=True)
    # Texts have their own sums; the rest are tokens that wait for one answer each.  What differs most
    # between these stands side by side, so that the rest of a row compresses as one piece.
    parts = parts.select("word", "row", "doc_id", "n_tokens", "n_known", "base", "score")
    rare = counts.filter(F.col("n") < int(common.value[1].min(initial=n + 1)))
    answers = rare.select("word", F.col("n").alias("seen"), F.lit(None).cast("float").alias("more"))
    if rest is not None:
        answers = answers.union(rest.select("key", F.lit(None).cast("long"), "more"))
    seen = F.col("seen")
    sums = parts.join(answers, "word", "left").select(
        "row", "doc_id", "n_tokens", F.coalesce("n_known", F.when(seen > 0, 1)).alias("n_known"),
        F.coalesce("base", F.log10(seen + 0.5)).alias("base"),
        F.coalesce("score", "more", F.log10(seen)).alias("score")).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    missing = F.col("n_tokens") - F.col("n_known")
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + missing * F.log10(F.lit(0.5))
         - F.col("n_tokens") * F.log10(F.lit(n + 0.5 * (v + 1)))).alias("base_score"),
        (F.col("score") + F.col("n_known") * F.log10(F.lit((1 - unknown) / max(n, 1)))
         + missing * F.log10(F.lit(unknown))).alias("score"))


def scoring_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by models that never saw a fifth of them, chosen by id."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    docs = read_table(spark, sf_dir, "documents")
    scores = score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
