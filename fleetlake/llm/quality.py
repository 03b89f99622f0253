"""Quality rules: plain text rules and a likelihood ratio of hashed n-grams.

Each document's words and word pairs are hashed into a fixed number of buckets.
Two multinomials over the buckets are compared: one of trusted target documents,
one of the whole raw corpus.  A document's score is the mean log-likelihood ratio
of its n-grams, so long and short documents are judged alike, and every document
whose score reaches a fixed threshold is kept.  Everything runs in built-in
expressions; the only thing that reaches the driver is one weight per bucket.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlake.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 1 << 14
#: At most so many trusted documents, those with the smallest id hashes, shape the target.
TRUSTED_LIMIT = 10_000
#: Mean log ratio per n-gram below which a document is unlike the trusted ones.
THRESHOLD = -0.09


def once(value: Column) -> Column:
    """A generator that evaluates ``value`` once per row.

    Later expressions then read the stored value instead of repeating its computation
    for every element they look at.
    """
    return F.explode(F.array(value))


def spaced(text: Column) -> Column:
    """The text with a plain space for each white-space character; empty for NULL."""
    text = F.coalesce(text, F.lit(""))
    for c in SPACE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def window_keys(words: Column) -> Column:
    """Sorted keys of the three-word windows: hash in the high bits, position in the low."""
    bits = F.ceil(F.log2(F.size(words) + 1)).cast("int")
    return F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(
            w, F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i)))


def repeated_positions(keys: Column, bits: Column) -> Column:
    """Sorted start positions of the windows whose hash occurs twice or more."""
    same = lambda a, b: F.coalesce(
        F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.lit(False))
    found = F.filter(keys, lambda k, i: same(k, F.get(keys, i + 1)) | same(k, F.get(keys, i - 1)))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    return F.sort_array(F.transform(found, lambda k: k.bitwiseAND(low)))


def covered(starts: Column) -> Column:
    """How many words the three-word windows at these sorted positions cover."""
    return F.aggregate(
        F.transform(starts, lambda p, i: F.least(
            F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def with_next(words: Column) -> Column:
    """Each word ``w`` with the word ``v`` after it, NULL for the last."""
    return F.arrays_zip(words.alias("w"), F.slice(words, 2, F.greatest(
        F.size(words) - 1, F.lit(0))).alias("v"))


def buckets_of(pair: Column, buckets: int) -> list[Column]:
    """The buckets of a word and of the word with its successor."""
    return [F.pmod(F.xxhash64(pair["w"]), F.lit(buckets)).cast("int"),
            F.pmod(F.xxhash64(pair["w"], pair["v"]), F.lit(buckets)).cast("int")]


def fit_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                trusted_limit: int = TRUSTED_LIMIT) -> list[float]:
    """Per bucket, the log ratio of its share in the trusted documents to that in all.

    ``trusted`` lists ids (``doc_id``) of target documents.  The target's counts are
    smoothed by eight per bucket on average, dealt out as in the raw corpus, so a bucket
    with little evidence weighs little.  Smoothing brings all weights closer to zero the fewer
    the trusted documents are; they are stretched again by as much, so that one threshold
    fits all numbers of them.  Without trusted documents all weights are zero.
    """
    target = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(trusted_limit).withColumn("in_target", F.lit(1)))
    words = F.array_remove(F.split(spaced(F.col("text")), " "), "")
    pairs = (docs.select("doc_id", once(words).alias("words"))
             .join(F.broadcast(target), "doc_id", "left")
             .select("in_target", F.explode(with_next(F.col("words"))).alias("pair")))
    counts = (pairs.select("in_target", F.explode(F.array(*buckets_of(F.col("pair"), buckets)))
                           .alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"),
                                     F.count("in_target").alias("target")).collect())
    raw_total = sum(r["raw"] for r in counts)
    target_total = sum(r["target"] for r in counts)
    prior = 8 * buckets
    weights = [0.0] * buckets
    for r in counts if target_total else []:
        share = r["raw"] / raw_total
        weights[r["bucket"]] = (log((r["target"] + prior * share) / (target_total + prior) / share)
                                * (target_total + prior) / target_total)
    return weights


def text_rules(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` as one struct ``row`` beside ``rules``, what the rules find in its text.

    An empty text has no words and fails the length rule.
    """
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    gram = lambda pair: [F.get(table, b) for b in buckets_of(pair, len(weights))]
    rows = (docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
            .select("row", once(spaced(F.col("row.text"))).alias("plain"))
            .select("row", once(without(F.col("plain"), " ")).alias("bare"), "plain")
            .select("row", F.length("bare").cast("long").alias("word_chars"),
                    (F.length("bare") - F.length(without(F.col("bare"), SYMBOLS))).cast("long")
                    .alias("n_symbols"),
                    once(F.array_remove(F.split("plain", " "), "")).alias("words"))
            .select("row", "word_chars", "n_symbols", "words",
                    F.size("words").cast("long").alias("n_words"),
                    F.ceil(F.log2(F.size("words") + 1)).cast("int").alias("bits"),
                    once(window_keys(F.col("words"))).alias("keys"))
            .select("*", once(repeated_positions(F.col("keys"), F.col("bits"))).alias("starts"))
            .select("row", "n_words", "word_chars", "n_symbols",
                    repeated_lines(F.col("row.text")).alias("n_dup_lines"),
                    covered(F.col("starts")).alias("n_repeat_words"),
                    (F.aggregate(with_next(F.col("words")), F.lit(0.0),
                                 lambda total, pair: total + gram(pair)[0] + gram(pair)[1])
                     / F.greatest(2 * F.col("n_words"), F.lit(1))).alias("score")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return rows.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"),
        "score").alias("rules"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.filter("quality = 1 and toxic = 0").select("doc_id")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the quality rules find in every document, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents")
    weights = fit_weights(docs, trusted_documents(read_table(spark, sf_dir, "labels")))
    return text_rules(docs, weights).select("row.doc_id", "rules.*")


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns as they were."""
    return text_rules(docs, fit_weights(docs, trusted)).filter("rules.kept").select("row.*")
