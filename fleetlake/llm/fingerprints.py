"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Sections are separated by blank lines and paragraphs by line feeds; a sentence ends with the space
after a full stop, question or exclamation mark, or after 64 characters.  A sentence's digest is that of its text, every other one
that of its children's, so equal roots mean equal texts and differing branches lead to an edit.

A fingerprint is the root in hexadecimal, a colon and the leaves: eight digits for each sentence,
``,`` between sentences, ``|`` between paragraphs and ``/`` between sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlake.sources.tables import read_table, stored

SENTENCE_END = "(?s)(?<=[.!?] )|(?<=\\G.{64})"
#: Neighbouring documents that are handled in one task, on average.
BLOCK = 512


def once(value: Column) -> Column:
    """A generator that evaluates ``value`` once per row."""
    return F.explode(F.array(value))


def tree(text: Column) -> Column:
    """Digests of the sentences, in arrays of paragraphs in an array of sections."""
    return F.transform(F.split(text, "\n\n"), lambda section: F.transform(
        F.split(section, "\n"), lambda paragraph: F.transform(
            F.split(paragraph, SENTENCE_END), lambda sentence: F.sha2(sentence, 256))))


def fingerprint_of(digests: Column) -> Column:
    """The fingerprint of a :func:`tree`."""
    root = F.sha2(F.array_join(F.transform(digests, lambda section: F.sha2(F.array_join(
        F.transform(section, lambda p: F.sha2(F.array_join(p, ","), 256)), "|"), 256)), "/"), 256)
    leaves = F.array_join(F.transform(digests, lambda section: F.array_join(
        F.transform(section, lambda p: F.array_join(
            F.transform(p, lambda s: F.substring(s, 1, 8)), ",")), "|")), "/")
    return F.concat(root, F.lit(":"), leaves)


def leaves(fingerprint: Column) -> Column:
    return F.split(F.translate(F.substring_index(fingerprint, ":", -1), "|/", ",,"), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct sentences that two fingerprints have in common; 1 only for equal roots."""
    both = F.size(F.array_intersect(leaves(a), leaves(b)))
    more = F.greatest(F.size(F.array_distinct(leaves(a))), F.size(F.array_distinct(leaves(b))))
    equal = F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)
    return F.when(equal, 1.0).otherwise(F.least(both / more, F.lit(0.999999)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Paragraphs of ``a``, counted from 0 through all sections, that ``b`` doesn't have."""
    own = F.split(F.translate(F.substring_index(a, ":", -1), "/", "|"), "\\|")
    other = F.split(F.translate(F.substring_index(b, ":", -1), "/", "|"), "\\|")
    gone = F.array_except(own, other)
    return F.filter(F.transform(own, lambda p, i: F.when(F.array_contains(gone, p), i)),
                    lambda i: i.isNotNull())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (empty for NULL) and ``fingerprint`` of every row."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", "text", once(tree(F.col("text"))).alias("digests")).select(
        "doc_id", "text", fingerprint_of(F.col("digests")).alias("fingerprint"))


def with_successor(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``fingerprint``) with the next one's text and fingerprint.

    The last is followed by the first.  Ids fall into ranges of about ``BLOCK`` documents; a
    range's first document is sent to the range before it, too, so texts are shuffled once and no
    task has to order all of them.  The list of first documents is stored, so that Spark knows its
    size and sends it to the texts while it is small.
    """
    ids = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((ids[1] or 0) - (ids[0] or 0) + 1) * BLOCK // max(ids[2], 1))
    block = F.coalesce(F.floor((F.col("doc_id") - F.lit(ids[0] or 0)) / width), F.lit(-1))
    firsts = docs.select("doc_id", block.alias("block")).groupBy("block").agg(
        F.min("doc_id").alias("first"))
    wide = F.floor(F.col("block") / 4096)
    groups = firsts.groupBy(wide.alias("wide")).agg(F.max("block").alias("last"))
    carried = groups.select("wide", F.lag("last").over(Window.orderBy("wide")).alias("carry"))
    before = stored(firsts.withColumn("wide", wide).join(carried, "wide").select(
        F.col("first"), F.coalesce(F.lag("block").over(
            Window.partitionBy("wide").orderBy("block")), "carry",
            F.lit(firsts.agg(F.max("block")).first()[0])).alias("goes_to")), "range-starts")
    marked = docs.withColumn("block", block).join(
        before, F.col("doc_id").eqNullSafe(F.col("first")), "left")
    sent = marked.select("doc_id", "text", "fingerprint", F.explode(F.when(
        F.col("goes_to").isNull(), F.array(F.struct("block", F.lit(False).alias("guest"))))
        .otherwise(F.array(F.struct("block", F.lit(False).alias("guest")),
                           F.struct(F.col("goes_to").alias("block"), F.lit(True).alias("guest"))))
    ).alias("to"))
    order = Window.partitionBy("to.block").orderBy("to.guest", "doc_id", "fingerprint")
    following = F.lead(F.struct("text", "fingerprint")).over(order)
    return sent.withColumn("next", following).filter(~F.col("to.guest")).select(
        "doc_id", "text", "fingerprint", "next")


def fingerprint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint against an edited copy's and the next document's.

    The edit replaces the last quarter of the text by the start of the next one.
    """
    pairs = with_successor(fingerprints(read_table(spark, sf_dir, "documents")))
    edited = pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "cut", F.floor(F.col("n_chars") / 4).cast("int")).select(
        "doc_id", "n_chars", "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"),
        once(F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")),
                      F.substring("next.text", F.lit(1), F.col("cut")))).alias("edited"))
    printed = edited.select("*", once(tree(F.col("edited"))).alias("digests")).select(
        "*", once(fingerprint_of(F.col("digests"))).alias("edited_fingerprint"))
    return printed.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint"))
        .alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        changed_paragraphs(F.col("fingerprint"), F.col("edited_fingerprint"))
        .alias("changed_paragraphs"))
