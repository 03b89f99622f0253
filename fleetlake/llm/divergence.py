"""How far the sources of each language differ in their words.

Spark's ``CountVectorizer`` counts the terms of every document; each language has its own
vocabulary, all terms that enough of its documents hold, with no limit on their number.  The sparse
document vectors are summed by language and source.  From these sums come each term's
smoothed share in a source, the distance of each source from every other, and the terms that a
source uses more than its language does.

Two sources are compared over the whole vocabulary at the cost of the terms they share: a term
that one of them lacks has a distance that depends only on its count in the other, so such terms
are added up by count.  All figures are whole numbers, so no order of addition changes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlake.sources.tables import read_table, stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

#: The same table for DuckDB, over a view ``documents``, term by term and pair by pair.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT d, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 10),
groups AS (
    SELECT DISTINCT lang, source FROM docs UNION ALL SELECT DISTINCT lang, NULL FROM docs),
counts AS (
    SELECT g.lang, g.source, k.term, count(w.term) AS n
    FROM groups g JOIN kept k ON k.lang = g.lang
    LEFT JOIN words w ON w.lang = g.lang AND w.term = k.term
        AND (g.source IS NULL OR w.source = g.source)
    GROUP BY ALL),
shares AS (
    SELECT *, 1 + (1000000000::HUGEINT * (n + 2))
        // (sum(n) OVER (PARTITION BY lang, source) + 2 * count(*) OVER (PARTITION BY lang, source)) AS p
    FROM counts),
rows_ AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT x.lang, x.source, 'term', x.term, ((x.p - y.p) * (x.p - y.p) // (x.p + y.p))::BIGINT
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND y.source IS NULL
    WHERE x.source IS NOT NULL AND x.n > 0 AND x.p > y.p)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM rows_ QUALIFY part = 'pair' OR rank <= 10
"""


def with_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and the ``terms`` of each text.

    Terms begin with their language, so one count keeps a vocabulary for each.  An empty term
    stands first in every document.
    """
    others = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                mark = b"\n" + lang.encode("unicode_escape") + b" "
                terms = (text or "").encode().lower().translate(others).split(b" ")
                lines.append(b"".join([mark + t for t in terms if t]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lines, pa.binary()).cast(pa.string())],
                ["lang", "source", "terms"])

    return docs.select(F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
        taken, "lang string, source string, terms string").withColumn("terms", F.split("terms", "\n"))


def term_counts(docs: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """How often each ``term`` occurs by ``lang`` and ``source``, and the words behind the terms."""
    spark, terms = docs.sparkSession, with_terms(docs)
    if docs.limit(min_documents).count() < min_documents:  # too few to keep any term
        return (spark.createDataFrame([], "lang string, source string, term int, n long"),
                spark.createDataFrame([], "term int, word string"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_documents,
                            vocabSize=2**31 - 1).fit(terms)
    vector = F.unwrap_udt("vector")
    counts = (model.transform(terms)
              .select("lang", "source", F.explode(F.arrays_zip(
                  vector["indices"].alias("term"), vector["values"].alias("n"))).alias("x"))
              .groupBy("lang", "source", F.col("x.term").alias("term"))
              .agg(F.sum("x.n").cast("long").alias("n")))
    words = spark.createDataFrame(pd.DataFrame({"word": model.vocabulary}).rename_axis("term")
                                  .reset_index(), "term int, word string")
    words = words.filter("word != ''").withColumn("word", F.substring_index("word", " ", -1))
    return counts.join(words.select("term"), "term", "left_semi"), words


def share(n: str) -> Column:
    """A term's smoothed share of ``total``, times ``SCALE``, plus one."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * {SCALE}BD) div (total + 2 * size)")


def distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` for each
    other source of the language, in part ``term`` for the ``top_terms`` terms most above the
    language's share.  A NULL text, language or source is an empty one.  Sources without terms are
    compared too; without any kept term all distances are 0.
    """
    counts, words = term_counts(docs, min_documents)
    counts = stored(counts, "term-counts")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    sizes = in_lang.groupBy("lang").agg(F.count("*").alias("size"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    groups = (docs.select(F.coalesce("lang", F.lit("")).alias("lang"),
                          F.coalesce("source", F.lit("")).alias("source")).distinct()
              .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .na.fill(0, ["total", "held", "size", "lang_total"]))
    # Without terms there is nothing to compare, so any share will do.
    groups = stored(groups.withColumn("none", F.when(F.col("size") > 0, share("0")).otherwise(1)),
                    "source-totals")
    shares = stored(counts.join(groups, ["lang", "source"]).withColumn("p", share("n"))
                    .select("lang", "source", "term", "n", "p"), "term-shares")

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"),
                          F.col("held").alias("item_held"))
    pairs = groups.join(other, "lang").filter("source != item")
    # Terms of one source against the share of a missing term in the other, less two missing ones.
    by_count = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("k"))
    alone = by_count.join(pairs, ["lang", "source"]).select(
        "lang", "source", "item",
        (F.col("k") * (distance("p", "item_none") - distance("none", "item_none"))).alias("value"))
    alone = alone.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    # Shared terms: their distance instead of the two that the sources give them alone.
    left = shares.join(groups.select("lang", "source", "none"), ["lang", "source"])
    right = left.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"),
                        F.col("none").alias("item_none"))
    shared = left.join(right, ["lang", "term"]).filter("source < item").groupBy(
        "lang", "source", "item").agg(F.sum(
            distance("p", "q") - distance("p", "item_none") - distance("none", "q")
            + distance("none", "item_none")).alias("value"))
    swap = ["lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"]
    missing = pairs.select("lang", "source", "item",
                           (F.col("size") * distance("none", "item_none")).alias("value"))
    apart = (missing.union(alone).union(alone.select(*swap)).union(shared).union(shared.select(*swap))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    usual = in_lang.join(sizes.withColumnRenamed("lang_total", "total"), "lang").select(
        "lang", "term", share("n").alias("q"))
    above = (shares.join(usual, ["lang", "term"]).filter("p > q").join(words, "term")
             .select("lang", "source", F.col("word").alias("item"), distance("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                          F.row_number().over(order).alias("rank"))
              for part, rows in (("pair", apart), ("term", above))]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= top_terms))


def source_divergence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
