"""The source audit against its DuckDB statement."""

import os

import duckdb
import pytest

from fleetlake.llm import divergence
from fleetlake.sources.tables import read_table

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def by_sql(documents):
    connection = duckdb.connect()
    connection.register("documents", documents)
    return sorted(connection.execute(
        f"SELECT {', '.join(COLUMNS)} FROM ({divergence.SOURCE_DIVERGENCE_SQL})").fetchall())


def by_spark(docs, **options):
    return sorted(map(tuple, divergence.source_divergence(docs, **options).select(COLUMNS).collect()))


def test_stored_documents_equal_the_statement(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    assert by_spark(docs) == by_sql(docs.toPandas())


@pytest.mark.parametrize("copies", [12, 1])
def test_odd_rows_equal_the_statement(spark, copies):
    # Made up for the test: missing values, languages that look like separators, other scripts.
    rows = [("Ähre ähre a1b, B", "de", "x"), ("b b É é\x00c", "de", "y"), (None, "de", "z"),
            ("a b", None, None), ("", "e\nn ", "x"), ("x-y 日本 X", "e\nn ", "y"), ("b a", "e\\n", "")]
    rows = [(n, *row, 3) for n in range(copies) for row in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term int")
    assert by_spark(docs) == by_sql(docs.toPandas())


def test_no_documents(spark):
    assert by_spark(spark.createDataFrame([], "text string, lang string, source string")) == []
