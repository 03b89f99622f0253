"""The data dictionary of the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.plans.refresh import MAINTENANCE_TABLES, REVENUE_TABLES

COLUMNS = ("domain string, table_name string, layer string, position int, column_name string, "
           "data_type string, row_count bigint, null_count bigint, table_comment string")


def describe_table(spark: SparkSession, domain: str, database: str, name: str) -> list[tuple]:
    """One row per column of a published table, which is read by its name.

    All columns are counted in one pass; the driver receives only the counts.
    """
    table = spark.table(f"{database}.{name}")
    counts = table.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{c}`").isNull())
                                            for c in table.columns]).first()
    layer = spark.sql(f"SHOW TBLPROPERTIES {database}.{name} ('layer')").first()["value"]
    comment = spark.catalog.getTable(f"{database}.{name}").description
    return [(domain, name, layer, i, field.name, field.dataType.simpleString(), counts[0],
             counts[i], comment) for i, field in enumerate(table.schema.fields, start=1)]


def data_dictionary(spark: SparkSession, maintenance: str = "maintenance",
                    transport: str = "revenue") -> DataFrame:
    """Every column of every table in the two published databases, with layer and NULL count."""
    published = [("maintenance", maintenance, name) for name, _ in MAINTENANCE_TABLES]
    published += [("transport", transport, name) for name in REVENUE_TABLES]
    rows = [row for table in published for row in describe_table(spark, *table)]
    return spark.createDataFrame(rows, COLUMNS)
