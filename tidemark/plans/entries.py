"""Shopper entries produced upstream, upserted into the operational database table.

The database columns are ``name VARCHAR(64)``, ``country VARCHAR(64)`` and
``postal_code VARCHAR(6)``; Spark's string type does not enforce these lengths, so entries
are checked first. A value fits when its length in code points, spaces included, is within
the column's; NULL always fits. Entries that do not fit are quarantined and never written.
Text is stored exactly as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import code_points
from tidemark.sources.jdbc import upsert_database_table, upsert_rows
from tidemark.sources.tables import read_table

# Column lengths of the database table, in code points.
COLUMN_LENGTHS = {"name": 64, "country": 64, "postal_code": 6}
COLUMNS = ["id", "name", "country", "postal_code"]


def fits(c: str) -> Column:
    return F.col(c).isNull() | (code_points(c) <= F.lit(COLUMN_LENGTHS[c]))


def valid_entries(entries: DataFrame) -> DataFrame:
    ok = fits("name") & fits("country") & fits("postal_code")
    return entries.where(ok)


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries with a value too long for its column, with each value's length."""
    bad = ~(fits("name") & fits("country") & fits("postal_code"))
    return entries.where(bad).select(
        "entry_seq",
        "id",
        *[code_points(c).cast("int").alias(f"{c}_length") for c in COLUMN_LENGTHS],
    )


def shopper_entries_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated shopper entries whose values do not fit the database table's columns."""
    return rejected_entries(read_table(spark, source_dir, "shopper_entries"))


def upserted_table(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """The table after applying the valid entries as upserts in ``entry_seq`` order."""
    return upsert_rows(existing, valid_entries(entries).select(*COLUMNS, "entry_seq"), ["id"], "entry_seq")


def empty_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id bigint, name string, country string, postal_code string")


def shopper_entries_db_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The database table's rows after upserting the valid entries into an empty table."""
    return upserted_table(empty_table(spark), read_table(spark, source_dir, "shopper_entries"))


def upsert_entries_into_database(
    entries: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Validate entries and upsert the valid ones into the database table by ``id``."""
    valid = valid_entries(entries).select(*COLUMNS, "entry_seq")
    return upsert_database_table(valid, url, table, ["id"], "entry_seq", properties)


# Reference SQL (DuckDB), stating what the jobs above return.

SHOPPER_ENTRIES_REJECTS_SQL = """
SELECT entry_seq, id, CAST(length(name) AS INTEGER) AS name_length,
       CAST(length(country) AS INTEGER) AS country_length,
       CAST(length(postal_code) AS INTEGER) AS postal_code_length
FROM shopper_entries
WHERE length(name) > 64 OR length(country) > 64 OR length(postal_code) > 6
"""

SHOPPER_ENTRIES_DB_UPSERT_SQL = """
SELECT id, name, country, postal_code FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_seq DESC) AS rn
    FROM shopper_entries
    WHERE coalesce(length(name), 0) <= 64 AND coalesce(length(country), 0) <= 64
      AND coalesce(length(postal_code), 0) <= 6
) WHERE rn = 1
"""
