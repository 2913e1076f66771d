"""Running word count over the word stream, its per-commit upserts, and their compaction.

Words are exact text: case, white space and Unicode form distinguish words, and the empty
string is a word. NULL words are dropped, as the count table's key cannot be NULL. Repeated
rows each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import commit_of
from tidemark.operators.keyed import latest_by_key
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table


def count_words(words: DataFrame) -> DataFrame:
    """One row per distinct non-NULL word with ``cnt``, its number of rows.

    Partial then final aggregation: a hot word is combined on the map side.
    """
    return words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_updates(words: DataFrame, commit_seconds: int = 10) -> DataFrame:
    """The upserts a running count writes per commit: for each commit and each word in it,
    the word's count over all commits up to that one."""
    per_commit = (
        words.where(F.col("word").isNotNull())
        .withColumn("batch_id", commit_of("proc_time", commit_seconds))
        .groupBy("batch_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("word").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_commit.select("batch_id", "word", F.sum("n").over(w).alias("cnt"))


def compact_counts(updates: DataFrame) -> DataFrame:
    """One row per word: its upsert with the greatest ``batch_id``."""
    return latest_by_key(updates, ["word"], ["batch_id"], ["cnt"], kind=None)


def word_count_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The upserts the running word count writes at each 10-second commit."""
    return word_updates(read_table(spark, source_dir, "word_feed"))


def word_count_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compaction of the write-only count table (its per-commit upserts) into one row per
    word, written to a new location and read back."""
    out = new_work_dir(spark, "word_count_compact")
    compact_counts(word_count_updates(spark, source_dir)).write.parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB), stating what the jobs above return.

WORD_COUNTS_SQL = "SELECT word, count(*) AS cnt FROM word_feed WHERE word IS NOT NULL GROUP BY word"

WORD_COUNT_UPDATES_SQL = """
WITH per_commit AS (
    SELECT CAST(floor(epoch_us(proc_time) / 10000000) AS BIGINT) AS batch_id, word, count(*) AS n
    FROM word_feed WHERE word IS NOT NULL GROUP BY 1, 2
)
SELECT batch_id, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM per_commit
"""
