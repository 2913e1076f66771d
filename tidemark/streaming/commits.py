"""Tables written one micro-batch at a time, so that a replayed batch is harmless.

Structured Streaming may run ``foreachBatch`` twice with the same batch id after a failure.
Each batch therefore overwrites its own partition folder ``commit_id=<batch id>``: a replay
replaces that partition with the same rows instead of adding them again. Readers see a table as
the union of its partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT = "commit_id"


def write_commit(df: DataFrame, path: str, commit_id: int) -> None:
    """Write ``df`` as commit ``commit_id`` of the table at ``path``, replacing any earlier
    attempt of the same commit."""
    # Overwriting the commit's own folder also clears an earlier attempt when ``df`` is empty.
    df.drop(COMMIT).write.mode("overwrite").parquet(f"{path}/{COMMIT}={commit_id}")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_commits(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All commits of the table at ``path`` (an empty table if nothing was written yet)."""
    return _read(spark, path, _with_commit(schema))


def read_commit(spark: SparkSession, path: str, schema: T.StructType, commit_id: int) -> DataFrame:
    """The rows of one commit, found by its folder, however many commits there are."""
    return _read(spark, f"{path}/{COMMIT}={commit_id}", schema)


def make_folder(spark: SparkSession, path: str) -> None:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(location)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling run has made."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


class CarriedState:
    """Rows that each commit of a stream hands to the next.

    The last two commits' rows are kept, as the last may have to be repeated. Older ones are
    removed if this run wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.written: set[int] = set()

    def read(self, commit_id: int) -> DataFrame:
        return read_commit(self.spark, self.path, self.schema, commit_id)

    def write(self, df: DataFrame, commit_id: int) -> None:
        write_commit(df.select(*self.schema.fieldNames()), self.path, commit_id)
        self.written.add(commit_id)
        if commit_id - 2 in self.written:
            remove_folder(self.spark, f"{self.path}/{COMMIT}={commit_id - 2}")
            self.written.discard(commit_id - 2)


def _with_commit(schema: T.StructType) -> T.StructType:
    if COMMIT in schema.fieldNames():
        return schema
    return T.StructType([*schema.fields, T.StructField(COMMIT, T.LongType())])
