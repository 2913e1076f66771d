"""Session-level helpers: where jobs may write their own working tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so every executor and a
    restarted driver can reach what was written. It is read from the session and never set
    here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def table_path(source_dir: str, name: str) -> str:
    """Location of the table ``name`` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
