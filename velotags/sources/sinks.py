"""Writers and the shared work folder.

Jobs that must leave a table behind write Parquet. When the caller names no
target, output goes to a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder. Only
local sessions without that setting get a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediates and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="velotags-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, under :func:`work_root`."""
    return os.path.join(work_root(spark), "velotags", f"{name}-{uuid.uuid4().hex}")


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write unpartitioned Parquet; fail if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new run folder and return it reread, so that later uses don't compute it again."""
    path = new_run_folder(df.sparkSession, name)
    write_new_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


PUBLISHED = "_published"


def publish_version(df: DataFrame, table_dir: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and publish it.

    Each run writes a fresh ``version=...`` folder and, only once that write
    has committed, appends the version to the ``_published`` list. Readers use
    the latest published version, so a rerun replaces what they see, a run
    stopped partway is never seen, and nothing an earlier run wrote is
    deleted. Returns the folder written.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(table_dir, f"version={version}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    marker = spark.createDataFrame([(version,)], "version STRING")
    marker.coalesce(1).write.mode("append").parquet(os.path.join(table_dir, PUBLISHED))
    return path


def has_published(spark: SparkSession, table_dir: str) -> bool:
    """Whether any version of the table at ``table_dir`` was published."""
    try:
        published_path(spark, table_dir)
    except FileNotFoundError:
        return False
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def published_path(spark: SparkSession, table_dir: str) -> str:
    """The folder of the latest published version of the table at ``table_dir``."""
    versions = spark.read.schema("version STRING").parquet(os.path.join(table_dir, PUBLISHED))
    latest = versions.agg(F.max("version")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return os.path.join(table_dir, f"version={latest}")
