"""Written intermediates of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velotags.sources.sinks import new_run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it reread.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
