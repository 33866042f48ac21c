"""Loading the workload's Parquet tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every job
    built on top of the returned DataFrame.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
