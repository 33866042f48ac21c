"""Running Structured Streaming jobs to completion over what is available.

Each run writes its checkpoint and its output under a fresh folder in the
cluster's shared checkpoint folder. ``available_now`` drains everything the
sources hold in as many micro-batches as they need, then stops; restarting
on the same checkpoint continues where the last run ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventlens.session import run_dir


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with ``checkpoint``, drain all available input, stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()


def stream_to_parquet(
    spark: SparkSession,
    stream: DataFrame,
    job: str,
    output_mode: str = "append",
    base: str | None = None,
) -> DataFrame:
    """Write ``stream`` to a Parquet folder and return what it holds after the run."""
    root = base or run_dir(spark, job)
    out = f"{root}/out"
    writer = stream.writeStream.format("parquet").outputMode(output_mode).option("path", out)
    run_available(writer, f"{root}/checkpoint")
    if not is_dir(spark, out):  # nothing has arrived yet
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(out)


def stream_foreach_batch(
    spark: SparkSession,
    stream: DataFrame,
    job: str,
    handle: Callable[[DataFrame, int, str], None],
    output_mode: str = "append",
    base: str | None = None,
) -> str:
    """Run ``stream`` with ``handle(batch, batch_id, root)`` per micro-batch.

    ``handle`` must be idempotent per batch id (for example by overwriting a
    folder named after the batch), so a batch replayed after a failure is
    written once. Returns the run folder.
    """
    root = base or run_dir(spark, job)

    def _each(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id, root)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(_each)
    run_available(writer, f"{root}/checkpoint")
    return root


def batch_outputs(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """What ``handle`` of ``stream_foreach_batch`` wrote under ``path``, one folder per batch id, with ``batch``."""
    ddl = f"{ddl}, batch int"
    return spark.read.schema(ddl).parquet(path) if is_dir(spark, path) else spark.createDataFrame([], ddl)


def _status(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists at ``path``, in whatever store it names."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a file exists at ``path``, in whatever store it names."""
    status = _status(spark, path)
    return status is not None and status.isFile()


def table_stream(spark: SparkSession, data_dir: str, name: str, ddl: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of Parquet files.

    A table stored as a folder streams the files added to it; a table stored
    as one file is read from its folder with a file-name filter.
    """
    base = data_dir.rstrip("/")
    reader = spark.readStream.schema(ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{base}/{name}.parquet"
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
