"""Session settings and shared storage used by the jobs.

Jobs that write intermediate tables, streaming checkpoints or sink folders put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder, so that they survive the loss of
an executor and can be read by every node.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All epoch columns are UTC instants, and formatted times (window labels,
    report text) must not depend on where the driver runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """A folder that every node can reach.

    The session's checkpoint folder (``spark.checkpoint.dir``), or else a
    folder inside the warehouse, which has to be shared as well.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    Every run gets its own folder, so a run never has to remove what another
    run left behind.
    """
    return f"{shared_dir(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    This cuts the lineage in a way that survives lost executors, fixes what a
    rerun could order differently, and tells the planner the table's real size,
    so that later joins broadcast it only while it is under
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
