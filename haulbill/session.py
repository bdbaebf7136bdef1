"""Session helpers: the shared work folder and a session for scripts.

Jobs that write (ledger batches, quarantine, statement files, streaming
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh
folder of its own; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (set for local sessions when unset)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="haulbill-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """The name of a new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/haulbill/{job}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to a new folder under the shared folder and read back.

    Unlike a checkpoint, the result starts a plan of its own, without the
    constraints that loops of joins would otherwise pile up in the planner.
    """
    path = job_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, adaptive execution)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("haulbill")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
