"""Where jobs keep the tables and checkpoints they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting (a test or a
laptop run) gets a fresh temporary folder; a cluster without it is refused,
because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="liftlog-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, job: str, tables_dir: str | None = None) -> str:
    """A stable folder for one job's output tables (reruns replace their contents).

    With ``tables_dir`` the folder is specific to that input warehouse, so tables
    built from different inputs never mix.
    """
    base = f"{shared_dir(spark)}/liftlog/{job}"
    if tables_dir is None:
        return base
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{base}/input-{digest}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/liftlog/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder, lineage cut.

    Used where a result feeds two branches of a plan and recomputing it would
    double the work; the copy is reliable storage, so it survives lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def replaced(df: DataFrame, path: str) -> DataFrame:
    """``df`` saved at ``path`` in place of what was saved there before, lineage cut.

    A stream saves each batch's intermediate tables this way, in folders of its own, so
    it leaves a fixed number of them behind however long it runs.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
