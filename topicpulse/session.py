"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark setting that names a folder every executor can reach.
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Feed times are UTC wall-clock digits; day bucketing and slot arithmetic
    must not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A single-machine session (``local`` master) without one gets a fresh
    folder of its own, recorded in the session; on a cluster the setting
    is required, since a machine-local folder would lose state when an
    executor goes away.
    """
    base = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by the cluster"
            )
        base = tempfile.mkdtemp(prefix="topicpulse-")
        spark.conf.set(CHECKPOINT_SETTING, base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/topicpulse/{job}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh table under the shared folder and read it back.

    Used where a plan reads an expensive intermediate more than once (a size
    probe, then the work itself): the intermediate is computed once, its
    lineage ends at the written table, and a lost executor only costs the
    tasks that read it, not a rerun of every shuffle before it.
    """
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
