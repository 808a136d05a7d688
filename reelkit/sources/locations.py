"""Where jobs put the tables and checkpoints they write.

Outputs go under a shared folder named by the cluster: ``spark.reelkit.outputDir``
when set, else ``spark.checkpoint.dir``, else the SQL warehouse folder.  The
checkpoint folder for ``DataFrame.checkpoint`` is taken from the session and
only set, under that shared folder, when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.reelkit.outputDir"


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + "/reelkit"
    raise RuntimeError("no shared output folder: set spark.checkpoint.dir or " + OUTPUT_CONF)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; no two runs share it."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps its tables.

    With ``spark.reelkit.outputDir`` set it is the same folder in every run, so
    loads resume, streams restart and existing tables are met; otherwise a new one.
    """
    if spark.conf.get(OUTPUT_CONF, None):
        return f"{output_root(spark)}/{job}"
    return run_folder(spark, job)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the session's folder if it has one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{output_root(spark)}/checkpoints")
