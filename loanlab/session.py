"""Session-level settings the jobs rely on: checkpoint and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.loanlab.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The SparkContext is pointed at it so ``DataFrame.checkpoint()`` cuts lineage into the
    shared file system. The setting must come from the cluster configuration; a job never
    invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.loanlab.output.dir``, else under the checkpoint dir."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/loanlab-output"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`output_root` for one run of ``name``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
