"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stage tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Without either this raises an error: a folder of one machine would lose
    what the others write.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that all machines share")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    Every run writes to its own folder, so a rerun never appends to the
    output of an earlier one and nothing has to be cleared first.
    """
    return f"{shared_dir(spark)}/docweave/{job}/{uuid.uuid4().hex}"
