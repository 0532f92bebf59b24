"""Where jobs write: folders under the session's shared checkpoint folder.

Output, quarantine, ledger commits and stream checkpoints must live in storage
every executor and a restarted driver can reach, so the root is the cluster's
``spark.checkpoint.dir`` (the session's checkpoint folder), read from the
session.  Only a session on one machine may leave it unset: it gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared folder; it is an error to have none on a cluster."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise RuntimeError("no shared folder: set spark.checkpoint.dir to one that every executor can reach")
            root = tempfile.mkdtemp(prefix="logfan-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's tables under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "logfan", *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return work_dir(spark, job, f"run-{uuid.uuid4().hex}")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
