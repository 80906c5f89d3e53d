"""Where jobs put what they write when the caller names no output path.

Outputs go below the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or the SparkContext's checkpoint dir);
nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) "
                           "so that jobs have somewhere to write their outputs")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/weekcast/{name}/run-{uuid.uuid4().hex}"


def resume_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of stream ``name`` over ``data_dir``, the same on every call, so that the stream resumes there."""
    return f"{shared_dir(spark)}/weekcast/{name}/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back, when several branches of a plan consume it.

    Peer features join a frame table with aggregates of itself; without a
    materialized copy, Spark would re-run the whole upstream (including the
    full scans of the fact tables) once per branch, because column pruning
    makes the branches differ and exchange reuse cannot apply.  The copy is a
    reliable checkpoint in the session's shared checkpoint folder, which also
    cuts the lineage a lost executor would replay.  Without a checkpoint
    folder the plan stays lazy (correct, only slower).
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
