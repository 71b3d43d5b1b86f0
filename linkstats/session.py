"""Session-level helpers that read, and never override, the caller's settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster this is the shared folder named in ``spark.checkpoint.dir``. Only when
    the setting is absent in a local session a fresh local folder is created and recorded
    in the session, so later calls agree. Off local mode its absence is an error, as
    executors could not see such a folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="linkstats-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique, not yet existing folder under the checkpoint root."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage, so the
    plans that read it several times do not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
