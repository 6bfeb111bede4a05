"""The shared work folder for outputs and lineage cuts.

On a cluster every executor must see the folder, so it is taken from the
session's ``spark.checkpoint.dir`` (a distributed file system path). Only when
that is unset, as in a local session, a fresh local folder is made and set as
the checkpoint directory. On a cluster an unset folder is an error: each
executor would write to its own disk.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder if unset.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so an
    unset folder is given to the SparkContext, where later calls find it.
    """
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master if sc is not None else "a remote session"
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder that all executors share (running on {master})")
        root = tempfile.mkdtemp(prefix="logframe-checkpoints-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared work folder for one run of a job."""
    return f"{checkpoint_root(spark)}/logframe/{name}-{uuid.uuid4().hex[:12]}"
