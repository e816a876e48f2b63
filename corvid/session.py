"""Where jobs keep their intermediate and output folders.

Jobs that must write (count files, model stores, stream checkpoints, quarantine tables) put their
folders under the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir``.  Only when the setting is absent (a local session) is a private folder
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def _path(folder: str) -> str:
    """A folder on the local file system without its scheme, which has several spellings."""
    return "/" + folder.removeprefix("file:").lstrip("/") if folder.startswith(("file:", "/")) else folder


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    ``spark.checkpoint.dir``, or the checkpoint folder of the Spark context where the caller has
    set another one.  A local session without either gets a private folder; on a cluster that is
    an error, since executors would not find each other's files there.
    """
    context = spark.sparkContext
    configured, current = spark.conf.get("spark.checkpoint.dir", None), context.getCheckpointDir()
    if configured and (current is None or _path(current).startswith(_path(configured.rstrip("/")) + "/")):
        if current is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corvid-checkpoints-"))
        return _path(context.getCheckpointDir())
    return current


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/corvid/{purpose}-{uuid.uuid4().hex[:12]}"
