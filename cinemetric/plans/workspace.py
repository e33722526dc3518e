"""Where jobs put the tables and reports they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
one fresh sub-folder per run, so a run never touches another run's output and
every executor can read what the others wrote. Only when the setting is unset
and Spark runs in local mode (tests, a laptop) is a local folder created and
registered as the checkpoint folder; on a cluster an unset setting is an error.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if needed."""
    root = spark.conf.get(_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cinemetric-")
        spark.conf.set(_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/cinemetric/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
