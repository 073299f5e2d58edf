"""Where jobs keep the tables they store.

Stored tables and streaming state live under the shared folder the cluster
names in ``spark.checkpoint.dir``. The setting is read from the session; only a
local session with no such setting gets a fresh folder of its own, so the same
code never writes to a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if a local session lacks one."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="deskbook-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def warehouse(spark: SparkSession) -> str:
    """Folder of the project's stored tables; each table is replaced when rebuilt."""
    return spark.conf.get("deskbook.warehouse", None) or f"{checkpoint_root(spark)}/deskbook/tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse(spark)}/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for streaming state and landed input."""
    return f"{checkpoint_root(spark)}/deskbook/runs/{name}-{uuid.uuid4().hex[:12]}"
