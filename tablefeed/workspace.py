"""Where a job keeps its tables, staging data and stream checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it back after another is
lost. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a new temp folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tablefeed-")
    sc.setCheckpointDir(root)
    return root


def _safe(label: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", label.lower())


class Workspace:
    """A run's folder and its own catalog database.

    Tables created here have an explicit location under the folder, so they
    live on shared storage rather than in a local warehouse.
    """

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        self.run_id = f"{_safe(label)}_{uuid.uuid4().hex[:10]}"
        self.root = f"{(root or checkpoint_root(spark))}/tablefeed/{self.run_id}"
        self.database = f"tf_{self.run_id}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/db'")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"
