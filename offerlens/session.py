"""Spark session settings and the shared work folder.

Jobs cut long lineages and store intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "offerlens", **conf: str) -> SparkSession:
    """Return a session with adaptive execution and UTC time; extra settings override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh sub-folder of the shared checkpoint folder, for tables a job writes and reads back.

    The folder comes from ``spark.checkpoint.dir``. Only a local session may lack it; it then gets a temporary
    folder, set as its checkpoint folder so ``DataFrame.checkpoint`` uses the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="offerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    leaf = f"{name or 'run'}-{uuid.uuid4().hex[:12]}"
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "offerlens", leaf)
    return path
