"""Session-level settings the jobs rely on: where checkpoints and warehouse tables live."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tessera.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, naming one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is.  Where it is unset (a local session) a folder under the session's
    warehouse directory is chosen, so checkpoints never land in a
    machine-local temporary folder that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which the jobs write their warehouse tables.

    ``tessera.warehouse.dir`` wins when set; otherwise a ``tessera`` folder
    inside ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tessera"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name inside the checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"
