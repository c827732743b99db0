"""Session defaults and the shared work folder jobs write their intermediate tables to."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "cropspark", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only when it is unset
    (a local run) is a fresh folder under the system temporary directory taken and set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cropspark-")
        log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under ``work_root`` for one run of job ``name``."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under ``work_root`` and read it back.

    Used where a plan would otherwise recompute an expensive input for several branches: the
    written table cuts the lineage, survives lost executors and is read column-pruned.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
