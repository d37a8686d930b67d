"""Session settings and the shared storage root.

Jobs that store tables or stream checkpoints write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors and survives the loss of any of them.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast and
# partition coalescing), skew-join splitting, UTC session time and Arrow
# batches for the few Python steps.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee", conf: dict | None = None) -> SparkSession:
    """A session with ``SESSION_DEFAULTS`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the SQL settings of ``SESSION_DEFAULTS`` on a running session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh private
    folder, so that tests and single-machine runs work unconfigured; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="marquee-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        pass
    return root


def new_run_id() -> str:
    """Sortable unique id for one job run: UTC time, then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/marquee/{job}/{new_run_id()}"
