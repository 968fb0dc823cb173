"""Session helpers: sensible defaults for the analyses and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults chosen for the workload: adaptive execution re-plans joins and coalesces
# small shuffle partitions at run time; skew handling splits the hot customer's
# partitions; UTC keeps calendar dates of timestamps independent of the host.
# Keeping the latest record per key (``row_number() == 1``) is the most common window
# here, and keys repeat for about 1% of records: a map-side group limit would sort
# every row to drop that 1% before the shuffle, so it is turned off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write below this folder, which on a
    cluster is reliable shared storage. It is never guessed: a session without it
    is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage: its own temporary folder is it.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-checkpoint-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def output_root(spark: SparkSession) -> str:
    """Where the named jobs write their tables: ``tillwise.output.dir`` if set, else a
    folder below the checkpoint root."""
    root = spark.conf.get("tillwise.output.dir", None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark)}/tillwise-output"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/tillwise-{purpose}-{uuid.uuid4().hex[:12]}"

