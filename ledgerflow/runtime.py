"""Session helpers: the shared work folder and size-checked broadcast joins."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("ledgerflow")

# A side joined by broadcast must be proven to hold at most this many rows
# (see rows_at_most).  Per-file tables stay far below it; beyond it joins
# shuffle both sides and adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(app_name: str = "ledgerflow", master: str | None = None) -> SparkSession:
    """A session configured for these jobs: adaptive execution with skew
    splitting, UTC time, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in
    spark.checkpoint.dir.  Only a local-mode session without one gets a
    fresh folder of its own."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def rows_at_most(df: DataFrame, limit: int) -> bool:
    """True when df holds at most `limit` rows; reads no more than limit + 1."""
    return df.limit(limit + 1).count() <= limit
