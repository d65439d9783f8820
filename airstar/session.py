"""Session helpers: recommended settings and the shared folder jobs write into."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings that suit the jobs of this library: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and timestamps
# are interpreted in UTC so that dates derived from them do not depend on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.airstar.output.dir"


def build_session(master: str | None = None, app_name: str = "airstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Taken from ``spark.airstar.output.dir`` when set, otherwise from the cluster's
    ``spark.checkpoint.dir``. Every executor must be able to reach it, so no folder is
    chosen here.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/airstar"
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/") + "/airstar"
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or spark.airstar.output.dir) "
        "to a location every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    raise RuntimeError("spark.checkpoint.dir is not set; checkpoint() needs a shared folder")


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Output folder of one job over one input folder.

    The input folder is part of the path so that stored dimensions and facts of
    different inputs never mix.
    """
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", tables_dir.strip("/")) or "root"
    return f"{shared_dir(spark)}/{slug}/{job}"
