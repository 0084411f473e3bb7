"""Session helpers: building a session, UTC time, and shared work folders."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every lakeforge session gets: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "lakeforge",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the lakeforge defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Event and load times are zone-less wall-clock values read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or result data without a caller-given
    location put it below this folder, which every executor can reach. When
    the setting is absent, a folder below the session's warehouse directory
    (where managed tables live, so also shared on a cluster) is used and
    registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lakeforge_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/lakeforge/{job}-{uuid.uuid4().hex[:12]}"
