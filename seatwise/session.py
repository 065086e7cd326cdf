"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC dates, adaptive execution with skew-join
#: splitting (pooled seats hold a large share of all allocations), and no UI.
#: On a cluster, also raise ``spark.sql.shuffle.partitions`` to a few times
#: the core count and let adaptive execution coalesce to the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "seatwise", extra: dict[str, str] | None = None
) -> SparkSession:
    """A local session for tests and trials, with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Published tables, ledgers and stream checkpoints live below it so every
    executor sees them. Only a local-mode session without the setting gets a
    fresh folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="seatwise-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.conf.get("spark.checkpoint.dir").rstrip("/")
