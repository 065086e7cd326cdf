"""Versioned table publishing on a shared file system.

Parquet folders cannot be updated in place, and a plan must never overwrite
the folder it reads. Every publish therefore writes a fresh version folder
and then appends the version id to the table's version log; readers take the
newest id. Nothing is deleted, so a failed or retried write can never damage
a published version, and a half-written version is invisible until logged.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.session import checkpoint_root


def _new_version() -> str:
    # Sortable: zero-padded milliseconds, then a random suffix for uniqueness.
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_folder: str, namespace: str = "warehouse") -> "TableStore":
        """The store of the warehouse built from ``input_folder``.

        It lives below ``spark.checkpoint.dir`` and is keyed by the input
        folder, so warehouses built from different extracts never mix.
        """
        tag = hashlib.md5(input_folder.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{checkpoint_root(spark)}/seatwise/{namespace}-{tag}")

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def path_of(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def current_version(self, name: str) -> str | None:
        """Newest logged version id, or None when never published."""
        try:
            row = self.spark.read.text(self._log(name)).agg(F.max("value").alias("v")).first()
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row["v"] if row else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame | None:
        v = self.current_version(name)
        return None if v is None else self.spark.read.parquet(self.path_of(name, v))

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it, read back.

        Reading back cuts the lineage: later steps start from the stored files.
        """
        version = _new_version()
        path = self.path_of(name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
            self._log(name)
        )
        return self.spark.read.parquet(path)

    def has_folder(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def upsert(self, name: str, batch: DataFrame, key: str) -> DataFrame:
        """Incremental load on ``key``: an incoming row replaces the stored row
        with its key and other stored rows stay.

        Only the batch is written, into a folder of its own; earlier loads are
        left untouched, and readers take the newest row per key. ``merge`` folds
        the loads into one.
        """
        self._load(name, batch, merged=False)
        return self.newest(name, key)

    def _load(self, name: str, rows: DataFrame, merged: bool) -> None:
        load = _new_version()
        rows.withColumn("_load", F.lit(load)).write.mode("errorifexists").parquet(f"{self.root}/{name}/loads/{load}")
        self.spark.createDataFrame([(load, merged)], "load string, merged boolean").coalesce(1).write.mode("append").json(
            f"{self.root}/{name}/_loads")

    def _current_loads(self, name: str) -> list[str]:
        """Folders of the newest merged load and of those after it."""
        log = self.spark.read.schema("load string, merged boolean").json(f"{self.root}/{name}/_loads")
        base = log.where("merged").agg(F.max("load").alias("base"))
        current = log.join(F.broadcast(base), F.col("base").isNull() | (F.col("load") >= F.col("base")))
        return [f"{self.root}/{name}/loads/{r['load']}" for r in current.select("load").distinct().collect()]

    def newest(self, name: str, key: str) -> DataFrame:
        """Rows of all loads of ``name``, the newest for each ``key``."""
        loads = self.spark.read.parquet(*self._current_loads(name))
        columns = [c for c in loads.columns if c not in (key, "_load")]
        rows = loads.groupBy(key).agg(F.max_by(F.struct(*columns), "_load").alias("row"))
        return rows.select(*(key if c == key else f"row.{c}" for c in loads.columns if c != "_load"))

    def merge(self, name: str, key: str) -> DataFrame:
        """Write the newest row per key of all loads as one load, which is all
        that is read from then on until more loads follow."""
        self._load(name, self.newest(name, key), merged=True)
        return self.newest(name, key)


class AppendLog:
    """An append-only table written in batches, safe to retry.

    Each batch goes to a fresh folder and is then committed in the log's
    commit list; a batch id committed once is never written again, so a
    replayed micro-batch adds nothing and a failed attempt stays invisible.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        self._commits = f"{self.folder}/_commits"

    def committed(self) -> DataFrame | None:
        try:
            return self.spark.read.json(self._commits, schema="batch string, path string")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def has(self, batch: str) -> bool:
        c = self.committed()
        return c is not None and c.where(F.col("batch") == batch).limit(1).count() > 0

    def append(self, batch: str, df: DataFrame) -> bool:
        """Write ``df`` as batch ``batch``; False when already committed."""
        if self.has(batch):
            return False
        path = f"{self.folder}/batch={batch}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(batch, path)], "batch string, path string").coalesce(1).write.mode(
            "append"
        ).json(self._commits)
        return True

    def read(self, schema, batch: str | None = None, without: str | None = None) -> DataFrame:
        """All committed rows, those of one batch or those of all batches but
        one (empty with ``schema`` when nothing is committed)."""
        c = self.committed()
        if c is not None and batch is not None:
            c = c.where(F.col("batch") == batch)
        if c is not None and without is not None:
            c = c.where(F.col("batch") != without)
        paths = [] if c is None else [r["path"] for r in c.dropDuplicates(["batch"]).collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
