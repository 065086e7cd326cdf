"""Result exports for the dashboard and the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seatwise.sources.store import TableStore, _new_version


def export_json_lines(df: DataFrame, store: TableStore, name: str) -> str:
    """Write ``df`` as JSON lines into a new export version of ``name``.

    One object per row with every column as a key: NULLs are written as
    ``null``, dates as ``yyyy-MM-dd``, decimals with their scale. The export
    log then names this version as the current one; earlier exports stay
    readable until their readers are done. Files are gzip-compressed.
    """
    version = _new_version()
    folder = f"{store.root}/{name}/json/v={version}"
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("compression", "gzip")
        .json(folder)
    )
    store.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
        f"{store.root}/{name}/json/_versions"
    )
    return folder


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its original schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(folder)
