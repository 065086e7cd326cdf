"""Raw extracts as the jobs receive them: one Parquet table per source."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

#: Names of the raw workforce tables.
RAW_TABLES = (
    "departments",
    "change_types",
    "change_reasons",
    "positions",
    "erp_roster",
    "hr_allocations",
    "contractor_tracking",
    "excel_cross_reference",
    "change_requests",
    "entity_requests",
    "inbox_files",
)


class RawTables:
    """Lazy reader of the raw tables stored as ``<folder>/<name>.parquet``.

    Reads are plain Parquet scans, so filters and column choices made later
    are pushed into the scan by the optimizer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def replaced(self, **tables: DataFrame) -> "RawTables":
        """The same extracts with some tables replaced (e.g. by the rows a
        stream has received so far)."""
        other = RawTables(self.spark, self.folder)
        other.__dict__.update({name: df for name, df in self.__dict__.items() if name in RAW_TABLES} | tables)
        return other

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @cached_property
    def change_types(self) -> DataFrame:
        return self.table("change_types")

    @cached_property
    def change_reasons(self) -> DataFrame:
        return self.table("change_reasons")

    @cached_property
    def positions(self) -> DataFrame:
        return self.table("positions")

    @cached_property
    def erp_roster(self) -> DataFrame:
        return self.table("erp_roster")

    @cached_property
    def hr_allocations(self) -> DataFrame:
        return self.table("hr_allocations")

    @cached_property
    def contractor_tracking(self) -> DataFrame:
        return self.table("contractor_tracking")

    @cached_property
    def excel_cross_reference(self) -> DataFrame:
        return self.table("excel_cross_reference")

    @cached_property
    def change_requests(self) -> DataFrame:
        return self.table("change_requests")

    @cached_property
    def entity_requests(self) -> DataFrame:
        return self.table("entity_requests")

    @cached_property
    def inbox_files(self) -> DataFrame:
        return self.table("inbox_files")
