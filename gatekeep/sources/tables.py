"""Stored tables, read as Parquet from a folder the caller names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKET_EXPORTS = "ticket_exports"
BAG_PREPACK = "bag_prepack"
BAG_COUNTS = "bag_counts"
BAG_EXTRAS = "bag_extras"
BAG_ADJUSTMENTS = "bag_adjustments"
COUNT_CORRECTIONS = "count_corrections"
SHEET_FETCHES = "sheet_fetches"
CATEGORY_RULES = "category_rules"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The event's tables in one folder, read lazily by name.  Each table is
    opened once per instance (opening reads the Parquet footers)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.sheet(name)

    def sheet(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.dir, name)
        return self._opened[name]
