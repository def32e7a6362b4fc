"""Sorted tables that are read a page at a time.

Under a table's folder, ``rows/`` has its rows, sorted across and inside its
files, and ``files/`` tells how many rows lie before each file.  A page is then
found by its row numbers, and only the files that hold it are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_in_order(ordered: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the rows of a sorted DataFrame so that they can be read by number.

    No file has more than ``rows_per_file`` rows, so that a page never costs more than a few of these.
    """
    ordered.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/rows")
    files = ordered.sparkSession.read.parquet(f"{path}/rows").groupBy(F.col("_metadata.file_name").alias("file")).count()
    # Spark names files after the part of the sort order and, within it, their own number.
    place = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_row")
    files.select("file", first, F.col("count").alias("n_rows")).write.parquet(f"{path}/files")


def numbered_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table with their numbers in ``row_number``, from 0 on, in no set order."""
    rows = spark.read.parquet(f"{path}/rows")
    return _numbered(rows, spark.read.parquet(f"{path}/files"))


def read_rows(spark: SparkSession, path: str, first: int, n: int) -> DataFrame:
    """The rows numbered ``first`` to ``first + n - 1``, in order, as far as the table has them."""
    files = spark.read.parquet(f"{path}/files").where(f"first_row < {first + n} and first_row + n_rows > {first}")
    names = [f"{path}/rows/{r.file}" for r in files.select("file").collect()]
    rows = spark.read.parquet(*names) if names else spark.read.parquet(f"{path}/rows").limit(0)
    page = _numbered(rows, files).where(f"row_number between {first} and {first + n - 1}")
    return page.orderBy("row_number").drop("row_number")


def _numbered(rows: DataFrame, files: DataFrame) -> DataFrame:
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    joined = placed.join(files.selectExpr("file _file", "first_row _first"), "_file")
    return joined.withColumn("row_number", F.expr("_first + _index")).drop("_file", "_first", "_index")
