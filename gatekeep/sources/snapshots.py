"""Export snapshots: each vendor export file is a full copy of all tickets.

The version of an export is the ``yyyyMMdd_HHmmss`` stamp in its file name,
not the time it landed: an older export can arrive after a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekeep.config import EXPORT_STAMP_FORMAT, EXPORT_STAMP_PATTERN


def export_stamp(file_col: Column) -> Column:
    """The 'yyyyMMdd_HHmmss' text of an export file name ('' when absent)."""
    return F.regexp_extract(file_col, EXPORT_STAMP_PATTERN, 1)


def export_time(file_col: Column) -> Column:
    """The export time of a file name as timestamp_ntz."""
    return F.try_to_timestamp(export_stamp(file_col), F.lit(EXPORT_STAMP_FORMAT)).cast("timestamp_ntz")


def version_order(file_col: Column) -> Column:
    """Sortable version of an export: stamp first, file name to break ties."""
    return F.concat_ws("|", export_stamp(file_col), file_col)


def latest_export_file(tickets: DataFrame, file_col: str = "export_file") -> DataFrame:
    """One row, one column: the export file with the greatest stamp.

    Reads only the file-name column and reduces it with a partial aggregate,
    so the cost is one narrow scan whatever the table size.
    """
    files = tickets.select(file_col).distinct()
    return files.agg(F.max_by(F.col(file_col), version_order(F.col(file_col))).alias(file_col))


def latest_export_name(tickets: DataFrame, file_col: str = "export_file") -> str | None:
    """The newest export file name, resolved once (one string to the driver)."""
    row = latest_export_file(tickets, file_col).first()
    return row[0] if row else None


def latest_snapshot(tickets: DataFrame, file_col: str = "export_file") -> DataFrame:
    """Every row of the newest export, unchanged; repeated rows stay repeated.

    The newest file name is resolved first (a narrow scan of one column and a
    partial aggregate) and then applied as a literal filter.  A literal, unlike
    a scalar subquery, is pushed into the Parquet reader -- row groups of
    other exports are skipped by their statistics, and a table partitioned by
    export file is pruned to one partition -- and every branch of a plan that
    reads the ledger reuses it instead of re-running the subquery.
    """
    newest = latest_export_name(tickets, file_col)
    return tickets.where(F.col(file_col) == F.lit(newest))


def export_versions(tickets: DataFrame, file_col: str = "export_file") -> DataFrame:
    """Distinct export files with their stamp time and the previous file in stamp order."""
    from pyspark.sql import Window

    files = tickets.select(file_col).distinct().withColumn("_order", version_order(F.col(file_col)))
    w = Window.orderBy("_order")
    return (
        files.withColumn("export_time", export_time(F.col(file_col)))
        .withColumn("version_rank", F.row_number().over(w))
        .withColumn("previous_file", F.lag(file_col).over(w))
        .drop("_order")
    )
