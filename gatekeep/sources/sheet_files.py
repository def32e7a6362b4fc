"""Inventory sheets exported as CSV files (one file or folder per sheet tab)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekeep.config import DEFAULT, AuditConfig
from gatekeep.functions import bag_key_sql, cell_int_sql, null_tokens_sql, sql_literal, strip_sql
from gatekeep.sources.sheet_bodies import screen_sheets

# Sheet header labels that are not items, and their column names.
SHEET_HEADERS = (
    ("Bag Number", "bag_number"),
    ("Name", "name"),
    ("Gate", "gate"),
    ("Day", "day"),
    ("Shift", "shift"),
    ("Start Date", "start_date"),
    ("Shift Start", "shift_start"),
    ("End Date", "end_date"),
    ("Shift End", "shift_end"),
    ("Counter", "counter"),
    ("Notes", "notes"),
)


def column_for(label: str, cfg: AuditConfig = DEFAULT) -> str:
    """The column name of a trimmed header label: known labels map to their
    names, anything else becomes lower-case words joined by underscores."""
    known = dict(SHEET_HEADERS) | {lab: col for lab, col in cfg.items}
    if label in known:
        return known[label]
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_") or "column"


def read_inventory_sheet(spark: SparkSession, path: str, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """A sheet CSV (header row of labels) as text columns named like the
    stored sheets, plus ``sheet_row`` (the spreadsheet row number, the header
    being row 1).  Header labels are trimmed; empty trailing labels (a
    trailing delimiter) are dropped; placeholder cells are null.

    The file is read unsplit (``multiLine``: cells may hold line breaks), so
    record order is file order and the row number comes from the position in
    the file: one file per sheet tab is one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    labels = [c.strip() for c in raw.columns]
    named = [(src, column_for(lab, cfg)) for src, lab in zip(raw.columns, labels) if lab and not re.fullmatch(r"_c\d+", lab)]
    cols = [f"{null_tokens_sql(f'`{src}`')} AS `{dst}`" for src, dst in named]
    # Row numbers follow file order: an unsplit file is one partition, read in order.
    numbered = raw.withColumn("_pos", F.monotonically_increasing_id())
    return numbered.selectExpr("CAST(_pos + 2 AS BIGINT) AS sheet_row", *cols)


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files of sheet tabs under ``folder``, each with a header of its own,
    as bodies to screen: ``path``, ``content`` and what folders such as
    ``sheet=counted`` name.  Every file is read whole, in one job."""
    files = spark.read.format("binaryFile").load(folder)
    return files.drop("modificationTime", "length").withColumn("content", F.col("content").cast("string"))


def stock_records(screened: DataFrame, keep: tuple[str, ...], cfg: AuditConfig = DEFAULT) -> DataFrame:
    """One row per data record of every good body of ``screen_sheets``: the
    ``keep`` columns, its number, its bag and its items as whole numbers.

    Fields are found by their label in the body's own header, the first of
    equal ones; an item that the header lacks is null, a blank cell 0.
    """
    bodies = screened.where("ok").selectExpr(*keep, f"transform(header, h -> {strip_sql('h')}) _labels", "posexplode(records) (_at, _cells)")

    def cell(label: str) -> str:
        return null_tokens_sql(f"get(_cells, cast(array_position(_labels, {sql_literal(label)}) as int) - 1)")

    return bodies.selectExpr(
        *keep,
        "_at + 1L record",
        f"if(array_contains(_labels, 'Bag Number'), {bag_key_sql(cell('Bag Number'))}, null) bag",
        *[f"if(array_contains(_labels, {sql_literal(lab)}), {cell_int_sql(cell(lab))}, null) `{c}`" for lab, c in cfg.items],
    )


def load_stock_files(spark: SparkSession, folder: str, out_dir: str, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Load every usable sheet file under ``folder`` (``sheet=.../fetch_id=...csv``)
    into one stock table, ``records`` under ``out_dir``; the others are kept in
    ``rejected`` with the reason.  Files may have a folder ``fetch_id=...`` each,
    but very many folders take long to list."""
    files = read_sheet_files(spark, folder).withColumn("fetch_id", F.regexp_extract("path", r"/fetch_id=(\d+)", 1).cast("bigint"))
    screen_sheets(files).write.parquet(f"{out_dir}/screened")
    screened = spark.read.parquet(f"{out_dir}/screened")
    screened.where("not ok").select("path", "sheet", "fetch_id", "reason", "content").write.parquet(f"{out_dir}/rejected")
    stock_records(screened, ("sheet", "fetch_id"), cfg).write.parquet(f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")
