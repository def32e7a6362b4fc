"""Inventory sheets: one row per bag, item cells as whole numbers.

Sheet cells arrive as text ("12", " 12 ", "12.0", "12.5", "n/a", blank).
:func:`sheet_by_bag` canonicalises the bag key, keeps the lowest
``sheet_row`` of a repeated key and truncates every item cell toward zero,
so every sheet can be aligned on ``bag`` with plain equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekeep.config import DEFAULT, AuditConfig
from gatekeep.functions import bag_key, bag_key_sql, cell_int_sql


def item_columns_of(sheet: DataFrame, cfg: AuditConfig = DEFAULT) -> list[str]:
    """Configured item columns present in a sheet, in configured order."""
    present = set(sheet.columns)
    return [c for c in cfg.item_columns if c in present]


def keyed_rows(sheet: DataFrame, key_col: str = "bag_number") -> DataFrame:
    """Sheet rows with the canonical ``bag`` key; rows without a key drop."""
    return sheet.withColumn("bag", bag_key(key_col)).where(F.col("bag").isNotNull())


def sheet_by_bag(
    sheet: DataFrame,
    items: list[str],
    keep: tuple[str, ...] = (),
    key_col: str = "bag_number",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One row per canonical bag key (and ``by`` group): the lowest ``sheet_row`` wins.

    Columns: ``bag``, each of ``keep`` as text, each item as bigint (absent
    item columns read as 0).  ``min_by`` runs as a partial aggregate, so only
    one row per bag and map task crosses the shuffle.
    """
    present = set(sheet.columns)
    cells = [f"{cell_int_sql(f'`{c}`') if c in present else 'CAST(0 AS BIGINT)'} AS `{c}`" for c in items]
    kept = [f"`{c}`" for c in keep]
    rows = sheet.selectExpr(*by, f"{bag_key_sql(f'`{key_col}`')} AS bag", "sheet_row", *kept, *cells)
    fields = ", ".join(f"`{c}`" for c in (*keep, *items))
    first = rows.where("bag IS NOT NULL").groupBy(*by, "bag").agg(F.expr(f"min_by(struct({fields}), sheet_row)").alias("_first"))
    return first.selectExpr(*by, "bag", *[f"_first.`{c}` AS `{c}`" for c in (*keep, *items)])


def select_bags(sheet: DataFrame, bags=None, key_col: str = "bag_number", without=()) -> DataFrame:
    """Rows of a sheet whose canonical bag key is among ``bags`` (a list of
    keys, or a DataFrame with a ``bag`` column, joined as a left semi join)
    and not among the keys in ``without``; ``None`` keeps every row with a key."""
    keyed = keyed_rows(sheet, key_col).where(~F.col("bag").isin(*without))
    if bags is None:
        return keyed.drop("bag")
    if isinstance(bags, DataFrame):
        return keyed.join(bags.select("bag").distinct(), "bag", "left_semi").drop("bag")
    return keyed.where(F.col("bag").isin(*list(bags))).drop("bag")
