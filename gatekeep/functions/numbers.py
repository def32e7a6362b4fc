"""Number and key rules for exported prices and sheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatekeep.functions.text import strip_sql

# Wide enough for any sheet cell; fractional digits beyond ten are rounded
# before truncation.
_CELL_DECIMAL = "DECIMAL(38,10)"


def cell_number_sql(e: str) -> str:
    return f"try_cast({strip_sql(e)} AS {_CELL_DECIMAL})"


def cell_int_sql(e: str) -> str:
    return f"coalesce(try_cast({cell_number_sql(e)} AS BIGINT), CAST(0 AS BIGINT))"


def price_sql(e: str) -> str:
    return f"try_cast({strip_sql(f'translate({e}, {chr(39)}$,{chr(39)}, {chr(39)}{chr(39)})')} AS DECIMAL(18,2))"


def bag_key_sql(e: str) -> str:
    k = f"regexp_replace({strip_sql(e)}, '^(-?[0-9]+)[.]0+$', '$1')"
    return f"nullif({k}, '')"


def bag_sort_sql(e: str) -> str:
    return f"try_cast({e} AS DECIMAL(38,6))"


def cell_number(e: str) -> Column:
    """A sheet cell as an exact number; null when blank or not a number."""
    return F.expr(cell_number_sql(e))


def cell_int(e: str) -> Column:
    """A sheet cell truncated toward zero; 0 when blank, null or not a number."""
    return F.expr(cell_int_sql(e))


def parse_price(e: str) -> Column:
    """'$1,250.00' -> 1250.00; null when what remains is not a number."""
    return F.expr(price_sql(e))


def bag_key(e: str) -> Column:
    """Canonical bag key: trimmed, '100123.0' written as '100123', blank as null."""
    return F.expr(bag_key_sql(e))


def bag_sort_key(e: str) -> Column:
    """Numeric value of a bag key for ordering; null (sorted last) when not a number."""
    return F.expr(bag_sort_sql(e))
