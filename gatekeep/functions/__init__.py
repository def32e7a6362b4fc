"""Row-level rules shared by the operators: text, time and number parsing.

Every rule is available as SQL text (``*_sql``) and as a Column.  Arguments
are Spark SQL expressions, usually a column name.  All rules use built-in
Spark functions only, so they stay inside whole-stage code generation.
"""

from gatekeep.functions.numbers import (
    bag_key,
    bag_key_sql,
    bag_sort_key,
    bag_sort_sql,
    cell_int,
    cell_int_sql,
    cell_number,
    cell_number_sql,
    parse_price,
    price_sql,
)
from gatekeep.functions.text import (
    collapse_sql,
    collapse_ws,
    name_key,
    name_key_sql,
    null_tokens,
    null_tokens_sql,
    sql_literal,
    strip_sql,
    strip_ws,
)
from gatekeep.functions.times import (
    clock_window,
    clock_window_sql,
    parse_checkin,
    parse_checkin_sql,
    parse_shift_bound,
    parse_shift_date,
    shift_bound_sql,
    shift_date_sql,
    weekday_name,
    weekday_sql,
    with_shift_bound,
)

__all__ = [
    "bag_key", "bag_key_sql", "bag_sort_key", "bag_sort_sql", "cell_int", "cell_int_sql", "cell_number",
    "cell_number_sql", "clock_window", "clock_window_sql", "collapse_sql", "collapse_ws", "name_key",
    "name_key_sql", "null_tokens", "null_tokens_sql", "parse_checkin", "parse_checkin_sql", "parse_price",
    "parse_shift_bound", "parse_shift_date", "price_sql", "shift_bound_sql", "shift_date_sql", "sql_literal",
    "strip_sql", "strip_ws", "weekday_name", "weekday_sql", "with_shift_bound",
]
