"""Text normalisation rules.

Each rule exists twice: ``*_sql(expr)`` returns Spark SQL text, so rules
compose into one expression string, and the plain function returns that text
as a Column.  Building a whole expression as text costs one call into the
JVM, where chaining Column methods costs one call per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatekeep.config import NULL_TOKENS

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, Ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.  Spark's plain trim() removes only the ASCII space.
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)
_OTHER_WS = WHITE_SPACE.replace(" ", "")


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly (\\uXXXX escapes
    for anything outside printable ASCII, quotes and backslashes escaped)."""
    out = []
    for ch in text:
        if ch in ("'", "\\") or not (0x20 <= ord(ch) < 0x7F):
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


_WS_LIT = sql_literal(WHITE_SPACE)
_OTHER_LIT = sql_literal(_OTHER_WS)
_SPACES_LIT = sql_literal(" " * len(_OTHER_WS))


def strip_sql(e: str) -> str:
    return f"btrim({e}, {_WS_LIT})"


def collapse_sql(e: str) -> str:
    spaced = f"translate({strip_sql(e)}, {_OTHER_LIT}, {_SPACES_LIT})"
    # Most cells have no doubled space; the regex runs only for those that do.
    return f"(CASE WHEN instr({spaced}, '  ') > 0 THEN regexp_replace({spaced}, '  +', ' ') ELSE {spaced} END)"


def name_key_sql(e: str) -> str:
    return f"lower({strip_sql(e)})"


def null_tokens_sql(e: str, tokens: tuple[str, ...] = NULL_TOKENS) -> str:
    listed = ", ".join(sql_literal(t) for t in ("", *tokens))
    return f"(CASE WHEN {e} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {e} END)"


def strip_ws(e: str) -> Column:
    """Remove leading and trailing Unicode white space (btrim over the fixed
    character set, no regex)."""
    return F.expr(strip_sql(e))


def collapse_ws(e: str) -> Column:
    """Strip, then turn every inner white-space run into one space."""
    return F.expr(collapse_sql(e))


def name_key(e: str) -> Column:
    """Case- and padding-blind key of a person's name."""
    return F.expr(name_key_sql(e))


def null_tokens(e: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for an empty cell or a placeholder token such as 'N/A'."""
    return F.expr(null_tokens_sql(e, tokens))
