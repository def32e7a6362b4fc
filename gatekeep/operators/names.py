"""Names that differ by a few typing errors, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatekeep.config import RESERVE_HOLDER
from gatekeep.functions import collapse_sql, sql_literal

#: Names in the packed sheet that are no person's.
NOBODY = (RESERVE_HOLDER, "No Show")
# Two marks stand before the name; taking two characters out, marks included, leaves the name without up to two.
_SHORTENED = r"""array_distinct(flatten(transform(sequence(1, length(form) + 1), i ->
    transform(sequence(i + 1, length(form) + 2), j -> xxhash64(replace(concat(
        substring(marked, 1, i - 1), substring(marked, i + 1, j - i - 1), substring(marked, j + 1)), '\u0001', ''))))))"""


def near_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(name, other, distance): pairs of the two tables' ``name`` columns with at most two errors between them.

    An error is a character to insert, delete or replace; case, outer white space
    and the length of inner white space don't count.  Every name is indexed by what
    is left of it without up to two characters.  Names two errors apart share such a
    rest, so the pairs come from a join on equal rests and are then measured.  A name
    of n characters has about n * n / 2 rests.  Spark takes the tables of rests for as
    small as those of names, so they are dealt out and joined by merging, never broadcast.
    """
    spark = names.sparkSession
    form = collapse_sql("lower(name)")
    spread = f"/*+ repartition({spark.conf.get('spark.sql.shuffle.partitions')}, form) */"
    forms = f"(select distinct form from (select {spread} {form} form from {{0}} where name is not null))"
    rests = f"select form, explode({_SHORTENED}) rest from (select form, concat('\\u0001\\u0001', form) marked from {forms})"
    return spark.sql(
        f"""
        with near as (
            select /*+ merge(a, b) */ distinct a.form, b.form other
            from ({rests.format("{names}")}) a join ({rests.format("{others}")}) b using (rest))
        select n.name, o.name other, levenshtein(near.form, near.other) distance
        from near join (select distinct name, {form} form from {{names}}) n on n.form = near.form
        join (select distinct name, {form} form from {{others}}) o on o.form = near.other
        where levenshtein(near.form, near.other) <= 2""",
        names=names,
        others=others,
    )


def near_holders(unmatched: DataFrame, prepack: DataFrame) -> DataFrame:
    """For agents without a bag (agent, scans), every bag holder whose name is at most two errors away."""
    nobody = ", ".join(map(sql_literal, NOBODY))
    holders = prepack.where(f"{collapse_sql('name')} <> '' and name not in ({nobody})")
    near = near_names(unmatched.selectExpr("agent name"), holders.select("name"))
    return unmatched.join(near.withColumnsRenamed({"name": "agent", "other": "holder"}), "agent").select(
        "agent", "holder", "scans", "distance"
    )
