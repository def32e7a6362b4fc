"""Contiguous shards of nearly equal size, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatekeep.session import scratch_path


def shard_by_bytes(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    Rows are lined up by ``doc_id``, nulls first, and the line is cut at equal
    targets of bytes: a row belongs to the shard that its middle byte falls in.
    ``size`` is the text's UTF-8 bytes plus one, so a null text counts 1;
    ``slot`` numbers a shard's rows from 0.

    The line is never in one place.  Rows are sorted into ranges of ids; the
    bytes and rows of each range give where it starts, and running sums within
    a range do the rest.  The ranges are written once to the shared folder, so
    both steps see the same ones.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shards")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.selectExpr(
        "cast(doc_id as long) doc_id",
        "coalesce(octet_length(text), 0) + 1L size",
        "crc32(cast(coalesce(text, '') as binary)) text_crc32",
    ).repartitionByRange(n, "doc_id", "text_crc32").selectExpr("*", "spark_partition_id() part").write.parquet(path)
    rows = spark.read.schema("doc_id long, size long, text_crc32 long, part int").parquet(path)
    return spark.sql(
        """
        with starts as (
            select part, (sum(bytes) over before) - bytes bytes_before, (sum(n) over before) - n rows_before,
                sum(bytes) over () total
            from (select part, sum(size) bytes, count(*) n from {rows} group by part)
            window before as (order by part)),
        placed as (
            select doc_id, size, text_crc32, rows_before + (row_number() over line) - 1 number,
                int((2 * (bytes_before + (sum(size) over line)) - size) * {shards} div (2 * total)) shard
            from {rows} join starts using (part)
            window line as (partition by part order by doc_id, text_crc32, size rows unbounded preceding)),
        firsts as (select shard, min(number) first from placed group by shard)
        select doc_id, size, text_crc32, shard, number - first slot from placed join firsts using (shard)""",
        rows=rows,
        shards=n_shards,
    )
