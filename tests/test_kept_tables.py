"""Tables that are kept and brought up to date: tickets, fetched sheets, streaming state."""

from pyspark.sql import functions as F

from gatekeep.operators import history
from gatekeep.operators.history import last_known_tickets
from gatekeep.plans.common import tables


def test_register_merges_exports_in_any_order(spark, small):
    tickets = tables(spark, small).ticket_exports.select("ticket_id", "export_file", "status", "agent")
    files = sorted(r.export_file for r in tickets.select("export_file").distinct().collect())
    kept = None
    for file in [files[-1], *files[:-1], files[0]]:  # the newest first, and one export twice
        export = tickets.where(F.col("export_file") == file)
        kept = last_known_tickets(export if kept is None else kept.unionByName(export, allowMissingColumns=True))
    want = last_known_tickets(tickets)
    assert sorted(map(str, kept.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_chain_is_dealt_to_tasks_by_its_rows(spark, small, monkeypatch):
    holders = tables(spark, small).ticket_holders
    monkeypatch.setattr(history, "ROWS_PER_TASK", holders.count() // 40)
    plan = history.ticket_transfer_chain(holders)._jdf.queryExecution().executedPlan().toString()
    assert ", 64), REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
