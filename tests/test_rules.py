"""Other counting rules against the default audit and the scans themselves."""

from collections import defaultdict

from gatekeep.plans import audit


def test_each_rule_changes_one_thing(spark, odd):
    rows = defaultdict(dict)
    for r in audit.audit_rule_effects(spark, odd).collect():
        rows[r.rule][r.bag] = r
    plain = {r.bag: r for r in audit.bag_audit(spark, odd).collect()}
    for rule in audit.RULES:
        assert {b: r.total_default for b, r in rows[rule].items() if r.total_default is not None} == {
            b: r.total_discrepancy for b, r in plain.items()
        }
    assert all(r.change == -plain[b].cash for b, r in rows["without_cash"].items())
    taken = {r.bag: int(r.taken) for r in audit.cash_bag_reconciliation(spark, odd).collect()}
    assert all(r.change == -2 * taken[b] for b, r in rows["cash_as_inflow"].items())
    assert len(rows["any_spelling"]) > len(plain)  # holders typed in another way join the roster
    assert all(r.change <= 0 for r in rows["latest_shift"].values())
