from dataclasses import replace

import pytest

from ordertally.streaming.ownership import OwnershipError
from ordertally.streaming.sql_jobs import (
    BatchQuery,
    keep_batch_query,
    keep_running_query,
)
from ordertally.tables import KeyedTable
from tests.comparing import assert_same_rows
from tests.samples import make_df, item, order

SPENDING_SQL = (
    "SELECT customer_id, sum(subtotal) AS spent FROM {flat} GROUP BY customer_id"
)
KEYS = ["customer_id"]
SPENDING_BATCH_QUERY = BatchQuery(
    SPENDING_SQL, KEYS, "customer_id bigint, spent double"
)


def run_running(harness, sql: str):
    return harness.run(keep_running_query, harness.orders(), sql, KEYS)


def run_per_batch(harness, sql: str):
    return harness.run(
        keep_batch_query, harness.orders(), replace(SPENDING_BATCH_QUERY, sql=sql)
    )


@pytest.mark.parametrize(
    "sql",
    [
        f"{SPENDING_SQL} HAVING sum(subtotal) > 5",
        f"WITH totals AS ({SPENDING_SQL}) SELECT * FROM totals WHERE spent > 5",
        f"{SPENDING_SQL} ORDER BY spent DESC LIMIT 1",
    ],
)
def test_refund_removes_customer_from_filtered_result(harness, sql):
    harness.send(order(1, 5, item(1, 10.0)), order(2, 6, item(2, 4.0)))
    assert_same_rows(run_running(harness, sql).read(), [(5, 10.0)])
    harness.send(order(3, 5, item(3, -8.0)), order(4, 6, item(4, 4.0)))
    assert_same_rows(run_running(harness, sql).read(), [(6, 8.0)])


@pytest.mark.parametrize("run", [run_running, run_per_batch])
def test_preserves_literal_braces_and_rejects_changed_query(harness, run):
    sql = SPENDING_SQL.replace("GROUP", "WHERE state RLIKE '^[A-Z]{2}$' GROUP")
    harness.send(order(1, 5, item(1, 2.0)), order(2, 5, item(2), state="QAA"))
    job = run(harness, sql)
    assert isinstance(job.table, KeyedTable)
    with pytest.raises(OwnershipError, match="belongs to the job"):
        run(harness, sql.replace("sum(subtotal)", "sum(subtotal * 100)"))
    assert_same_rows(job.read(), [(5, 2.0)])


def test_preserves_rollup_groups_with_duplicate_keys(harness):
    sql = SPENDING_SQL.replace("BY customer_id", "BY ROLLUP (customer_id)")
    harness.send(order(1, None, item(1, 10.0)))
    run_running(harness, sql)
    harness.send(order(2, 6, item(2, 4.0)))
    assert_same_rows(
        run_running(harness, sql).read(), [(None, 10.0), (6, 4.0), (None, 14.0)]
    )


@pytest.mark.parametrize(
    "change", [{"rules": {"spent": "greatest"}}, {"strict_nulls": True}]
)
def test_rejects_restart_with_changed_merge_rules(harness, change):
    for order_id in (1, 2):
        harness.send(order(order_id, 5, item(order_id, 2.0)))
        job = harness.run(keep_batch_query, harness.orders(), SPENDING_BATCH_QUERY)
    with pytest.raises(ValueError, match="holds a different table"):
        harness.run(
            keep_batch_query, harness.orders(), replace(SPENDING_BATCH_QUERY, **change)
        )
    assert_same_rows(job.read(), [(5, 4.0)])


def test_applies_merge_rules_per_column(spark, harness):
    query = BatchQuery(
        """SELECT customer_id, sum(subtotal) AS spent, max(price) AS high, min(price) AS low,
                  sum(subtotal) AS latest FROM {flat} GROUP BY 1""",
        KEYS,
        "customer_id bigint, spent float, high float, low float, latest double",
        {"spent": "add", "high": "greatest", "low": "least", "latest": "replace"},
    )
    seed_df = make_df(
        spark, [(5, 2.0**24), (7, 1.0), (7, 1.0)], "customer_id bigint, spent float"
    )
    for customer_5_amount, customer_6_amount in ((1.0, 9.0), (1.0, 3.0), (None, 4.0)):
        harness.send(
            order(1, 5, item(1, customer_5_amount)),
            order(2, 6, item(2, customer_6_amount)),
        )
        job = harness.run(
            keep_batch_query, harness.orders(), query, opening_rows=seed_df
        )
    expected_merged = [(5, 2.0**24 + 2, 1.0, 1.0, None), (6, 16.0, 9.0, 3.0, 4.0)]
    assert_same_rows(job.read(), [*expected_merged, *[(7, 1.0, None, None, None)] * 2])


@pytest.mark.parametrize(
    "rules", [{"spent": "average"}, {"spend": "add"}, {"customer_id": "add"}]
)
def test_rejects_invalid_merge_rule(harness, rules):
    with pytest.raises(ValueError, match="rules"):
        harness.start(
            keep_batch_query,
            harness.orders(),
            replace(SPENDING_BATCH_QUERY, rules=rules),
        )
