"""Test that a restart produces the same tables after any failure between a batch's writes."""

from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ordertally.operators.flatten import flatten
from ordertally.schemas import FLOAT_TOTALS_DDL
from ordertally.streaming import additive_jobs, feed_jobs, stateful_jobs, upsert_jobs
from ordertally.streaming.backfill import keep_backfilled_totals
from ordertally.streaming.closed_days import keep_closed_days
from ordertally.streaming.corrections import keep_corrected_totals
from ordertally.streaming.spells import keep_active_spells
from ordertally.streaming.sql_jobs import (
    BatchQuery,
    keep_batch_query,
    keep_running_query,
)
from ordertally.tables import Table
from ordertally.tables.quarantine import QuarantinedLoad
from tests.comparing import assert_same_rows
from tests.harness import StreamingJobHarness
from tests.samples import at, documents, make_df, item, line, order

# The second batch extends the first order, corrects an item and bridges the event-time gap.
BATCHES = [
    [order(1, 5, item(1, 1.0)), order(2, 5, item(2, 2.0), written_at=at(days=10))],
    [order(1, 5, item(1, 4.0), item(3, 8.0), written_at=at(days=5))],
]
DAILY_SUMS = {0: (1, 1.0), 5: (2, 12.0), 10: (1, 2.0)}


@pytest.fixture
def failing_commits(monkeypatch) -> Counter:
    """Fail each table's first attempt to commit the second batch."""
    original_commit = Table._commit
    attempts = Counter()

    def fail_once(table, version):
        if version.last_batch == 1:
            attempts[table.folder.path] += 1
            if attempts[table.folder.path] == 1:
                raise OSError("lost the storage")
        original_commit(table, version)

    monkeypatch.setattr(Table, "_commit", fail_once)
    return attempts


def _run_with_failures(harness, num_failures: int, job, *inputs):
    harness.send(*BATCHES[0])
    harness.run(job, *inputs)
    harness.send(*BATCHES[1])
    for _ in range(num_failures):
        with pytest.raises(StreamingQueryException, match="lost the storage"):
            harness.run(job, *inputs)
    harness.run(job, *inputs)
    harness.forget_last_batch()
    return harness.run(job, *inputs)


@pytest.mark.parametrize(
    ("job", "table_count", "expected"),
    [
        (additive_jobs.keep_added_totals, 1, [(5, 3, 4, 15.0)]),
        (additive_jobs.keep_sketched_totals, 1, [(5, 2, 4, 15.0)]),
        (additive_jobs.keep_order_totals, 1, [(5, 1, 3, 13.0), (5, 2, 1, 2.0)]),
        (additive_jobs.keep_customer_product_totals, 1, [(5, 7, 4, 4, 15.0, 1)]),
        (additive_jobs.keep_fanned_out_tables, 3, [(5, 4, 15.0)]),
        (stateful_jobs.keep_complete_totals, 1, [(5, 2, 4, 15.0)]),
        (stateful_jobs.keep_replaced_totals, 1, [(5, 2, 4, 15.0)]),
        (stateful_jobs.keep_changelog, 1, [(0, 5, 2, 2, 3.0), (1, 5, 2, 4, 15.0)]),
        (stateful_jobs.keep_leaderboard, 1, [(1, 5, 4, 1500)]),
        (stateful_jobs.keep_exported_totals, 0, [(5, 2, 4, 15.0)]),
        (
            stateful_jobs.keep_daily_state_totals,
            1,
            [(at(days=day).date(), "QA", 1, *sums) for day, sums in DAILY_SUMS.items()],
        ),
        (keep_corrected_totals, 3, [(5, 2, 3, 14.0)]),
        (keep_active_spells, 3, [(5, at(), at(days=10), 2, 4, 15.0)]),
    ],
)
def test_batches_are_applied_exactly_once(
    harness, failing_commits, job, table_count, expected
):
    recovered_job = _run_with_failures(harness, table_count, job, harness.items())
    assert_same_rows(recovered_job.read(), expected)
    assert list(failing_commits.values()) == [2] * table_count


def test_malformed_feed_is_processed_exactly_once(harness, failing_commits):
    harness.send_lines(*map(line, BATCHES[0]))
    harness.run(feed_jobs.start_repaired_totals)
    # The misspelled key and the two invalid lines are synthetic test data.
    harness.send_lines(line(*BATCHES[1], "line_iems"), "{torn", "{}")
    for _ in ("losses", "quarantine", "totals"):
        with pytest.raises(StreamingQueryException, match="lost the storage"):
            harness.run(feed_jobs.start_repaired_totals)
    tables = harness.run(feed_jobs.start_repaired_totals).read_in_step()
    assert_same_rows(tables["totals"], [(5, 2, 4, 15.0)])
    assert_same_rows(tables["quarantine"], [(1, "{torn")])
    assert_same_rows(tables["losses"], [(0, 0, 0), (1, 1, 1)])


def test_current_orders_upserts_each_document_exactly_once(harness, failing_commits):
    job = _run_with_failures(
        harness, 1, upsert_jobs.keep_current_orders, harness.orders()
    )
    result = job.read().select(
        "order_id", "line_items.order_item_subtotal", "document_count"
    )
    assert_same_rows(result, [(1, [4.0, 8.0], 2), (2, [2.0], 1)])


def test_profile_upsert_is_idempotent_on_replay(harness, failing_commits):
    job = _run_with_failures(
        harness, 1, upsert_jobs.keep_customer_profiles, harness.orders()
    )
    profile = (5, "Ada", "Number 5", "Elmford", "QA", 725, at(), at(days=10))
    assert_same_rows(job.read(), [profile])


_SPENDING_SQL = "SELECT customer_id, sum(subtotal) AS spent, max(price) AS top FROM {flat} GROUP BY 1"
_SPENDING_DDL = "customer_id bigint, spent double, top float"


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (keep_running_query, (_SPENDING_SQL, ["customer_id"])),
        (keep_running_query, (f"{_SPENDING_SQL} HAVING spent > 5", ["customer_id"])),
        (
            keep_batch_query,
            [
                BatchQuery(
                    _SPENDING_SQL, ["customer_id"], _SPENDING_DDL, {"top": "greatest"}
                )
            ],
        ),
    ],
)
def test_sql_job_applies_batches_exactly_once(harness, failing_commits, job, query):
    recovered_job = _run_with_failures(harness, 1, job, harness.orders(), *query)
    assert_same_rows(recovered_job.read(), [(5, 15.0, 8.0)])


def test_day_closes_once_and_late_documents_are_stored_separately(
    harness, failing_commits
):
    job = partial(keep_closed_days, lateness=timedelta(days=4))
    _run_with_failures(harness, 3, job, harness.orders())
    harness.send(
        order(2, 5, item(4), written_at=at(days=10)),
        order(3, 5, written_at=at(days=99)),
    )
    harness.send(order(4, 6, item(5), written_at=at(days=15, microseconds=-1)))
    assert_same_rows(
        harness.run(job, harness.orders()).read(), [(at().date(), 5, 1, 1, 1.0)]
    )

    harness.send(order(5, 6, None, written_at=at(days=15)))
    harness.run(job, harness.orders())
    harness.forget_last_batch()
    tables = harness.run(job, harness.orders()).read_in_step()
    expected_closed = [(at().date(), 5, 1, 1, 1.0), (at(days=10).date(), 5, 1, 2, 12.0)]
    assert_same_rows(tables["closed_days"], expected_closed)
    assert_same_rows(
        tables["too_late"].select("order_id", "written_at"), [(1, at(days=5))]
    )
    assert_same_rows(tables["open_days"].select("order_id"), [(4,), (5,)])


def test_quarantine_replay_loads_repaired_lines_exactly_once(
    spark, tmp_path, failing_commits
):
    # The malformed lines are synthetic test data.
    unrepairable = [
        '{"order_id": 1',
        line(order(3, 5, item(3, "1e3"))),
        line(order(4, 5, 7)),
    ]
    repairable = [
        line(order("001", 5, item(2, "-2.50"), None)),
        line(order(2, "6", line_items=item(3)), "line_iems"),
    ]
    raw_lines = [line(order(1, 5, item(1))), " ", *unrepairable, *repairable]
    for _ in range(2):
        loader = QuarantinedLoad(spark, str(tmp_path))
        loader.load(make_df(spark, zip(raw_lines), "raw_line string"))
    assert_same_rows(loader.totals.read(), [(5, 1, 1, 10.0, 0)])
    assert_same_rows(loader.quarantine.read(), zip(unrepairable + repairable))

    for _ in range(3):
        with pytest.raises(OSError, match="lost the storage"):
            loader.replay()
    for _ in range(2):
        loader.replay()
        assert_same_rows(loader.totals.read(), [(5, 1, 2, 7.5, 2), (6, 1, 1, 10.0, 1)])
        assert_same_rows(loader.quarantine.read(), zip(unrepairable))


def test_backfill_loads_history_once(spark, harness, failing_commits):
    history = flatten(
        documents(spark, order(1, 5, item(9, 16.0)), order(9, 6, item(8)))
    )
    _run_with_failures(harness, 2, keep_backfilled_totals, history, harness.items())
    unreadable_history = history.filter(
        "raise_error('the history was read again') IS NULL"
    )
    job = harness.run(keep_backfilled_totals, unreadable_history, harness.items())
    assert_same_rows(job.read(), [(5, 2, 5, 31.0, "both"), (6, 1, 1, 10.0, "history")])


def test_initial_totals_are_added_once(spark, harness, failing_commits):
    initial_df = make_df(spark, [(5, 10, 10, 100.0), (6, 1, 1, None)], FLOAT_TOTALS_DDL)
    job = partial(additive_jobs.keep_added_totals, opening_totals=initial_df)
    recovered_job = _run_with_failures(harness, 1, job, harness.items())
    assert_same_rows(recovered_job.read(), [(5, 13, 14, 115.0), (6, 1, 1, None)])


def test_combined_feeds_resume_from_their_own_offsets(spark, harness, tmp_path_factory):
    other_harness = StreamingJobHarness(spark, tmp_path_factory.mktemp("other"))
    feeds = [harness.items(), other_harness.items()]
    for producer, batch in zip((other_harness, harness), BATCHES, strict=True):
        producer.send(*batch)
        job = harness.run(stateful_jobs.keep_combined_totals, feeds)
    assert_same_rows(job.read(), [(5, 2, 4, 15.0)])


def test_state_store_advances_when_sink_skips_replayed_batch(harness):
    harness.send(*BATCHES[0])
    harness.run(stateful_jobs.keep_replaced_totals, harness.items())
    harness.forget_last_batch()
    harness.send(*BATCHES[1])
    job = harness.run(stateful_jobs.keep_replaced_totals, harness.items())
    assert_same_rows(job.read(), [(5, 2, 4, 15.0)])


def test_fan_out_tables_read_consistently_between_commits(harness, failing_commits):
    def get_item_counts(job) -> list[int]:
        tables = job.read_in_step()
        sums = [
            tables[name].groupBy().sum("products_purchased")
            for name in ("order", "customer")
        ]
        return [tables["item"].count(), *(total.first()[0] for total in sums)]

    harness.send(*BATCHES[0])
    job = harness.run(additive_jobs.keep_fanned_out_tables, harness.items())
    harness.send(*BATCHES[1])
    for _ in job.tables:
        with pytest.raises(StreamingQueryException):
            harness.run(additive_jobs.keep_fanned_out_tables, harness.items())
        assert get_item_counts(job) == [2, 2, 2]
    harness.run(additive_jobs.keep_fanned_out_tables, harness.items())
    assert get_item_counts(job) == [4, 4, 4]
