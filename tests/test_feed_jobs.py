"""End-to-end tests for jobs that stream from a JSON directory. The corrupt lines are synthetic."""

import os

import pytest

from ordertally.streaming import feed_jobs
from ordertally.streaming.ownership import OwnershipError
from ordertally.streaming.runner import LIVE, Trigger
from ordertally.streaming.state import read_state_size
from ordertally.workspace import unique_name
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.harness import StreamingJobHarness
from tests.samples import item, line, order

FIRST_FILE = [
    line(order(1, 5, item(1, 1.5), item(2, 2.0))),
    line(order(2, None, item(3))),
]
SECOND_FILE = [
    line(order(1, 5, item(4, None))),
    line(order(3, 6, item(5))),
    FIRST_FILE[1],
]
FIRST_TOTALS = [(5, 1, 2, 3.5), (None, 1, 1, 10.0)]
EXACT_TOTALS = [(5, 1, 3, 3.5), (6, 1, 1, 10.0), (None, 1, 2, 20.0)]
ADDITIVE_TOTALS = [(5, 2, 3, 3.5), (6, 1, 1, 10.0), (None, 2, 2, 20.0)]


@pytest.mark.parametrize(
    ("job", "final_totals", "state"),
    [
        (feed_jobs.start_complete_totals, EXACT_TOTALS, (1, 3)),
        (feed_jobs.start_replaced_totals, EXACT_TOTALS, (2, 6)),
        (feed_jobs.start_added_totals, ADDITIVE_TOTALS, (0, 0)),
    ],
    ids=["complete", "replaced", "added"],
)
def test_job_resumes_after_processed_input_is_deleted(
    spark, harness, job, final_totals, state
):
    table_name = unique_name("totals")
    assert harness.run(job, name=table_name).read().isEmpty()
    first_path = harness.send_lines(*FIRST_FILE)
    assert_same_rows(harness.run(job, name=table_name).read(), FIRST_TOTALS)

    first_path.unlink()
    harness.send_lines(*SECOND_FILE)
    version = harness.run(job, name=table_name).table.version()
    assert_same_rows(spark.table(table_name), final_totals)
    assert_same_rows(read_state_size(spark, str(harness.progress)), [state])
    assert harness.run(job, name=table_name).table.version() == version


def test_totals_are_accurate_to_the_cent(harness):
    harness.send_lines(
        line(order(1, 5, item(1, 299.98))),
        line(
            order(
                2,
                6,
                item(2, 199.99),
                item(3, 250, quantity=5, price=50),
                item(4, 129.99),
            )
        ),
    )
    totals_df = harness.run(feed_jobs.start_replaced_totals).read()
    rounded_rows = [
        (*counts, round(amount, 2)) for *counts, amount in to_sorted_rows(totals_df)
    ]
    assert rounded_rows == [(5, 1, 1, 299.98), (6, 1, 3, 579.98)]


def test_strict_nulls_leaves_null_keys_unmatched_and_propagates_null_amounts(harness):
    for lines in (FIRST_FILE, SECOND_FILE):
        harness.send_lines(*lines)
        job = harness.run(feed_jobs.start_added_totals, strict_nulls=True)
    assert_same_rows(
        job.read(), [(5, 2, 3, None), (6, 1, 1, 10.0), *[(None, 1, 1, 10.0)] * 2]
    )


def test_update_mode_writes_only_changed_customers(spark, harness):
    with harness.start(feed_jobs.start_replaced_totals, trigger=LIVE) as job:
        for lines in (FIRST_FILE, [line(order(4, 5, item(6)))]):
            harness.send_lines(*lines)
            job.catch_up()
    *_, latest_part = job.table.version().parts
    written_df = spark.read.parquet(job.table.folder / latest_part).select(
        job.read().columns
    )
    assert_same_rows(written_df, [(5, 2, 3, 13.5)])


@pytest.mark.parametrize(
    "start", [feed_jobs.start_complete_totals, feed_jobs.start_replaced_totals]
)
def test_running_job_commits_batches_atomically(spark, harness, start):
    table_name = unique_name("live")
    customer_ids = range(50)
    with harness.start(start, trigger=LIVE, name=table_name) as job:
        for file_count in (1, 2, 3):
            harness.send_lines(
                *(
                    line(order(file_count, customer_id, item(1)))
                    for customer_id in customer_ids
                )
            )
            observed_counts = []
            while observed_counts != [(file_count, len(customer_ids))]:
                assert job.query.isActive
                observed_counts = to_sorted_rows(
                    spark.table(table_name).groupBy("products_purchased").count()
                )
                assert all(count == len(customer_ids) for _, count in observed_counts)


def test_max_files_splits_backlog_into_micro_batches(harness):
    harness.send_lines(*FIRST_FILE)
    harness.send_lines(*SECOND_FILE)
    job = harness.run(feed_jobs.start_added_totals, trigger=Trigger(max_files=1))
    assert_same_rows(job.read(), ADDITIVE_TOTALS)


def test_processes_file_with_old_modification_time(harness):
    harness.send_lines(*FIRST_FILE)
    harness.run(feed_jobs.start_added_totals)
    os.utime(harness.send_lines(*SECOND_FILE), (1e9, 1e9))
    assert_same_rows(harness.run(feed_jobs.start_added_totals).read(), ADDITIVE_TOTALS)


def test_state_partition_count_is_fixed_at_first_start(harness):
    for num_partitions, lines in ((1, FIRST_FILE), (5, SECOND_FILE)):
        harness.send_lines(*lines)
        job = harness.run(
            feed_jobs.start_replaced_totals, state_partitions=num_partitions
        )
    assert {
        op.numShufflePartitions for op in job.query.lastProgress.stateOperators
    } == {1}
    assert_same_rows(job.read(), EXACT_TOTALS)


def test_item_log_is_idempotent_on_batch_replay(spark, harness):
    table_name = unique_name("items")
    for lines in (FIRST_FILE, SECOND_FILE):
        harness.send_lines(*lines)
        harness.run(feed_jobs.start_item_log, name=table_name)
        harness.forget_last_batch()
    job = harness.run(feed_jobs.start_item_log, name=table_name)
    assert sorted(row.item_id for row in job.read().collect()) == [1, 2, 3, 3, 4, 5]
    assert spark.table(table_name).count() == 6
    assert not job.query.lastProgress.stateOperators


@pytest.mark.parametrize(
    "start", [feed_jobs.start_item_log, feed_jobs.start_added_totals]
)
def test_rejects_table_name_used_by_another_job(
    spark, harness, tmp_path_factory, start
):
    table_name = unique_name("taken")
    other_harness = StreamingJobHarness(spark, tmp_path_factory.mktemp("other job"))
    other_harness.send_lines(*FIRST_FILE)
    harness.send_lines(line(order(9, 9, item(9))))
    original_rows = to_sorted_rows(other_harness.run(start, name=table_name).read())
    with pytest.raises(ValueError, match="belongs to another table"):
        harness.start(start, name=table_name)
    assert not harness.table.exists() and not harness.progress.exists()

    assert_same_rows(harness.run(start).read().select("customer_id"), [(9,)])
    assert_same_rows(other_harness.run(start, name=table_name).read(), original_rows)
    assert_same_rows(spark.table(table_name), original_rows)


def test_rejected_start_has_no_side_effects(spark, harness, tmp_path):
    table_name = unique_name("live")
    wrong_table_path = tmp_path / "mistyped"
    harness.send_lines(*FIRST_FILE)
    totals_df = harness.run(feed_jobs.start_added_totals, name=table_name).read()
    unreadable_df = totals_df.filter("raise_error('the history was read') IS NULL")
    paths = map(str, (harness.inbox, wrong_table_path, harness.progress))
    with pytest.raises(OwnershipError):
        feed_jobs.start_added_totals(
            spark, *paths, opening_totals=unreadable_df, name=table_name
        )
    assert not wrong_table_path.exists()
    assert_same_rows(spark.table(table_name), FIRST_TOTALS)


def test_repaired_totals_job_accounts_for_every_line(harness):
    truncated_line = line(order(8, 8, item(8)))[:-9]
    harness.send_lines(*FIRST_FILE)
    harness.run(feed_jobs.start_repaired_totals)
    harness.send_lines(
        line(order(1, 5, item(4)), "line_iems"),
        truncated_line,
        truncated_line,
        "",
        "{}",
        " hi ",
    )
    harness.run(feed_jobs.start_repaired_totals)
    harness.forget_last_batch()
    tables = harness.run(feed_jobs.start_repaired_totals).read_in_step()

    assert_same_rows(tables["totals"], [(5, 1, 3, 13.5), (None, 1, 1, 10.0)])
    assert_same_rows(
        tables["quarantine"], [(1, truncated_line), (1, truncated_line), (1, " hi ")]
    )
    assert_same_rows(tables["losses"], [(0, 0, 0), (1, 3, 1)])


def test_rejects_mismatched_checkpoint_and_table(spark, harness, tmp_path):
    harness.send_lines(*FIRST_FILE)
    harness.run(feed_jobs.start_added_totals)
    input_path, table_path, checkpoint_path = map(
        str, (harness.inbox, harness.table, harness.progress)
    )

    with pytest.raises(OwnershipError, match="belongs to the job 'added-totals'"):
        feed_jobs.start_replaced_totals(
            spark, input_path, str(tmp_path / "of_other_job"), checkpoint_path
        )
    with pytest.raises(OwnershipError, match="belongs to the job 'added-totals'"):
        feed_jobs.start_added_totals(
            spark, input_path, str(tmp_path / "other_table"), checkpoint_path
        )
    with pytest.raises(OwnershipError, match="other progress"):
        feed_jobs.start_added_totals(
            spark, input_path, table_path, str(tmp_path / "other_progress")
        )
    harness.table.rename(tmp_path / "lost")
    with pytest.raises(OwnershipError, match="is not the table"):
        feed_jobs.start_added_totals(spark, input_path, table_path, checkpoint_path)
    assert not spark.streams.active


def test_rejects_checkpoint_from_unrelated_query(harness):
    harness.send(order(1, 5, item(1)))
    unrelated_writer = (
        harness.orders().writeStream.format("noop").trigger(availableNow=True)
    )
    unrelated_writer.start(checkpointLocation=str(harness.progress)).awaitTermination()
    with pytest.raises(OwnershipError, match="another stream"):
        harness.start(feed_jobs.start_added_totals)
