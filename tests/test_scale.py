"""Test scalability and skew handling using query plans and small datasets."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, spark_partition_id

from ordertally.operators.joins import (
    BROADCAST_ROWS,
    join_lookup,
    with_group_aggregates,
)
from ordertally.operators.merge import merge_additive, merge_replace
from ordertally.operators.totals import TOTALS_INPUT_COLUMNS
from ordertally.plans import (
    customers,
    documents,
    feed_quality,
    merges,
    order_quality,
    totals,
)
from ordertally.streaming.additive_jobs import keep_added_totals
from ordertally.streaming.corrections import keep_corrected_totals
from ordertally.streaming.feed_jobs import start_repaired_totals, start_replaced_totals
from ordertally.streaming.replay import Replay, ReplayedFeed
from ordertally.streaming.runner import SHUFFLE_PARTITIONS_KEY, JobConfig
from ordertally.streaming.state import sum_within_arrow_batches
from ordertally.streaming.stateful_jobs import keep_replaced_totals
from ordertally.tables import LookupTable, MergeRule, open_table, table
from ordertally.workspace import session_settings
from tests.comparing import assert_same_rows
from tests.samples import item, line, order


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}
        ):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (documents.flatten_orders, 0),
        (documents.order_item_fields_view, 0),
        (order_quality.item_rule_violations, 0),
        (totals.customer_totals_approx, 1),
        (feed_quality.json_null_rate_check, 1),
        (feed_quality.feed_file_audit, 1),
        (feed_quality.json_key_census, 2),
        (totals.customer_totals_exact, 2),
        (totals.product_totals, 2),
        (totals.top_products_per_state, 2),
        (merges.totals_change_deltas, 2),
        (customers.customer_address_history, 3),
        (totals.location_totals, 4),
    ],
)
def test_reports_scan_once_and_stay_in_the_jvm(
    spark, small_archive, final_plan, plan, shuffles
):
    plan_text = final_plan(plan(spark, small_archive))
    assert plan_text.count("FileScan") == 1
    assert plan_text.count("- Exchange") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_totals_scan_prunes_unused_columns(spark, small_archive, final_plan):
    assert (
        "ReadSchema: struct<order_id:bigint,customer_id:bigint,"
        "line_items:array<struct<order_item_id:bigint,order_item_subtotal:float>>>"
    ) in final_plan(totals.customer_totals_exact(spark, small_archive))


def test_skewed_join_key_is_distributed_across_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    df = spark.range(9000).selectExpr("id", "id div 9000 AS key")
    group_size = count("*").alias("size")
    with session_settings(spark, settings):
        for joined_df in (
            with_group_aggregates(df, ["key"], "id", group_size),
            join_lookup(
                df, df.groupBy("key").agg(group_size), ["key"], BROADCAST_ROWS + 1
            ),
        ):
            partition_counts = (
                joined_df.groupBy(spark_partition_id(), "size").count().collect()
            )
            assert sum(row["count"] for row in partition_counts) == 9000
            assert all(
                row["size"] == 9000 and row["count"] < 4000 for row in partition_counts
            )


@pytest.mark.parametrize("merge", [merge_replace, merge_additive])
def test_skewed_merge_target_uses_aqe_skew_join(spark, final_plan, merge):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    target = spark.range(0, 9000, numPartitions=4).selectExpr(
        "if(id < 30, id, NULL) AS key", "id"
    )
    source = spark.range(10).selectExpr("nullif(id, 0) AS key", "id")
    with session_settings(spark, skew_settings):
        joins = re.findall(
            r"SortMergeJoin\S*", final_plan(merge(target, source, ["key"]))
        )
    assert set(joins) == {"SortMergeJoin(skew=true)"}


@pytest.mark.parametrize(
    ("limit", "join"), [(0, "ShuffledHashJoin"), (1000, "BroadcastHashJoin")]
)
def test_lookup_does_not_shuffle_history(
    spark, tmp_path, final_plan, monkeypatch, limit, join
):
    monkeypatch.setattr(table, "BROADCAST_ROWS", limit)
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "id AS amount")
    path = str(tmp_path / "a history")
    rule = MergeRule.adding(["key"])
    history = LookupTable(spark, path, df.schema, rule, ["key"], buckets=5)
    history.merge(df)
    history.merge(df)
    open_table(spark, path).compact()
    LookupTable(spark, path, df.schema, rule, ["key"], buckets=7).merge(df)

    requested_df = df.filter("amount % 100 = 0")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = history.lookup(requested_df.select(col("key").cast("int")))
        join_subtree = final_plan(matched_df).partition(join)[2]
    assert "Exchange" not in join_subtree[: join_subtree.index("Bucketed: true")]
    assert_same_rows(matched_df, requested_df.selectExpr("key", "3 * amount"))


def test_duplicate_orders_are_preaggregated_before_state_shuffle(spark):
    df = spark.range(0, 8000, numPartitions=2).selectExpr(
        "bigint(NULL) AS key", "1L AS items"
    )
    assert_same_rows(sum_within_arrow_batches(df, ["key"]), [(None, 4000)] * 2)


def test_exact_running_totals_read_input_once(harness):
    harness.send(order(1, 5, item(1)), order(2, 5, item(2)))
    job = harness.run(keep_replaced_totals, harness.items())
    assert job.query.lastProgress.numInputRows == 2


@pytest.mark.parametrize("job", [start_replaced_totals, start_repaired_totals])
def test_each_feed_line_is_parsed_once(harness, job):
    harness.send_lines(
        line(order(1, 5, item(1))), line(order(2, 5, item(2)), "line_iems"), "{}"
    )
    assert harness.run(job).query.lastProgress.numInputRows == 3


def test_repaired_totals_writes_avoid_one_task_per_state_partition(spark, harness):
    # The two invalid lines are synthetic test data.
    harness.send_lines(line(order(1, 5, item(1))), "{torn", "{}")
    job = harness.run(start_repaired_totals, state_partitions=12)
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job.query.runId))
    stages = map(
        tracker.getStageInfo, {stage for info in job_infos for stage in info.stageIds}
    )
    # One stage for the order state and one for the customer state.
    assert sum(stage.numCompletedTasks >= 12 for stage in stages if stage) == 2
    assert_same_rows(job.read(), [(5, 1, 1, 10.0)])
    assert_same_rows(job.tables["quarantine"].read(), [(0, "{torn")])
    assert_same_rows(job.tables["losses"].read(), [(0, 1, 1)])


def _replay_config(spark, feed_bytes: int) -> JobConfig:
    with (
        ReplayedFeed(spark.range(1).toDF("batch_no")) as feed,
        session_settings(spark, {SHUFFLE_PARTITIONS_KEY: 1_000_000}),
    ):
        feed.size = feed_bytes
        return Replay(keep_replaced_totals, feed).config


def test_replay_state_partitions_scale_with_sqrt_of_feed_size(spark):
    small = _replay_config(spark, 4 << 30)
    large = _replay_config(spark, 400 << 30)
    assert small.state_partitions >= spark.sparkContext.defaultParallelism
    assert (
        small.state_partitions < large.state_partitions <= 10 * small.state_partitions
    )
    assert large.buckets == 100 * small.buckets


@pytest.mark.parametrize(("own", "expected"), [(None, 2), (5, 5)])
def test_lookup_bucket_count_can_be_overridden(harness, own, expected):
    locations = (str(harness.table), str(harness.progress))
    config = JobConfig(*locations, state_partitions=2, lookup_buckets=own)
    with keep_corrected_totals(harness.items(), config) as job:
        tables = job.catch_up().tables.values()
    (history,) = (
        job_table for job_table in tables if isinstance(job_table, LookupTable)
    )
    assert history.version().notes["buckets"] == expected


@pytest.mark.parametrize("job", [keep_replaced_totals, keep_added_totals])
def test_task_retry_does_not_change_totals(harness, job):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    items = harness.items().select(*TOTALS_INPUT_COLUMNS)
    for order_id in (1, 2):
        harness.send(order(order_id, 5, item(1), item(2)))
        finished_job = harness.run(
            job, items.mapInArrow(fail_on_first_attempt, items.schema)
        )
    assert_same_rows(finished_job.read(), [(5, 2, 4, 40.0)])
