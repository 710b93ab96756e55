"""End-to-end job replays over the archived JSON feed. Each returns the job's output table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordertally.plans import sql_parts as sql
from ordertally.plans.feeds import JsonFeed
from ordertally.schemas import FLOAT_TOTALS_DDL
from ordertally.streaming import feed_jobs
from ordertally.streaming.state import read_state_size
from ordertally.tables import Table
from ordertally.workspace import Scratch, temporary_name


def stream_complete_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals with approximate order counts, fully overwritten on each trigger."""
    with (
        JsonFeed(spark, data_dir) as feed,
        temporary_name(spark, "customer_totals") as table_name,
    ):
        feed.through(feed_jobs.start_complete_totals, table_name).in_two_runs()
        return spark.table(table_name)


EXACT_FEED_TOTALS_SQL = (
    f"SELECT customer_id, {sql.MEASURES} FROM {sql.FEED_ITEMS} GROUP BY ALL"
)


def stream_update_replace_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact customer totals, upserting only the customers that changed in each batch."""
    with JsonFeed(spark, data_dir) as feed:
        return feed.through(feed_jobs.start_replaced_totals).in_two_runs().read()


FEED_TOTALS_SQL = f"{sql.SELECT_WITH_FLOAT_AMOUNT} ({EXACT_FEED_TOTALS_SQL})"


def stream_stateless_additive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each batch's customer totals to the output table without keeping streaming state."""
    with JsonFeed(spark, data_dir) as feed:
        return feed.through(feed_jobs.start_added_totals).batch_by_batch().read()


_FEED_BATCH_TOTALS = f"""(
    SELECT batch_no, customer_id, {sql.MEASURES} FROM {sql.FEED_ITEMS} GROUP BY ALL)"""

ADDITIVE_FEED_TOTALS_SQL = f"""
{sql.SELECT_WITH_FLOAT_AMOUNT} (SELECT customer_id, {sql.SUMMED_MEASURES} FROM {_FEED_BATCH_TOTALS} GROUP BY ALL)"""


def stream_repaired_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact customer totals; accept the misspelled items key and quarantine bad lines."""
    with JsonFeed(spark, data_dir) as feed:
        return feed.through(feed_jobs.start_repaired_totals).batch_by_batch().read()


REPAIRED_FEED_TOTALS_SQL = f"""
{sql.SELECT_WITH_FLOAT_AMOUNT} (SELECT customer_id, {sql.MEASURES} FROM {sql.REPAIRED_ITEMS} GROUP BY ALL)"""


def stream_append_flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an append-only table with one row per item."""
    with (
        JsonFeed(spark, data_dir) as feed,
        temporary_name(spark, "order_items") as table_name,
    ):
        return feed.through(feed_jobs.start_item_log, table_name).in_two_runs().read()


FEED_ITEMS_SQL = f"SELECT {sql.FLAT_COLUMNS} FROM {sql.FEED_ITEMS}"


def stream_live_totals_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SQL snapshots of a long-running totals job's table as new files arrive.

    The job starts on an empty directory and keeps running while its table is queried after half
    and then all of the batches have arrived. ``batches_arrived`` identifies each snapshot.
    """
    schema = f"batches_arrived int, {FLOAT_TOTALS_DDL}"
    snapshots = Table(spark, Scratch(spark, "live") / "answers", schema)
    with (
        JsonFeed(spark, data_dir) as feed,
        temporary_name(spark, "live_totals") as table_name,
        feed.through(feed_jobs.start_replaced_totals, table_name).start() as job,
    ):
        batch_count = 0
        for batches in filter(None, feed.halves()):
            feed.deliver(batches)
            batch_count += len(batches)
            job.catch_up()
            snapshots.append(
                spark.sql(
                    f"SELECT {batch_count} AS batches_arrived, * FROM {table_name}"
                )
            )
    return snapshots.read()


LIVE_QUERY_RESULTS_SQL = f"""
WITH batches AS (
    SELECT batch_no AS latest, row_number() OVER (ORDER BY batch_no)::INTEGER AS batches_arrived,
           count(*) OVER () AS total
    FROM (SELECT DISTINCT batch_no FROM order_feed))
{sql.SELECT_WITH_FLOAT_AMOUNT} (
    SELECT batches_arrived, customer_id, {sql.MEASURES}
    FROM {sql.FEED_ITEMS} JOIN batches ON batch_no <= latest
    WHERE batches_arrived IN ((total + 1) // 2, total) GROUP BY ALL)"""


def stream_state_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state store size of each of the three totals jobs after processing the full feed.

    This compares the state cost of approximate, exact and per-batch additive order counts.
    """
    jobs = {
        "complete": feed_jobs.start_complete_totals,
        "replaced": feed_jobs.start_replaced_totals,
        "added": feed_jobs.start_added_totals,
    }
    state_sizes = []
    with JsonFeed(spark, data_dir) as feed:
        feed.deliver(feed.batches)
        for job_name, job in jobs.items():
            replay = feed.through(job)
            replay.run_once()
            state_size = read_state_size(spark, replay.config.progress_dir)
            state_sizes.append(state_size.select(lit(job_name).alias("job"), "*"))
    return reduce(DataFrame.union, state_sizes)


STATE_SIZES_SQL = f"""
SELECT unnest(['complete', 'replaced', 'added']) AS job,
       unnest(if(EXISTS (FROM order_feed), [1, 2, 0], [0, 0, 0])) AS stateful_steps,
       unnest([customers, customers + orders, 0]) AS state_rows
FROM (SELECT count(DISTINCT [customer_id]) AS customers,
             count(DISTINCT [customer_id, order_id]) AS orders
      FROM {sql.FEED_ITEMS})"""
