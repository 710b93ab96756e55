"""Stateful streaming jobs, replayed over the archived orders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordertally.plans import sql_parts as sql
from ordertally.plans.feeds import DocumentFeed, FlatFeed
from ordertally.streaming import stateful_jobs
from ordertally.streaming.replay import Replay, replay_concurrently


def stream_update_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of running totals, so that totals can be queried as of any batch."""
    with DocumentFeed(spark, data_dir) as feed:
        changelog = (
            feed.nested_through(stateful_jobs.keep_changelog).batch_by_batch().read()
        )
        return changelog.select(feed.batch_no(), *changelog.columns[1:])


CHANGELOG_SQL = f"""
SELECT touched.batch_no, touched.customer_id, {sql.MEASURES}
FROM (SELECT DISTINCT batch_no, customer_id FROM {sql.DOC_ITEMS}) touched
JOIN {sql.DOC_ITEMS} items
  ON items.customer_id IS NOT DISTINCT FROM touched.customer_id
 AND items.batch_no <= touched.batch_no
GROUP BY ALL"""


def stream_mode_write_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows written per batch in the update and complete output modes, run concurrently."""
    job = stateful_jobs.keep_write_volumes
    with DocumentFeed(spark, data_dir) as feed:
        replays = [
            feed.through(job, output_mode=mode) for mode in ("update", "complete")
        ]
        update_job, complete_job = replay_concurrently(feed, *replays)
    update_counts = update_job.read().toDF("batch_id", "update_rows")
    complete_counts = complete_job.read().toDF("batch_id", "complete_rows")
    return update_counts.join(complete_counts, "batch_id").select(
        feed.batch_no(), "update_rows", "complete_rows"
    )


WRITE_VOLUMES_SQL = """
WITH buyers AS (SELECT DISTINCT batch_no, customer_id FROM order_docs WHERE len(line_items) > 0)
SELECT batch_no,
       (SELECT count(*) FROM buyers WHERE buyers.batch_no = b.batch_no) AS update_rows,
       (SELECT count(DISTINCT [customer_id]) FROM buyers WHERE buyers.batch_no <= b.batch_no)
           AS complete_rows
FROM (SELECT DISTINCT batch_no FROM order_docs) b"""


def stream_totals_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customer totals as CSV, JSON and Parquet, and read each export back."""
    with DocumentFeed(spark, data_dir) as feed:
        job = feed.nested_through(stateful_jobs.keep_exported_totals).in_two_runs()
    exported_totals = [
        export.read().select(lit(file_format).alias("file_format"), "*")
        for file_format, export in job.tables.items()
    ]
    return reduce(DataFrame.union, exported_totals)


EXPORTED_TOTALS_SQL = f"""
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (SELECT customer_id, {sql.MEASURES} FROM {sql.DOC_ITEMS} GROUP BY ALL)"""


def stream_two_feeds_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact customer totals over the union of the nested and flat feeds."""
    with DocumentFeed(spark, data_dir) as nested_feed, FlatFeed(
        spark, data_dir
    ) as flat_feed:
        job = partial(
            stateful_jobs.keep_combined_totals,
            [nested_feed.items(), flat_feed.stream()],
        )
        return Replay(job, nested_feed, flat_feed).in_two_runs().read()


COMBINED_TOTALS_SQL = f"""
SELECT customer_id, {sql.MEASURES}
FROM (SELECT {sql.FLAT_COLUMNS} FROM {sql.DOC_ITEMS} UNION ALL SELECT {sql.FLAT_COLUMNS} FROM flat_lines)
GROUP BY ALL"""


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 customers by spending, overwriting the leaderboard on every trigger."""
    with DocumentFeed(spark, data_dir, ["customer_id", "subtotal"]) as feed:
        return feed.through(stateful_jobs.keep_leaderboard).in_two_runs().read()


LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY cents_spent DESC, customer_id)::INTEGER AS spend_rank, *
FROM (SELECT customer_id, count(*) AS item_count,
             sum({sql.cents("subtotal")})::BIGINT AS cents_spent
      FROM {sql.DOC_ITEMS} WHERE customer_id IS NOT NULL AND isfinite(subtotal) GROUP BY ALL)
QUALIFY spend_rank <= 100"""


def stream_daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per day and state, updating already published days when files arrive late."""
    columns = ["written_at", "state", "order_id", "item_id", "subtotal"]
    with DocumentFeed(spark, data_dir, columns) as feed:
        return (
            feed.nested_through(stateful_jobs.keep_daily_state_totals)
            .in_two_runs()
            .read()
        )


DAILY_STATE_TOTALS_SQL = f"""
SELECT make_timestamp(epoch_us(written_at))::DATE AS order_day, state, {sql.MEASURES}
FROM {sql.DOC_ITEMS} GROUP BY ALL"""


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running approximate distinct counts of customers and orders per product."""
    with DocumentFeed(
        spark, data_dir, ["product_id", "customer_id", "order_id"]
    ) as feed:
        return feed.through(stateful_jobs.keep_product_reach).in_two_runs().read()


EXACT_PRODUCT_REACH_SQL = f"""
SELECT product_id, count(*) AS item_count, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT order_id) AS orders_placed
FROM {sql.DOC_ITEMS} WHERE product_id IS NOT NULL GROUP BY ALL"""
