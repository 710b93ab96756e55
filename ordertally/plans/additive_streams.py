"""Archive replays of streaming jobs that incrementally add each batch to their tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    zeroifnull,
)

from ordertally.operators.flatten import flatten, prune_order_columns
from ordertally.operators.totals import TOTALS_INPUT_COLUMNS, item_contributions
from ordertally.plans import sql_parts as sql
from ordertally.plans.feeds import DocumentFeed, FlatFeed
from ordertally.schemas import FLAT_COLUMNS
from ordertally.sources import archive
from ordertally.streaming import additive_jobs
from ordertally.streaming.backfill import keep_backfilled_totals
from ordertally.streaming.replay import Replay, ReplayedFeed

# Number of most recent batches to stream; earlier batches are backfilled.
LIVE_BATCHES = 2


def stream_additive_strict_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the additive job with SQL null semantics.

    Null ids never match, and null amounts propagate to the running total.
    """
    with DocumentFeed(spark, data_dir) as feed:
        replay = feed.through(additive_jobs.keep_added_totals, strict_nulls=True)
        return replay.batch_by_batch().read()


STRICTLY_ADDED_TOTALS_SQL = f"""
SELECT customer_id, sum(orders_placed)::BIGINT AS orders_placed,
       sum(products_purchased)::BIGINT AS products_purchased,
       if(bool_and(amount_spent IS NOT NULL), sum(amount_spent), NULL)::FLOAT AS amount_spent
FROM {sql.BATCH_TOTALS} WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT customer_id, orders_placed, products_purchased, amount_spent::FLOAT
FROM {sql.BATCH_TOTALS} WHERE customer_id IS NULL"""


def stream_additive_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the additive job seeded with the stored totals, summing rows with duplicate ids."""
    initial_totals = archive.stored_totals(spark, data_dir)
    with DocumentFeed(spark, data_dir) as feed:
        replay = feed.through(
            additive_jobs.keep_added_totals, opening_totals=initial_totals
        )
        return replay.batch_by_batch().read()


TAKEN_OVER_TOTALS_SQL = f"""
{sql.SELECT_WITH_FLOAT_AMOUNT} (
    SELECT customer_id, {sql.SUMMED_MEASURES}
    FROM (FROM {sql.BATCH_TOTALS} UNION ALL BY NAME FROM stored_totals) GROUP BY ALL)"""


def stream_order_grain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order counts statelessly by rolling up a table at customer-order grain."""
    with FlatFeed(spark, data_dir) as feed:
        order_totals = (
            feed.through(additive_jobs.keep_order_totals).in_two_runs().read()
        )
    return additive_jobs.roll_up_orders(order_totals)


FLAT_FEED_TOTALS_SQL = (
    f"SELECT customer_id, {sql.MEASURES} FROM flat_lines GROUP BY ALL"
)


def stream_stateless_approx_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order counts statelessly from a small per-customer sketch stored in the table."""
    with FlatFeed(spark, data_dir) as feed:
        return feed.through(additive_jobs.keep_sketched_totals).in_two_runs().read()


def stream_customer_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, units and spend per customer and product, merging on the composite key."""
    columns = [
        "customer_id",
        "product_id",
        "item_id",
        "quantity",
        "subtotal",
        "batch_no",
    ]
    with DocumentFeed(spark, data_dir, columns) as feed:
        return (
            feed.through(additive_jobs.keep_customer_product_totals)
            .in_two_runs()
            .read()
        )


CUSTOMER_PRODUCT_TOTALS_SQL = f"""
SELECT customer_id, product_id, count(item_id) AS products_purchased,
       sum(quantity)::BIGINT AS units, sum(subtotal::DOUBLE) AS amount_spent,
       max(batch_no) AS last_batch
FROM {sql.DOC_ITEMS} GROUP BY ALL"""


def stream_fanout_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to item, order and customer tables and return their control totals."""
    with DocumentFeed(spark, data_dir, FLAT_COLUMNS) as feed:
        tables = (
            feed.through(additive_jobs.keep_fanned_out_tables)
            .in_two_runs()
            .read_in_step()
        )
    tables["item"] = tables["item"].select("customer_id", *item_contributions())
    summaries = [
        df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(struct("customer_id")).alias("customer_count"),
            zeroifnull(F.sum("products_purchased")).alias("products_purchased"),
            F.sum("amount_spent").alias("amount_spent"),
        )
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.union, summaries)


FANNED_OUT_TOTALS_SQL = f"""
SELECT unnest(['item', 'order', 'customer']) AS table_name,
       unnest([count(*), count(DISTINCT [customer_id, order_id]), count(DISTINCT [customer_id])])
           AS row_count,
       count(DISTINCT [customer_id]) AS customer_count, count(item_id) AS products_purchased,
       sum(subtotal::DOUBLE) AS amount_spent
FROM {sql.DOC_ITEMS}"""


def stream_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history in one run, stream the last two batches, and return the exact totals."""
    orders = archive.order_docs(spark, data_dir)
    latest = (
        orders.select("batch_no")
        .distinct()
        .orderBy(desc("batch_no"))
        .take(LIVE_BATCHES)
    )
    is_live = col("batch_no") >= min((row.batch_no for row in latest), default=0)
    history = flatten(orders.filter(~is_live), TOTALS_INPUT_COLUMNS)
    with ReplayedFeed(
        prune_order_columns(orders.filter(is_live), [*TOTALS_INPUT_COLUMNS, "batch_no"])
    ) as feed:
        job = partial(
            keep_backfilled_totals,
            history,
            flatten(feed.stream(), TOTALS_INPUT_COLUMNS),
        )
        return Replay(job, feed).in_two_runs().read()


BACKFILLED_TOTALS_SQL = f"""
SELECT customer_id, {sql.MEASURES},
       CASE WHEN bool_and(live) THEN 'live' WHEN bool_or(live) THEN 'both' ELSE 'history' END
           AS origin
FROM (SELECT *, batch_no IN (SELECT DISTINCT batch_no FROM order_docs
                             ORDER BY batch_no DESC LIMIT {LIVE_BATCHES}) AS live
      FROM {sql.DOC_ITEMS})
GROUP BY ALL"""
