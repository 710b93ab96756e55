"""Streaming jobs with aggregations defined in SQL, replayed over the archived JSON feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordertally.plans import sql_parts as sql
from ordertally.plans.feeds import JsonFeed
from ordertally.schemas import FLOAT_TOTALS_DDL
from ordertally.sources import archive
from ordertally.sources.json_orders import stream_orders
from ordertally.streaming.feed_jobs import start_batch_query
from ordertally.streaming.replay import Replay
from ordertally.streaming.sql_jobs import BatchQuery, keep_running_query


def stream_sql_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sales and the price range per product with SQL on the streaming views."""
    query = """
        SELECT product_id, count(item_id) AS products_purchased, sum(quantity) AS units,
               sum(subtotal) AS amount_spent, min(price) AS lowest_price,
               max(price) AS highest_price
        FROM {flat} GROUP BY product_id"""
    with JsonFeed(spark, data_dir) as feed:
        job = partial(
            keep_running_query, stream_orders(spark, feed.inbox), query, ["product_id"]
        )
        return Replay(job, feed).in_two_runs().read()


PRODUCT_SALES_SQL = f"""
SELECT product_id, count(item_id) AS products_purchased, sum(quantity)::BIGINT AS units,
       sum(subtotal::DOUBLE) AS amount_spent, min(price) AS lowest_price,
       max(price) AS highest_price
FROM {sql.FEED_ITEMS} GROUP BY ALL"""


def stream_sql_state_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries, items and spending per state with SQL on each micro-batch.

    An order counts as one delivery in every batch that contains any of its items.
    """
    query = """
        SELECT state, count(DISTINCT order_id) AS deliveries, count(item_id) AS products_purchased,
               sum(subtotal) AS amount_spent
        FROM {flat} GROUP BY state"""
    schema = "state string, deliveries bigint, products_purchased bigint, amount_spent double"
    job = partial(start_batch_query, query=BatchQuery(query, ["state"], schema))
    with JsonFeed(spark, data_dir) as feed:
        return feed.through(job).batch_by_batch().read()


STATE_DELIVERIES_SQL = f"""
SELECT state, count(DISTINCT [batch_no, order_id]) FILTER (order_id IS NOT NULL) AS deliveries,
       count(item_id) AS products_purchased, sum(subtotal::DOUBLE) AS amount_spent
FROM {sql.FEED_ITEMS} GROUP BY ALL"""


def stream_merge_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch's SQL result into a copy of the stored totals, using per-column rules.

    The totals are summed, ``highest_price`` keeps the maximum, and ``latest_amount`` is replaced.
    """
    query = BatchQuery(
        """SELECT customer_id, count(DISTINCT order_id) AS orders_placed,
                  count(item_id) AS products_purchased, sum(subtotal) AS amount_spent,
                  max(price) AS highest_price, sum(subtotal) AS latest_amount
           FROM {flat} GROUP BY customer_id""",
        keys=["customer_id"],
        schema=f"{FLOAT_TOTALS_DDL}, highest_price float, latest_amount double",
        rules={"highest_price": "greatest", "latest_amount": "replace"},
    )
    stored_totals = archive.stored_totals(spark, data_dir)
    job = partial(start_batch_query, query=query, opening_totals=stored_totals)
    with JsonFeed(spark, data_dir) as feed:
        return feed.through(job).batch_by_batch().read()


TOTALS_BY_COLUMN_RULES_SQL = f"""
WITH batches AS (
    SELECT batch_no, customer_id, {sql.MEASURES}, max(price) AS price
    FROM {sql.FEED_ITEMS} GROUP BY ALL),
marked AS (
    SELECT *, count(batch_no) OVER (PARTITION BY customer_id) > 0 AS matched
    FROM (FROM batches UNION ALL BY NAME FROM stored_totals))
{sql.SELECT_WITH_FLOAT_AMOUNT} (
    SELECT customer_id, {sql.SUMMED_MEASURES}, max(price) AS highest_price,
           arg_max_null(amount_spent, batch_no) AS latest_amount
    FROM marked WHERE matched GROUP BY ALL
    UNION ALL BY NAME SELECT * EXCLUDE (batch_no, price, matched) FROM marked WHERE NOT matched)"""
