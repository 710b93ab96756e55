"""Replays of streaming jobs that evict old state, making them suitable for unbounded feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordertally.plans import sql_parts as sql
from ordertally.plans.feeds import DocumentFeed
from ordertally.schemas import FLAT_ITEM_FIELDS, HEADER_COLUMNS
from ordertally.sources import archive
from ordertally.streaming.additions import keep_order_additions
from ordertally.streaming.closed_days import keep_closed_days
from ordertally.streaming.replay import Replay, ReplayedFeed


def stream_append_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append final daily customer totals once a day is a week behind the latest event time."""
    with DocumentFeed(
        spark, data_dir, [*HEADER_COLUMNS, *FLAT_ITEM_FIELDS, "written_at"]
    ) as feed:
        return feed.nested_through(keep_closed_days).batch_by_batch().read()


CLOSED_DAYS_SQL = f"""
WITH items AS (
    SELECT *, make_timestamp(epoch_us(written_at)) AS moment FROM {sql.DOC_ITEMS}),
horizons AS (
    SELECT batch_no, (max(max(moment)) OVER earlier - INTERVAL 168 HOUR)::DATE AS first_open_day,
           (max(max(moment)) OVER () - INTERVAL 168 HOUR)::DATE AS final_open_day
    FROM items GROUP BY batch_no
    WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT moment::DATE AS order_day, customer_id, {sql.MEASURES}
FROM items JOIN horizons USING (batch_no)
WHERE order_day < final_open_day AND (order_day < first_open_day) IS NOT TRUE GROUP BY ALL"""


def stream_order_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flat feed items that were added to an order within two weeks of its placement."""
    columns = ["order_id", "customer_id", "written_at"]
    lines = archive.flat_lines(spark, data_dir).select(
        *columns, *FLAT_ITEM_FIELDS, "batch_no"
    )
    with DocumentFeed(spark, data_dir, columns) as order_feed, ReplayedFeed(
        lines
    ) as item_feed:
        job = partial(keep_order_additions, order_feed.stream(), item_feed.stream())
        return Replay(job, order_feed, item_feed).in_two_runs().read()


ORDER_ADDITIONS_SQL = """
SELECT order_id, customer_id, ordered_at, written_at AS added_at,
       item_id, product_id, quantity, price, subtotal
FROM (SELECT DISTINCT order_id, customer_id, written_at AS ordered_at FROM order_docs)
JOIN flat_lines USING (order_id, customer_id)
WHERE epoch_us(written_at) - epoch_us(ordered_at) BETWEEN 0 AND 336 * 3600e6"""
