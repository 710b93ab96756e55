"""Archive replays of streaming jobs that handle corrections and late-arriving documents."""

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators.totals import TOTALS_INPUT_COLUMNS
from ordertally.plans import sql_parts as sql
from ordertally.plans.feeds import DocumentFeed
from ordertally.schemas import FLAT_COLUMNS, FLAT_ITEM_FIELDS, HEADER_COLUMNS
from ordertally.streaming import upsert_jobs
from ordertally.streaming.corrections import keep_corrected_totals
from ordertally.streaming.spells import keep_active_spells


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals with each item deduplicated to its latest version."""
    with DocumentFeed(spark, data_dir, [*FLAT_COLUMNS, "written_at"]) as feed:
        return feed.through(keep_corrected_totals).in_two_runs().read()


CORRECTED_TOTALS_SQL = f"""
SELECT customer_id, {sql.MEASURES}
FROM (FROM {sql.DOC_ITEMS} WHERE order_id IS NOT NULL AND item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY written_at DESC,
                                 subtotal DESC NULLS LAST, customer_id DESC NULLS LAST) = 1)
GROUP BY ALL"""


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one current nested document per order, merging items from all of its documents."""
    columns = ["order_id", "customer_id", "written_at", *FLAT_ITEM_FIELDS]
    with DocumentFeed(spark, data_dir, columns) as feed:
        return feed.nested_through(upsert_jobs.keep_current_orders).in_two_runs().read()


CURRENT_ORDERS_SQL = f"""
WITH items AS (
    SELECT order_id, list(item ORDER BY item_id) AS line_items
    FROM (FROM {sql.DOC_ITEMS} WHERE item_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY written_at DESC,
                                     subtotal DESC NULLS LAST, quantity DESC NULLS LAST,
                                     price DESC NULLS LAST, product_id DESC NULLS LAST) = 1)
    GROUP BY ALL),
headers AS (
    SELECT order_id, count(*) AS document_count, max(written_at) AS updated_at,
           any_value(customer_id ORDER BY written_at DESC, customer_id DESC) AS customer_id
    FROM order_docs WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, customer_id, coalesce(line_items, []) AS line_items, document_count, updated_at
FROM headers LEFT JOIN items USING (order_id)"""


def stream_customer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest name and address, which the totals do not include."""
    with DocumentFeed(spark, data_dir, [*HEADER_COLUMNS, "written_at"]) as feed:
        return (
            feed.nested_through(upsert_jobs.keep_customer_profiles).in_two_runs().read()
        )


CUSTOMER_PROFILES_SQL = """
SELECT customer_id, customer_fname, customer_lname, city, state, pincode,
       min(written_at) OVER (PARTITION BY customer_id) AS first_seen, written_at AS last_seen
FROM order_docs WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY written_at DESC, order_id DESC NULLS LAST, customer_fname DESC NULLS LAST,
             customer_lname DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
             pincode DESC NULLS LAST) = 1"""


def stream_customer_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per customer session, using a seven-day inactivity gap."""
    with DocumentFeed(spark, data_dir, [*TOTALS_INPUT_COLUMNS, "written_at"]) as feed:
        return feed.through(keep_active_spells).in_two_runs().read()


ACTIVE_SPELLS_SQL = f"""
WITH moments AS (
    SELECT customer_id, written_at,
           epoch_us(written_at) - epoch_us(lag(written_at) OVER w) > 168 * 3600e6 AS after_gap
    FROM (SELECT DISTINCT customer_id, written_at FROM {sql.DOC_ITEMS})
    WINDOW w AS (PARTITION BY customer_id ORDER BY written_at)),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY written_at)
               AS spell
    FROM moments)
SELECT customer_id, min(written_at) AS spell_start, max(written_at) AS spell_end, {sql.MEASURES}
FROM {sql.DOC_ITEMS} JOIN numbered USING (customer_id, written_at) GROUP BY customer_id, spell"""
