"""Data quality checks that test the archived orders against the assumptions behind the totals."""

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import order_checks
from ordertally.plans import sql_parts as sql
from ordertally.sources import archive


def item_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with a missing ID or amount, an invalid quantity, or a mismatched subtotal."""
    return order_checks.rule_violations(archive.order_docs(spark, data_dir))


RULE_VIOLATIONS_SQL = f"""
SELECT * FROM (
    SELECT order_id, customer_id, item_id, quantity, price, subtotal, CASE
        WHEN item_id IS NULL THEN 'missing_id'
        WHEN (isfinite(price) AND isfinite(subtotal)) IS NOT TRUE THEN 'missing_amount'
        WHEN coalesce(quantity, 0) < 1 THEN 'bad_quantity'
        WHEN abs({sql.cents("subtotal")} - quantity::HUGEINT * {sql.cents("price")}) > 1
            THEN 'subtotal_mismatch'
    END AS reason
    FROM {sql.DOC_ITEMS})
WHERE reason IS NOT NULL"""


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs linked to multiple customers and item IDs linked to multiple orders."""
    return order_checks.id_conflicts(archive.order_docs(spark, data_dir))


ID_CONFLICTS_SQL = f"""
SELECT id_kind, id_value, count(DISTINCT owner) AS owner_count, min(owner) AS lowest_owner,
       max(owner) AS highest_owner, count(*) AS occurrences
FROM (SELECT 'order' AS id_kind, order_id AS id_value, customer_id AS owner FROM order_docs
      UNION ALL SELECT 'item', item_id, order_id FROM {sql.DOC_ITEMS})
WHERE id_value IS NOT NULL GROUP BY ALL HAVING owner_count > 1"""


def late_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of late documents, to assess whether state can be bounded."""
    return order_checks.lateness_by_batch(archive.order_docs(spark, data_dir))


LATENESS_SQL = """
SELECT batch_no, high_mark, count(*) AS document_count, count(*) FILTER (late) AS late_documents,
       max((epoch_us(high_mark) - epoch_us(written_at)) // 1000000) FILTER (late)
           AS max_lateness_seconds,
       sum(list_sum([e.order_item_subtotal::DOUBLE FOR e IN line_items])) FILTER (late)
           AS late_amount
FROM (SELECT *, written_at < high_mark AS late
      FROM (SELECT *, (SELECT max(written_at) FROM order_docs e WHERE e.batch_no < d.batch_no)
                          AS high_mark
            FROM order_docs d))
GROUP BY ALL"""


def additive_overcount_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose orders the additive job overcounts compared with a full recompute."""
    return order_checks.additive_overcounts(archive.order_docs(spark, data_dir))


OVERCOUNTS_SQL = """
SELECT customer_id, count(*) AS additive_orders, count(DISTINCT order_id) AS true_orders,
       additive_orders - true_orders AS overcount,
       count(DISTINCT order_id) FILTER (batches > 1) AS spanning_orders
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, order_id) AS batches
      FROM (SELECT DISTINCT customer_id, order_id, batch_no FROM order_docs
            WHERE order_id IS NOT NULL AND len(line_items) > 0))
GROUP BY customer_id HAVING overcount > 0"""
