"""Merge totals into a result table, validate the merge source, and retract a loaded batch."""

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import merge
from ordertally.operators.flatten import flatten
from ordertally.operators.totals import BY_CUSTOMER, TOTALS_INPUT_COLUMNS, exact_totals
from ordertally.plans import sql_parts as sql
from ordertally.schemas import FLOAT_TOTALS_DDL
from ordertally.sources import archive
from ordertally.tables import Table
from ordertally.tables.reversible import ReversibleTotals
from ordertally.workspace import Scratch


def merge_replace_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each changed customer's latest running totals into a copy of the stored totals."""
    table = _copy_stored_totals(spark, data_dir)
    source = merge.latest_totals(archive.totals_changes(spark, data_dir))
    table.overwrite(merge.merge_replace(table.read(), source, BY_CUSTOMER))
    return table.read()


REPLACED_STORED_TOTALS_SQL = f"""
WITH source AS (
    SELECT * EXCLUDE (batch_no) FROM totals_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC, orders_placed DESC,
                               products_purchased DESC, amount_spent DESC NULLS LAST) = 1)
{sql.SELECT_WITH_FLOAT_AMOUNT} source
UNION ALL
SELECT t.* FROM stored_totals t
ANTI JOIN source s ON t.customer_id IS NOT DISTINCT FROM s.customer_id"""


def merge_additive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the totals of all archived orders to a copy of the stored totals."""
    table = _copy_stored_totals(spark, data_dir)
    with Scratch(spark, "source") as scratch:
        items = flatten(archive.order_docs(spark, data_dir), TOTALS_INPUT_COLUMNS)
        source = scratch.store(exact_totals(items))
        table.overwrite(merge.merge_additive(table.read(), source, BY_CUSTOMER))
    return table.read()


INCREMENTED_STORED_TOTALS_SQL = f"""
WITH source AS (SELECT customer_id, {sql.MEASURES} FROM {sql.DOC_ITEMS} GROUP BY ALL)
{sql.SELECT_WITH_FLOAT_AMOUNT} (
    SELECT customer_id, {sql.SUMMED_MEASURES}
    FROM (FROM source UNION ALL
          SELECT t.* FROM stored_totals t
          SEMI JOIN source s ON t.customer_id IS NOT DISTINCT FROM s.customer_id)
    GROUP BY ALL)
UNION ALL
SELECT t.* FROM stored_totals t
ANTI JOIN source s ON t.customer_id IS NOT DISTINCT FROM s.customer_id"""


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer keys within a batch of changes, which make a merge ambiguous."""
    changes = archive.totals_changes(spark, data_dir)
    return merge.source_conflicts(changes, archive.stored_totals(spark, data_dir))


SOURCE_CONFLICTS_SQL = """
SELECT *, if(variants = 1, 'repeat', 'conflict') AS kind,
       (SELECT count(*) FROM stored_totals t
        WHERE t.customer_id IS NOT DISTINCT FROM c.customer_id) AS target_rows
FROM (SELECT batch_no, customer_id, count(*) AS source_rows,
             count(DISTINCT (orders_placed, products_purchased, amount_spent)) AS variants
      FROM totals_changes GROUP BY ALL HAVING count(*) > 1) c"""


def totals_change_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert upstream running totals to per-batch deltas and flag decreasing counts."""
    return merge.totals_to_deltas(archive.totals_changes(spark, data_dir))


CHANGE_DELTAS_SQL = """
SELECT *, orders_delta < 0 OR products_delta < 0 AS fell
FROM (
    SELECT customer_id, batch_no,
           orders_placed - lag(orders_placed, 1, 0) OVER w AS orders_delta,
           products_purchased - lag(products_purchased, 1, 0) OVER w AS products_delta,
           amount_spent - coalesce(lag(amount_spent IGNORE NULLS) OVER w, 0) AS amount_delta
    FROM (FROM totals_changes
          QUALIFY row_number() OVER (PARTITION BY customer_id, batch_no ORDER BY orders_placed DESC,
                                     products_purchased DESC, amount_spent DESC NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY customer_id ORDER BY batch_no))"""


def totals_retract_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the additive totals of all batches, then retract the middle batch."""
    orders = archive.order_docs(spark, data_dir)
    items = flatten(orders, [*TOTALS_INPUT_COLUMNS, "batch_no"])
    batches = sorted(
        row.batch_no for row in orders.select("batch_no").distinct().collect()
    )
    table = ReversibleTotals(spark, Scratch(spark, "retraction") / "table")
    table.load(items, batches)
    if batches:
        table.retract(items, batches[(len(batches) - 1) // 2])
    return table.read()


TOTALS_WITHOUT_MIDDLE_BATCH_SQL = f"""
SELECT customer_id, {sql.SUMMED_MEASURES} FROM {sql.BATCH_TOTALS}
WHERE batch_no <> {sql.MIDDLE_BATCH} GROUP BY ALL"""


def _copy_stored_totals(spark: SparkSession, data_dir: str) -> Table:
    table = Table(spark, Scratch(spark, "merge") / "table", FLOAT_TOTALS_DDL)
    table.overwrite(archive.stored_totals(spark, data_dir))
    return table
