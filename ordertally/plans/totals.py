"""Batch aggregations over the archived orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertally.functions.money import cents
from ordertally.operators import totals
from ordertally.operators.flatten import flatten
from ordertally.operators.locations import totals_by_location
from ordertally.operators.totals import TOTALS_INPUT_COLUMNS
from ordertally.plans import sql_parts as sql
from ordertally.schemas import FLOAT_TOTALS_DDL
from ordertally.sources import archive
from ordertally.tables import Table
from ordertally.workspace import Scratch


def customer_totals_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, items and spending per customer, the baseline streaming jobs must match."""
    return totals.exact_totals(
        flatten(archive.order_docs(spark, data_dir), TOTALS_INPUT_COLUMNS)
    )


CUSTOMER_TOTALS_SQL = (
    f"SELECT customer_id, {sql.MEASURES} FROM {sql.DOC_ITEMS} GROUP BY ALL"
)


def customer_totals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals with an approximate order count, using fixed memory per customer."""
    return totals.approx_totals(
        flatten(archive.order_docs(spark, data_dir), TOTALS_INPUT_COLUMNS)
    )


def result_table_float_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each customer's rounding error, in cents, from storing the amount as a float."""
    items = flatten(archive.order_docs(spark, data_dir), TOTALS_INPUT_COLUMNS)
    schema = f"{FLOAT_TOTALS_DDL}, cents_spent bigint"
    table = Table(spark, Scratch(spark, "drift") / "table", schema)
    table.overwrite(totals.totals_in_cents(items))
    drift = cents(col("amount_spent")) - col("cents_spent")
    return table.read().withColumn("drift_cents", drift)


FLOAT_DRIFT_SQL = f"""
SELECT customer_id, orders_placed, products_purchased, (cents_spent / 100)::FLOAT AS amount_spent,
       cents_spent, {sql.cents("(cents_spent / 100)::FLOAT")} - cents_spent AS drift_cents
FROM (SELECT customer_id, {sql.MEASURES}, sum({sql.cents("subtotal")})::BIGINT AS cents_spent
      FROM {sql.DOC_ITEMS} GROUP BY ALL)"""


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals per product, including distinct buyers and units sold."""
    columns = [*TOTALS_INPUT_COLUMNS, "product_id", "quantity"]
    return totals.totals_by_product(
        flatten(archive.order_docs(spark, data_dir), columns)
    )


PRODUCT_TOTALS_SQL = f"""
SELECT product_id, {sql.MEASURES}, count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS units
FROM {sql.DOC_ITEMS} GROUP BY ALL"""


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact totals by postal code, city and state, with a grand total."""
    return totals_by_location(archive.order_docs(spark, data_dir))


LOCATION_TOTALS_SQL = f"""
SELECT CASE grouping(state, city, pincode) WHEN 0 THEN 'pincode' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' ELSE 'all' END AS area_level,
       state, city, pincode, {sql.MEASURES}, count(DISTINCT customer_id) AS buyers
FROM {sql.DOC_ITEMS} GROUP BY ROLLUP (state, city, pincode) HAVING count(*) > 0"""


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in each state."""
    columns = ["state", "product_id", "quantity", "subtotal"]
    return totals.best_sellers_by_state(
        flatten(archive.order_docs(spark, data_dir), columns)
    )


BEST_SELLERS_SQL = f"""
SELECT state, row_number() OVER (PARTITION BY state ORDER BY units DESC, product_id)::INTEGER
           AS units_rank, product_id, units, amount_spent
FROM (SELECT state, product_id, sum(quantity)::BIGINT AS units,
             sum(subtotal::DOUBLE) AS amount_spent
      FROM {sql.DOC_ITEMS} WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL)
QUALIFY units_rank <= 10"""


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of order value per state."""
    columns = ["state", "order_id", "subtotal"]
    return totals.order_value_percentiles(
        flatten(archive.order_docs(spark, data_dir), columns)
    )


SORTED_ORDER_VALUES_SQL = f"""
SELECT state, list(value ORDER BY value) AS order_values
FROM (SELECT state, sum(subtotal::DOUBLE) AS value FROM {sql.DOC_ITEMS}
      WHERE order_id IS NOT NULL AND isfinite(subtotal) GROUP BY state, order_id)
GROUP BY ALL"""
