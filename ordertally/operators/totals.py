"""The three measures that every job reports, aggregated by different grouping keys.

- ``orders_placed``: count of distinct non-null order ids.
- ``products_purchased``: count of items with a non-null id. This counts line items, not units.
- ``amount_spent``: double-precision sum of subtotals; null if there are no non-null subtotals.

Null keys form their own group. Spark computes distinct counts by shuffling on (key, value) first
and then shuffling the partial counts on the key, so a skewed customer is spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_distinct,
    desc,
    percentile_approx,
    row_number,
)

from ordertally.functions.items import document_amount, non_null_count, has_items
from ordertally.functions.money import cents, finite_or_null
from ordertally.schemas import ITEMS_KEY

BY_CUSTOMER = ("customer_id",)
BY_ORDER = ("customer_id", "order_id")

# Flattened columns required to compute customer totals.
TOTALS_INPUT_COLUMNS = ("customer_id", "order_id", "item_id", "subtotal")

# Relative standard error of approximate distinct counts.
APPROX_COUNT_RSD = 0.05


def item_measures() -> list[Column]:
    """Return aggregate expressions for the two additive measures over flat item rows."""
    return [
        F.count("item_id").alias("products_purchased"),
        F.sum("subtotal").alias("amount_spent"),
    ]


def item_contributions() -> list[Column]:
    """Return expressions for one flat item row's contribution to `item_measures`."""
    return [
        col("item_id").isNotNull().cast("bigint").alias("products_purchased"),
        col("subtotal").cast("double").alias("amount_spent"),
    ]


def document_contributions() -> list[Column]:
    """Return expressions for one nested document's total contribution to `item_measures`."""
    return [
        non_null_count("order_item_id").cast("bigint").alias("products_purchased"),
        document_amount().alias("amount_spent"),
    ]


def select_contributions(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the measure contributions per flat item row or non-empty document."""
    if ITEMS_KEY in df.columns:
        return df.filter(has_items()).select(*columns, *document_contributions())
    return df.select(*columns, *item_contributions())


def exact_totals(
    items: DataFrame, keys: Sequence[str] = BY_CUSTOMER, *aggs: Column
) -> DataFrame:
    """Compute exact totals and any additional ``aggs`` per key for a table or micro-batch."""
    orders_placed = count_distinct("order_id").alias("orders_placed")
    return items.groupBy(*keys).agg(orders_placed, *item_measures(), *aggs)


def approx_totals(
    items: DataFrame, keys: Sequence[str] = BY_CUSTOMER, rsd: float = APPROX_COUNT_RSD
) -> DataFrame:
    """Compute totals with an approximate (HyperLogLog++) order count.

    Suitable for streaming, as it needs one shuffle and fixed-size state per key.
    """
    orders_placed = approx_count_distinct("order_id", rsd).alias("orders_placed")
    return items.groupBy(*keys).agg(orders_placed, *item_measures())


def totals_in_cents(items: DataFrame) -> DataFrame:
    """Compute customer totals, deriving the amount from the exact integer sum ``cents_spent``."""
    cents_spent = F.sum(cents(col("subtotal"))).alias("cents_spent")
    totals = exact_totals(items, BY_CUSTOMER, cents_spent)
    return totals.withColumn("amount_spent", col("cents_spent") / 100)


def totals_by_product(items: DataFrame) -> DataFrame:
    """Compute exact totals per product, including distinct buyers and units sold."""
    buyers = count_distinct("customer_id").alias("buyers")
    return exact_totals(items, ["product_id"], buyers, F.sum("quantity").alias("units"))


def best_sellers_by_state(items: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products per state by units sold, breaking ties by lowest id.

    Spark applies the rank limit within each task before the shuffle, so no single partition has
    to hold all of a large state's products.
    """
    sales = (
        items.filter(col("product_id").isNotNull() & (col("quantity") > 0))
        .groupBy("state", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("amount_spent"))
    )
    rank_window = Window.partitionBy("state").orderBy(desc("units"), "product_id")
    rank = row_number().over(rank_window).alias("units_rank")
    ranked = sales.select("state", rank, "product_id", "units", "amount_spent")
    return ranked.filter(col("units_rank") <= count)


def order_value_percentiles(
    items: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate order value percentiles per state, using mergeable sketches to avoid a sort.

    Each ``p<percentile>`` is an actual order value whose rank error is at most ``relative_error``
    times the state's ``order_count``.
    """
    order_values = (
        items.filter(
            col("order_id").isNotNull() & finite_or_null(col("subtotal")).isNotNull()
        )
        .groupBy("state", "order_id")
        .agg(F.sum("subtotal").alias("value"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("value", probabilities, round(1 / relative_error))
    return order_values.groupBy("state").agg(
        F.count("*").alias("order_count"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
