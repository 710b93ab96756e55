"""Totals by postal code, city and state, and overall.

A plain ROLLUP with two distinct counts would copy each document twelve times before its shuffle.
Instead, the locations of each order and each buyer are sorted. An id is counted only at its first
location within an area, which makes the distinct counts additive across rollup levels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lag, lit, posexplode, struct, when

from ordertally.functions.items import document_amount, non_null_count, has_items

# The level at depth n groups by the first n of these columns.
LOCATION_COLUMNS = ("state", "city", "pincode")
ROLLUP_LEVELS = ("all", *LOCATION_COLUMNS)

_DISTINCT_COUNT_COLUMNS = ("order_id", "customer_id")


def totals_by_location(orders: DataFrame) -> DataFrame:
    """Compute exact totals and distinct buyer counts at every rollup level.

    ``area_level`` distinguishes a null in the data from a column that the level doesn't group by.
    """
    depth = col("depth")
    area_keys = [
        when(depth > index, col(name)).alias(name)
        for index, name in enumerate(LOCATION_COLUMNS)
    ]
    new_id_count = when(col("new_from") <= depth, col("ids"))

    def sum_measure(measure: Column, id_column: str) -> Column:
        return F.sum(
            when(col("kind") == _DISTINCT_COUNT_COLUMNS.index(id_column), measure)
        )

    return (
        _count_ids_by_location(orders)
        .select("*", posexplode(lit(list(ROLLUP_LEVELS))).alias("depth", "area_level"))
        .groupBy("area_level", *area_keys)
        .agg(
            sum_measure(new_id_count, id_column="order_id").alias("orders_placed"),
            sum_measure(col("products"), id_column="order_id").alias(
                "products_purchased"
            ),
            sum_measure(col("amount"), id_column="order_id").alias("amount_spent"),
            sum_measure(new_id_count, id_column="customer_id").alias("buyers"),
        )
    )


def _count_ids_by_location(orders: DataFrame) -> DataFrame:
    """Count ids and sum measures by location, id ``kind`` and ``new_from``.

    ``new_from`` is the minimum rollup depth at which a location is the id's first in its area.
    """
    sums = [F.sum(name).alias(name) for name in ("products", "amount")]
    documents = orders.filter(has_items()).withColumns(
        {"products": non_null_count("order_item_id"), "amount": document_amount()}
    )
    id_locations = (
        documents.select(
            "*", posexplode(array(*_DISTINCT_COUNT_COLUMNS)).alias("kind", "id")
        )
        .groupBy("id", "kind", *LOCATION_COLUMNS)
        .agg(*sums)
    )
    # Each window partition has one row per location, regardless of the id's document count.
    prev_location = lag(struct(*LOCATION_COLUMNS)).over(
        Window.partitionBy("id", "kind").orderBy(*LOCATION_COLUMNS)
    )
    min_depth = when(col("before").isNull(), 0)
    for depth, name in enumerate(LOCATION_COLUMNS, 1):
        min_depth = min_depth.when(~col(name).eqNullSafe(col("before")[name]), depth)
    return (
        id_locations.withColumn("before", prev_location)
        .groupBy(*LOCATION_COLUMNS, "kind", min_depth.alias("new_from"))
        .agg(count("id").alias("ids"), *sums)
    )
