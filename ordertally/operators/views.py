"""Temporary SQL views and console previews of orders."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ordertally.schemas import (
    FLAT_HEADER_COLUMNS,
    FLAT_ITEM_FIELDS,
    HEADER_COLUMNS,
    ITEMS_KEY,
    ORDER_COLUMNS,
)

# Item fields in source order: producers write the subtotal before the price.
_SOURCE_ITEM_FIELDS = (
    "order_item_id",
    "order_item_product_id",
    "order_item_quantity",
    "order_item_subtotal",
    "order_item_product_price",
)


class OrderViews(NamedTuple):
    """Names of three temporary views, each derived from the previous one."""

    orders: str
    items: str
    flat: str


def register_views(orders: DataFrame, name: str = "orders") -> OrderViews:
    """Register temporary views over a batch or streaming DataFrame of orders.

    ``<name>`` contains the documents, ``<name>_items`` has one row per item with the source field
    names, and ``<name>_flat`` has the ten-column item rows used to compute totals.
    """
    views = OrderViews(name, f"{name}_items", f"{name}_flat")
    item_columns = [
        *HEADER_COLUMNS,
        *(f"element.{field}" for field in _SOURCE_ITEM_FIELDS),
    ]
    aliased_fields = [
        f"{field} AS {alias}" for alias, field in FLAT_ITEM_FIELDS.items()
    ]

    orders.select(*ORDER_COLUMNS).createOrReplaceTempView(views.orders)
    orders.sparkSession.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {views.items} AS
        SELECT {", ".join(item_columns)}
        FROM {views.orders} LATERAL VIEW explode({ITEMS_KEY}) elements AS element""")
    orders.sparkSession.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {views.flat} AS
        SELECT {", ".join([*FLAT_HEADER_COLUMNS, *aliased_fields])} FROM {views.items}"""
    )
    return views


def preview(orders: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary documents. Spark stops scanning at the limit."""
    if orders.isStreaming:
        raise ValueError(
            "a stream can't be previewed; open the same folder with read_orders"
        )
    return orders.select(*ORDER_COLUMNS).limit(num_rows)


def print_preview(orders: DataFrame, num_rows: int = 10) -> None:
    """Print the result of `preview` as a table without truncating values."""
    preview(orders, num_rows).show(num_rows, truncate=False)
