"""Read, preview and reshape order documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertally.operators.flatten import (
    explode_item_fields,
    explode_items,
    flatten,
    flatten_outer,
    nest,
)
from ordertally.operators.views import preview, register_views
from ordertally.plans import sql_parts as sql
from ordertally.schemas import (
    KNOWN_SPELLINGS,
    ORDER_COLUMNS,
    ORDER_DDL,
    SINGLE_ITEM_ORDER_SCHEMA,
)
from ordertally.sources import archive
from ordertally.sources.json_orders import parse_lines, read_orders, write_orders
from ordertally.workspace import Scratch


def json_orders_read(
    spark: SparkSession, data_dir: str, view: str = "feed_orders"
) -> DataFrame:
    """Batch-read the feed directory with the declared schema and register it as ``view``."""
    orders = read_orders(spark, _restore_feed_folder(spark, data_dir), ORDER_DDL)
    return spark.table(register_views(orders, view).orders)


PARSED_ORDERS_SQL = (
    f"SELECT {sql.HEADER_COLUMNS}, line_items FROM {sql.FEED_LINES} WHERE NOT blank"
)


def json_orders_read_wrong_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with ``line_items`` typed as a struct. All rows are kept; arrays are lost."""
    return read_orders(
        spark, _restore_feed_folder(spark, data_dir), SINGLE_ITEM_ORDER_SCHEMA
    )


SINGLE_ITEM_ORDERS_SQL = f"""
SELECT {sql.HEADER_COLUMNS}, {sql.json_item_sql("(doc -> 'line_items')")} AS line_items
FROM {sql.FEED_LINES} WHERE NOT blank"""


def json_key_repair_read(
    spark: SparkSession, data_dir: str, spellings: Sequence[str] = KNOWN_SPELLINGS
) -> DataFrame:
    """Parse the feed into a typed table, accepting any of ``spellings`` as the items key."""
    parsed_lines = parse_lines(archive.order_feed(spark, data_dir), spellings)
    documents = parsed_lines.filter(col("line_kind") == "document")
    orders = documents.select("line_id", *ORDER_COLUMNS, "items_key")
    return Scratch(spark, "repaired").store(orders)


REPAIRED_ORDERS_SQL = f"""
SELECT line_id, {sql.HEADER_COLUMNS}, line_items, items_key FROM {sql.REPAIRED_LINES}
WHERE doc IS NOT NULL"""


def orders_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten arbitrary order documents. Use `print_preview` to print them untruncated."""
    return preview(archive.order_docs(spark, data_dir))


def order_lines_as_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders to one row per item, with the order's fields and the item as a struct."""
    return explode_items(archive.order_docs(spark, data_dir))


EXPLODED_ITEMS_SQL = f"SELECT {sql.HEADER_COLUMNS}, item AS lines FROM {sql.DOC_ITEMS}"


def order_lines_with_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders to one row per item, with the item as both top-level columns and a struct."""
    return explode_item_fields(archive.order_docs(spark, data_dir))


EXPLODED_ITEM_FIELDS_SQL = (
    f"SELECT {sql.HEADER_COLUMNS}, item.*, item AS lines FROM {sql.DOC_ITEMS}"
)


def order_item_fields_view(
    spark: SparkSession, data_dir: str, view: str = "archived_orders"
) -> DataFrame:
    """Query ``<view>_items``, which uses the source field names and includes the customer name."""
    views = register_views(archive.order_docs(spark, data_dir), view)
    return spark.sql(f"SELECT * FROM {views.items}")


ITEM_VIEW_SQL = f"""
SELECT {sql.HEADER_COLUMNS}, item.* EXCLUDE (order_item_product_price), item.order_item_product_price
FROM {sql.DOC_ITEMS}"""


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten orders into the ten-column item rows used to compute all totals."""
    return flatten(archive.order_docs(spark, data_dir))


FLAT_ITEMS_SQL = f"SELECT {sql.FLAT_COLUMNS} FROM {sql.DOC_ITEMS}"


def flatten_keep_empty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten orders into item rows with their array position, keeping one row per empty order."""
    return flatten_outer(archive.order_docs(spark, data_dir))


FLAT_ITEMS_AND_EMPTY_ORDERS_SQL = f"""
SELECT {sql.FLAT_COLUMNS}, item_position::INTEGER AS item_position
FROM {sql.EXPLODED_ITEMS_TEMPLATE.format(documents='''(
    SELECT * REPLACE ([line_items[item_position + 1]] AS line_items)
    FROM (SELECT *, unnest(range(len(line_items))) AS item_position FROM order_docs)
)''')}
UNION ALL BY NAME
SELECT order_id, customer_id, city, state, pincode FROM order_docs
WHERE coalesce(len(line_items), 0) = 0"""


def nest_flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat feed as nested JSON in the streaming jobs' input format and read it back."""
    documents = nest(archive.flat_lines(spark, data_dir))
    return write_orders(documents, Scratch(spark, "nested") / "orders")


NESTED_ORDERS_SQL = """
SELECT order_id, customer_id, city, state, pincode,
       list(struct_pack(order_item_id := item_id, order_item_product_id := product_id,
                        order_item_quantity := quantity, order_item_product_price := price,
                        order_item_subtotal := subtotal)
            ORDER BY item_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
                     price NULLS FIRST, subtotal NULLS FIRST) AS line_items
FROM flat_lines GROUP BY ALL"""


def _restore_feed_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines unchanged to a directory of JSON Lines files and return its path."""
    feed_dir = Scratch(spark, "feed") / "orders"
    archive.order_feed(spark, data_dir).select("raw_line").write.text(feed_dir)
    return feed_dir
