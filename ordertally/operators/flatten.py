"""Convert between nested order documents and item rows. Flattening supports batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    posexplode_outer,
    sort_array,
    struct,
)

from ordertally.schemas import (
    FLAT_COLUMNS,
    FLAT_HEADER_COLUMNS,
    FLAT_ITEM_FIELDS,
    HEADER_COLUMNS,
    ITEM_COLUMNS,
    ITEMS_KEY,
)


def explode_items(orders: DataFrame) -> DataFrame:
    """Return one row per item with the order fields and the item struct as ``lines``."""
    return orders.select(*HEADER_COLUMNS, explode(ITEMS_KEY).alias("lines"))


def explode_item_fields(orders: DataFrame) -> DataFrame:
    """Return one row per item with the order fields, item fields and item struct as ``lines``."""
    fields = [col("lines")[name].alias(name) for name in ITEM_COLUMNS]
    return explode_items(orders).select(*HEADER_COLUMNS, *fields, "lines")


def flatten(orders: DataFrame, columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """Return one flat row per element of ``line_items``; a null or empty array produces no rows.

    ``columns`` may name any column of ``orders`` and any flat item column. Request only those you
    need: Spark doesn't prune nested fields below an explode, so this function projects them from
    the array first, which lets a Parquet scan skip the rest.
    """
    if FLAT_ITEM_FIELDS.keys() <= set(columns):
        exploded = orders.withColumn("item", explode(ITEMS_KEY))
        return exploded.withColumns(_flat_fields("item")).select(*columns)
    item_columns = [name for name in columns if name in FLAT_ITEM_FIELDS] or ["item_id"]
    order_columns = [name for name in columns if name not in FLAT_ITEM_FIELDS]
    arrays = [
        col(ITEMS_KEY)[FLAT_ITEM_FIELDS[name]].alias(name) for name in item_columns
    ]
    return (
        orders.select(*order_columns, *arrays)
        .select(*order_columns, inline(arrays_zip(*item_columns)))
        .select(*columns)
    )


def prune_order_columns(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prune orders to the fields that ``flatten(orders, columns)`` reads, keeping them nested."""
    fields = [field for name, field in FLAT_ITEM_FIELDS.items() if name in columns]
    projection = [name for name in columns if name not in FLAT_ITEM_FIELDS]
    if len(fields) == len(FLAT_ITEM_FIELDS):
        projection.append(ITEMS_KEY)
    elif fields:
        arrays = [col(ITEMS_KEY)[field].alias(field) for field in fields]
        projection.append(arrays_zip(*arrays).alias(ITEMS_KEY))
    return orders.select(*projection)


def flatten_outer(orders: DataFrame) -> DataFrame:
    """Like `flatten`, but an order without items keeps one row, with a null ``item_position``."""
    exploded = orders.select(
        *FLAT_HEADER_COLUMNS, posexplode_outer(ITEMS_KEY).alias("item_position", "item")
    )
    return exploded.withColumns(_flat_fields("item")).select(
        *FLAT_COLUMNS, "item_position"
    )


def nest(items: DataFrame) -> DataFrame:
    """Invert `flatten`: return one document per distinct order header, with its items sorted.

    Each group is collected into one output row, so an order must fit in a row, as in any feed.
    """
    item = struct(*(col(name).alias(field) for name, field in FLAT_ITEM_FIELDS.items()))
    sorted_items = sort_array(collect_list(item))
    return items.groupBy(*FLAT_HEADER_COLUMNS).agg(sorted_items.alias(ITEMS_KEY))


def _flat_fields(item_column: str) -> dict[str, Column]:
    return {name: col(item_column)[field] for name, field in FLAT_ITEM_FIELDS.items()}
