"""Jobs that upsert the current state of each order and customer from a stream of documents.

The latest version is determined by ``written_at`` with deterministic tie-breakers, never by arrival
order, so late, duplicate and out-of-order documents all converge to the same table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from ordertally.operators.joins import broadcast_if_small
from ordertally.schemas import HEADER_TYPES, ITEM_COLUMNS, ITEM_TYPES
from ordertally.streaming.runner import Job, JobConfig, start_job
from ordertally.tables import KeyedTable, MergeRule
from ordertally.workspace import cached

PROFILE_FIELDS = ("customer_fname", "customer_lname", "city", "state", "pincode")

# To mitigate skew, orders with more documents than this in a batch are deduplicated by item across
# all tasks before being grouped by order. Other documents are shuffled once, without exploding.
LARGE_ORDER_THRESHOLD = 32

# Tie-breakers for item versions with the same timestamp, in priority order.
_ITEM_TIE_BREAKS = (
    "order_item_subtotal",
    "order_item_quantity",
    "order_item_product_price",
    "order_item_product_id",
)

# After sorting, an item's versions are adjacent and the latest comes last.
_LATEST_ITEMS_EXPR = """transform(
    array(sort_array(flatten(collect_list(_items)))),
    sorted -> filter(
        sorted, (item, place) -> NOT item.order_item_id <=> get(sorted, place + 1).order_item_id
    )
)[0]"""

_DECLARED_FIELDS = ", ".join(f"item.{field} AS {field}" for field in ITEM_COLUMNS)
_LINE_ITEMS_EXPR = (
    f"transform(_items, item -> struct({_DECLARED_FIELDS})) AS line_items"
)


def keep_customer_profiles(orders: DataFrame, config: JobConfig) -> Job:
    """Maintain each customer's name and address, taking all fields from their latest document."""
    profile_ddl = ", ".join(
        f"{field} {HEADER_TYPES[field].simpleString()}" for field in PROFILE_FIELDS
    )
    table = KeyedTable.planned(
        orders.sparkSession,
        config.table_dir,
        f"customer_id bigint, {profile_ddl}, first_seen timestamp, last_seen timestamp, _order bigint",
        MergeRule.greatest(
            ["customer_id"],
            ranking=["last_seen", "_order", *PROFILE_FIELDS],
            overrides={"first_seen": "min(first_seen)"},
        ),
        name=config.name,
    )
    stream = orders.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        *PROFILE_FIELDS,
        col("written_at").alias("first_seen"),
        col("written_at").alias("last_seen"),
        col("order_id").alias("_order"),
    )
    return start_job("profiles", stream, table.merge, {"profiles": table}, config)


def keep_current_orders(orders: DataFrame, config: JobConfig) -> Job:
    """Maintain one row per order, merging its split, duplicate and corrected documents by item.

    The latest version of each item is stored with a ``written_at`` that is hidden from readers.
    Items omitted from a newer document are retained.
    """
    tie_break_ddl = ", ".join(
        f"{key}: {ITEM_TYPES[key].simpleString()}" for key in _ITEM_TIE_BREAKS
    )
    table = KeyedTable.planned(
        orders.sparkSession,
        config.table_dir,
        "order_id bigint, customer_id bigint, "
        f"_items array<struct<order_item_id: bigint, written_at: timestamp, {tie_break_ddl}>>, "
        "document_count bigint, updated_at timestamp, _customer_at timestamp",
        MergeRule.greatest(
            ["order_id"],
            ranking=["_customer_at", "customer_id"],
            overrides={
                "_items": _LATEST_ITEMS_EXPR,
                "document_count": "sum(document_count)",
                "updated_at": "max(updated_at)",
            },
        ),
        shown=[
            "order_id",
            "customer_id",
            _LINE_ITEMS_EXPR,
            "document_count",
            "updated_at",
        ],
        name=config.name,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("order_id").count()
        with cached(
            counts.filter(col("count") > LARGE_ORDER_THRESHOLD).select("order_id")
        ) as hot_keys:
            hot_keys = broadcast_if_small(hot_keys)
            regular_rows = _documents_to_rows(
                batch_df.join(hot_keys, "order_id", "left_anti")
            )
            deduplicated_rows = _deduplicate_items(
                batch_df.join(hot_keys, "order_id", "left_semi")
            )
            updates = regular_rows.union(
                deduplicated_rows.select(*regular_rows.columns)
            )
            # Few rows in a partition share an order, so map-side aggregation would not help.
            table.merge(updates.repartition("order_id"), batch_id)

    stream = orders.filter(col("order_id").isNotNull()).select(
        "order_id", "customer_id", "written_at", "line_items"
    )
    return start_job("current-orders", stream, write_batch, {"orders": table}, config)


def _documents_to_rows(documents: DataFrame) -> DataFrame:
    """Convert each document to a table row. The merge then selects the latest item versions."""
    versions = transform(
        F.filter("line_items", lambda item: item["order_item_id"].isNotNull()),
        lambda item: struct(
            item["order_item_id"].alias("order_item_id"),
            "written_at",
            *(item[field].alias(field) for field in _ITEM_TIE_BREAKS),
        ),
    )
    return documents.select(
        "order_id",
        "customer_id",
        versions.alias("_items"),
        lit(1).alias("document_count"),
        col("written_at").alias("updated_at"),
        when(col("customer_id").isNotNull(), col("written_at")).alias("_customer_at"),
    )


def _deduplicate_items(documents: DataFrame) -> DataFrame:
    """Return one row per order and item, removing duplicates before items are grouped by order."""
    version = struct("written_at", *(f"item.{field}" for field in _ITEM_TIE_BREAKS))
    # Take document-level fields only from each document's first exploded row.
    is_first = zeroifnull("place") == 0
    has_customer = is_first & col("customer_id").isNotNull()
    latest_customer = F.max(when(has_customer, struct("written_at", "customer_id")))
    version_array = array(struct("order_item_id", "version.*"))
    return (
        documents.select("*", posexplode_outer("line_items").alias("place", "item"))
        .groupBy("order_id", "item.order_item_id")
        .agg(
            F.max(version).alias("version"),
            latest_customer["customer_id"].alias("customer_id"),
            latest_customer["written_at"].alias("_customer_at"),
            count_if(is_first).alias("document_count"),
            F.max("written_at").alias("updated_at"),
        )
        .withColumn("_items", when(col("order_item_id").isNotNull(), version_array))
    )
