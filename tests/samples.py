"""Builders for sample orders. All names and addresses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertally.schemas import ORDER_COLUMNS, as_schema
from ordertally.sources.archive import DOCUMENTS_SCHEMA

NAN, INFINITY = float("nan"), float("inf")


def at(**offset: float) -> datetime:
    """Return a timestamp offset from the start of the feed, e.g. ``at(days=2, hours=5)``."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(**offset)


def item(
    item_id: int | None,
    subtotal: float | None = 10.0,
    product_id: int | None = 7,
    **overrides,
):
    """Build a line item. ``quantity`` defaults to 1 and ``price`` to the subtotal."""
    return {
        "order_item_id": item_id,
        "order_item_product_id": product_id,
        "order_item_quantity": overrides.get("quantity", 1),
        "order_item_product_price": overrides.get("price", subtotal),
        "order_item_subtotal": subtotal,
    }


def order(
    order_id: int | None, customer_id: int | None, *items: dict | None, **overrides
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "customer_fname": "Ada",
        "customer_lname": f"Number {customer_id}",
        "city": "Elmford",
        "state": "QA",
        "pincode": 725,
        "line_items": list(items),
        "batch_no": 0,
        "written_at": at(),
    } | overrides


def line(document: dict, items_key: str = "line_items", **extra) -> str:
    """Serialize an order as one line of the JSON feed."""
    fields = {name: document[name] for name in ORDER_COLUMNS}
    fields[items_key] = fields.pop("line_items")
    return json.dumps(fields | extra)


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    spark_schema = as_schema(schema)
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def documents(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_df(spark, orders, DOCUMENTS_SCHEMA)
