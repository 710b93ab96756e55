"""Explicit schema definitions. The library never infers a schema from the data."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The wire format of the order feed: field names and types as the producers write them.
HEADER_TYPES = {
    "order_id": LongType(),
    "customer_id": LongType(),
    "customer_fname": StringType(),
    "customer_lname": StringType(),
    "city": StringType(),
    "state": StringType(),
    "pincode": LongType(),
}
ITEM_TYPES = {
    "order_item_id": LongType(),
    "order_item_product_id": LongType(),
    "order_item_quantity": LongType(),
    "order_item_product_price": FloatType(),
    "order_item_subtotal": FloatType(),
}

# The JSON key of the item array, and the misspelling that some producers use.
ITEMS_KEY = "line_items"
MISSPELLED_ITEMS_KEY = "line_iems"
KNOWN_SPELLINGS = (ITEMS_KEY, MISSPELLED_ITEMS_KEY)

# Maps each flattened item column to its nested source field.
FLAT_ITEM_FIELDS = {
    "item_id": "order_item_id",
    "product_id": "order_item_product_id",
    "quantity": "order_item_quantity",
    "price": "order_item_product_price",
    "subtotal": "order_item_subtotal",
}

HEADER_COLUMNS = tuple(HEADER_TYPES)
ITEM_COLUMNS = tuple(ITEM_TYPES)
ORDER_COLUMNS = (*HEADER_COLUMNS, ITEMS_KEY)
FLAT_HEADER_COLUMNS = ("order_id", "customer_id", "city", "state", "pincode")
FLAT_COLUMNS = (*FLAT_HEADER_COLUMNS, *FLAT_ITEM_FIELDS)


def _build_struct_type(field_types: dict) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


HEADER_SCHEMA = _build_struct_type(HEADER_TYPES)
ITEM_SCHEMA = _build_struct_type(ITEM_TYPES)
ORDER_SCHEMA = _build_struct_type({**HEADER_TYPES, ITEMS_KEY: ArrayType(ITEM_SCHEMA)})

# The order schema as a DDL string.
ORDER_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ORDER_SCHEMA
)

# An order with a single item struct instead of an array. Using it on the regular feed is a common
# schema mismatch: the read succeeds and the items are silently null.
SINGLE_ITEM_ORDER_SCHEMA = _build_struct_type({**HEADER_TYPES, ITEMS_KEY: ITEM_SCHEMA})

FLAT_SCHEMA = _build_struct_type(
    {name: HEADER_TYPES[name] for name in FLAT_HEADER_COLUMNS}
    | {name: ITEM_TYPES[field] for name, field in FLAT_ITEM_FIELDS.items()}
)

MEASURE_COLUMNS = ("orders_placed", "products_purchased", "amount_spent")
ITEM_MEASURES_DDL = "products_purchased bigint, amount_spent double"
MEASURES_DDL = f"orders_placed bigint, {ITEM_MEASURES_DDL}"
TOTALS_DDL = f"customer_id bigint, {MEASURES_DDL}"

# The existing schema of the result table, which narrows the amount to a float.
FLOAT_TOTALS_DDL = "customer_id bigint, orders_placed bigint, products_purchased bigint, amount_spent float"


def order_schema_for(columns: Collection[str]) -> StructType:
    """Prune the order schema to the fields needed for the given flattened columns."""
    item_fields = [field for name, field in FLAT_ITEM_FIELDS.items() if name in columns]
    item_schema = _build_struct_type(
        {field: ITEM_TYPES[field] for field in item_fields}
    )
    header_types = {
        name: data_type for name, data_type in HEADER_TYPES.items() if name in columns
    }
    return _build_struct_type({**header_types, ITEMS_KEY: ArrayType(item_schema)})


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
