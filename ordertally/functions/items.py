"""Per-order metrics computed on the ``line_items`` array without exploding it.

Each expression references a single item field, so a Parquet scan can prune the other four.
"""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_compact, array_size, coalesce, lit


def element_count() -> Column:
    """Return the size of ``line_items``, including null elements, or 0 for a null array."""
    return coalesce(array_size("line_items.order_item_id"), lit(0))


def has_items() -> Column:
    return element_count() > 0


def non_null_count(field: str) -> Column:
    """Count the line items in which ``field`` is not null."""
    return coalesce(array_size(array_compact(f"line_items.{field}")), lit(0))


def document_amount() -> Column:
    """Return the sum of the non-null subtotals in double precision, or null if there are none."""
    return aggregate(
        "line_items.order_item_subtotal",
        lit(None).cast("double"),
        lambda total, subtotal: coalesce(total + subtotal, total, subtotal),
    )
