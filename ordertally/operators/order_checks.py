"""Data quality checks on typed orders that validate the assumptions behind the totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_multiply,
    try_subtract,
    when,
)

from ordertally.functions.items import document_amount, has_items
from ordertally.functions.money import cents, finite_or_null
from ordertally.operators.flatten import flatten
from ordertally.operators.joins import join_lookup
from ordertally.workspace import Scratch


def rule_violations(orders: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Return the items that would distort the totals, each with the first rule it violates."""
    quantity = col("quantity")
    price = col("price")
    subtotal = col("subtotal")
    exact_diff = try_subtract(cents(subtotal), try_multiply(quantity, cents(price)))
    # Fall back to double precision when the amount in cents overflows a bigint.
    approx_diff = (subtotal.cast("double") - quantity * price.cast("double")) * 100
    diff_cents = F.abs(coalesce(exact_diff.cast("double"), approx_diff))
    reason = (
        when(col("item_id").isNull(), "missing_id")
        .when(
            finite_or_null(price).isNull() | finite_or_null(subtotal).isNull(),
            "missing_amount",
        )
        .when(quantity.isNull() | (quantity < 1), "bad_quantity")
        .when(diff_cents > tolerance_cents, "subtotal_mismatch")
    )
    items = flatten(
        orders, ["order_id", "customer_id", "item_id", "quantity", "price", "subtotal"]
    )
    return items.withColumn("reason", reason).filter(col("reason").isNotNull())


def id_conflicts(orders: DataFrame) -> DataFrame:
    """Find order ids shared by multiple customers and item ids shared by multiple orders."""
    order_conflicts = _find_shared_ids(orders, "order", "order_id", owner="customer_id")
    item_conflicts = _find_shared_ids(
        flatten(orders, ["item_id", "order_id"]), "item", "item_id", "order_id"
    )
    return order_conflicts.union(item_conflicts)


def _find_shared_ids(
    rows: DataFrame, id_kind: str, id_column: str, owner: str
) -> DataFrame:
    owner_stats = (
        rows.filter(col(id_column).isNotNull())
        .groupBy(col(id_column).alias("id_value"))
        .agg(
            count_distinct(owner).alias("owner_count"),
            F.min(owner).alias("lowest_owner"),
            F.max(owner).alias("highest_owner"),
            count("*").alias("occurrences"),
        )
    )
    return owner_stats.filter(col("owner_count") > 1).select(
        lit(id_kind).alias("id_kind"), "*"
    )


def additive_overcounts(orders: DataFrame) -> DataFrame:
    """Find customers whose orders span batches and are overcounted by summing per-batch counts."""
    return (
        orders.filter(col("order_id").isNotNull() & has_items())
        .groupBy("customer_id", "order_id")
        .agg(count_distinct("batch_no").alias("batches"))
        .groupBy("customer_id")
        .agg(
            F.sum("batches").alias("additive_orders"),
            count("*").alias("true_orders"),
            F.sum(col("batches") - 1).alias("overcount"),
            count_if(col("batches") > 1).alias("spanning_orders"),
        )
        .filter(col("overcount") > 0)
    )


def lateness_by_batch(orders: DataFrame) -> DataFrame:
    """Count late documents per batch: those older than the high-water mark of earlier batches.

    These are the documents that a zero-delay watermark would drop. Documents are pre-aggregated
    by batch and timestamp; only one row per batch passes through the unpartitioned window.
    """
    preceding_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = Scratch(orders.sparkSession, "high_marks").store(
        orders.groupBy("batch_no")
        .agg(F.max("written_at").alias("newest"))
        .select("batch_no", F.max("newest").over(preceding_window).alias("high_mark"))
    )
    totals_by_timestamp = orders.groupBy("batch_no", "written_at").agg(
        count("*").alias("documents"), F.sum(document_amount()).alias("amount")
    )
    is_late = col("written_at") < col("high_mark")
    lateness_seconds = expr(
        "(unix_micros(high_mark) - unix_micros(written_at)) div 1000000"
    )
    return (
        join_lookup(totals_by_timestamp, watermarks, ["batch_no"], watermarks.count())
        .groupBy("batch_no", "high_mark")
        .agg(
            F.sum("documents").alias("document_count"),
            F.sum(when(is_late, col("documents")).otherwise(0)).alias("late_documents"),
            F.max(when(is_late, lateness_seconds)).alias("max_lateness_seconds"),
            F.sum(when(is_late, col("amount"))).alias("late_amount"),
        )
    )
