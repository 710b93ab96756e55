"""Stateless jobs that aggregate each micro-batch and merge it additively into a table.

They suit unbounded feeds, where state would grow indefinitely. Each takes a stream of flattened
item rows, creates its tables if they don't exist, and returns a started `Job`.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hll_sketch_agg, lit, zeroifnull

from ordertally.operators.totals import (
    BY_CUSTOMER,
    BY_ORDER,
    TOTALS_INPUT_COLUMNS,
    exact_totals,
    item_measures,
    item_contributions,
)
from ordertally.schemas import (
    FLAT_COLUMNS,
    FLAT_SCHEMA,
    FLOAT_TOTALS_DDL,
    ITEM_MEASURES_DDL,
    MEASURES_DDL,
    TOTALS_DDL,
)
from ordertally.streaming.runner import HISTORY_BATCH, Job, JobConfig, start_job
from ordertally.tables import KeyedTable, MergeRule, Table

logger = logging.getLogger(__name__)

# A sketch of 2^11 buckets takes at most 2 KB and has a relative standard error of 2.3%.
SKETCH_BITS = 11


def keep_added_totals(
    items: DataFrame,
    config: JobConfig,
    strict_nulls: bool = False,
    opening_totals: DataFrame | None = None,
) -> Job:
    """Maintain additive customer totals. An order that spans two batches is counted twice.

    The amount is exposed as a float but accumulated in a separate double column, because a large
    float would lose small increments to rounding. ``strict_nulls`` applies the null semantics of a
    plain SQL MERGE. To seed the table from an existing result table, pass that as
    ``opening_totals``; it is only read on the first start.
    """
    base_rule = MergeRule.adding(BY_CUSTOMER, strict_nulls=strict_nulls)
    rule = replace(
        base_rule, overrides={"amount_spent": base_rule.default.format("_amount")}
    )
    schema = f"{FLOAT_TOTALS_DDL}, _amount double"
    table = KeyedTable.planned(
        items.sparkSession, config.table_dir, schema, rule, name=config.name
    )

    def merge_totals(totals_df: DataFrame, batch_id: int) -> None:
        table.merge(totals_df.withColumnRenamed("amount_spent", "_amount"), batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_totals(exact_totals(batch_df), batch_id)

    load_history = (
        None
        if opening_totals is None
        else partial(merge_totals, opening_totals, HISTORY_BATCH)
    )
    stream = items.select(*TOTALS_INPUT_COLUMNS)
    tables = {"totals": table}
    return start_job(
        "added-totals", stream, write_batch, tables, config, load_history=load_history
    )


def _log_step(step: str, batch_id: int) -> None:
    logger.info("batch %d is %s", batch_id, step)


def keep_audited_totals(
    items: DataFrame, config: JobConfig, on_step: Callable[[str, int], None] = _log_step
) -> Job:
    """Maintain additive customer totals and an ``audit`` table with one row per committed batch.

    Audit metrics are computed from the committed table rather than the batch, so they reveal a
    lost or double-counted batch. This costs one scan of the totals table per batch.

    ``on_step(step, batch_id)`` is called when a batch is "written" and when it is "committed".
    """
    spark = items.sparkSession
    batch_range_aggs = {
        "first_batch": "min(first_batch)",
        "last_batch": "max(last_batch)",
    }
    totals_table = KeyedTable.planned(
        spark,
        config.subfolder("totals"),
        f"{TOTALS_DDL}, first_batch bigint, last_batch bigint",
        MergeRule.adding(BY_CUSTOMER, batch_range_aggs),
        name=config.name,
    )
    audit_table = Table.planned(
        spark,
        config.subfolder("audit"),
        "batch_id bigint, customers_inserted bigint, customers_updated bigint, "
        f"table_rows bigint, {MEASURES_DDL}",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id)
        with totals_table.merging(
            exact_totals(batch_df).withColumns(
                dict.fromkeys(batch_range_aggs, batch_id_col)
            ),
            batch_id,
        ):
            on_step("written", batch_id)
        on_step("committed", batch_id)
        is_inserted = col("first_batch") == batch_id_col
        metrics_df = totals_table.read().agg(
            batch_id_col.alias("batch_id"),
            count_if(is_inserted).alias("customers_inserted"),
            count_if(~is_inserted & (col("last_batch") == batch_id_col)).alias(
                "customers_updated"
            ),
            count("*").alias("table_rows"),
            zeroifnull(F.sum("orders_placed")).alias("orders_placed"),
            zeroifnull(F.sum("products_purchased")).alias("products_purchased"),
            F.sum("amount_spent").alias("amount_spent"),
        )
        audit_table.append(metrics_df, batch_id)

    tables = {"totals": totals_table, "audit": audit_table}
    return start_job(
        "audited-totals",
        items.select(*TOTALS_INPUT_COLUMNS),
        write_batch,
        tables,
        config,
    )


def keep_order_totals(items: DataFrame, config: JobConfig) -> Job:
    """Maintain totals per customer and order. Use `roll_up_orders` for exact order counts."""
    table = _build_sum_table(
        items.sparkSession, config.table_dir, BY_ORDER, config.name
    )
    stream = items.select(*BY_ORDER, *item_contributions())
    return start_job("order-totals", stream, table.merge, {"orders": table}, config)


def roll_up_orders(
    order_totals: DataFrame, keys: Sequence[str] = BY_CUSTOMER
) -> DataFrame:
    """Aggregate order totals by ``keys``. The input must have one row per key and order."""
    return order_totals.groupBy(*keys).agg(
        count("order_id").alias("orders_placed"),
        F.sum("products_purchased").alias("products_purchased"),
        F.sum("amount_spent").alias("amount_spent"),
    )


def keep_sketched_totals(items: DataFrame, config: JobConfig) -> Job:
    """Maintain additive customer totals, estimating order counts with HyperLogLog sketches.

    Each customer's sketches are merged by union, so an order spanning batches is counted once.
    """
    union_expr = "hll_union_agg(_orders)"
    sketch_aggs = {
        "_orders": union_expr,
        "orders_placed": f"hll_sketch_estimate({union_expr})",
    }
    schema = f"{TOTALS_DDL}, _orders binary"
    rule = MergeRule.adding(BY_CUSTOMER, sketch_aggs)
    table = KeyedTable.planned(
        items.sparkSession, config.table_dir, schema, rule, name=config.name
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sketch = hll_sketch_agg("order_id", SKETCH_BITS).alias("_orders")
        table.merge(
            batch_df.groupBy("customer_id").agg(sketch, *item_measures()), batch_id
        )

    stream = items.select(*TOTALS_INPUT_COLUMNS)
    return start_job("sketched-totals", stream, write_batch, {"totals": table}, config)


def keep_customer_product_totals(items: DataFrame, config: JobConfig) -> Job:
    """Maintain item counts, units and spend per customer and product.

    The table is far larger than any batch. ``last_batch`` is the maximum ``batch_no`` if the stream
    has that column, otherwise the ID of the last micro-batch that updated the row.
    """
    keys = ["customer_id", "product_id"]
    table = KeyedTable.planned(
        items.sparkSession,
        config.table_dir,
        "customer_id bigint, product_id bigint, products_purchased bigint, units bigint, "
        "amount_spent double, last_batch bigint",
        MergeRule.adding(keys, {"last_batch": "max(last_batch)"}),
        name=config.name,
    )
    batch_no_cols = ["batch_no"] if "batch_no" in items.columns else []

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch = col("batch_no") if batch_no_cols else lit(batch_id)
        table.merge(batch_df.withColumn("last_batch", last_batch), batch_id)

    stream = items.select(
        *keys, *item_contributions(), col("quantity").alias("units"), *batch_no_cols
    )
    return start_job(
        "customer-product-totals", stream, write_batch, {"totals": table}, config
    )


def keep_fanned_out_tables(items: DataFrame, config: JobConfig) -> Job:
    """Maintain ``customer``, ``order`` and ``item`` tables in a single pass over the stream.

    Each level is aggregated from the files just written for the level below. Each table tracks its
    own last committed batch, so a replay after a crash between commits only updates the tables
    that missed it. `Job.read_in_step` reads all three as of the same batch.
    """
    spark = items.sparkSession
    customer_table = _build_sum_table(
        spark, config.subfolder("customer"), BY_CUSTOMER, config.name
    )
    order_table = _build_sum_table(spark, config.subfolder("order"), BY_ORDER)
    item_table = Table.planned(spark, config.subfolder("item"), FLAT_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with item_table.appending(batch_df, batch_id) as new_items_df:
            contributions_df = new_items_df.select(*BY_ORDER, *item_contributions())
            with order_table.merging(contributions_df, batch_id) as order_totals_df:
                customer_table.merge(order_totals_df, batch_id)

    stream = items.select(*FLAT_COLUMNS)
    tables = {"customer": customer_table, "order": order_table, "item": item_table}
    return start_job("fan-out", stream, write_batch, tables, config)


def _build_sum_table(
    spark: SparkSession, path: str, keys: Sequence[str], name: str | None = None
) -> KeyedTable:
    """Define a table that sums item counts and spend, grouped by the ID columns in ``keys``."""
    schema = ", ".join([*(f"{key} bigint" for key in keys), ITEM_MEASURES_DDL])
    return KeyedTable.planned(spark, path, schema, MergeRule.adding(keys), name=name)
