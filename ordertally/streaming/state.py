"""Exact running totals in Spark's state store."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ordertally.filesystem import HadoopDirectory
from ordertally.operators.totals import BY_CUSTOMER, select_contributions


def running_totals(df: DataFrame, keys: Sequence[str] = BY_CUSTOMER) -> DataFrame:
    """Compute `exact_totals` over streaming documents or flat items, in update or complete mode."""
    order_keys = [*keys, "order_id"]
    return aggregate_partial_totals(
        repartition_for_reuse(
            sum_within_arrow_batches(select_contributions(df, *order_keys), order_keys),
            order_keys,
        ),
        keys,
    )


def aggregate_partial_totals(
    partials: DataFrame, keys: Sequence[str] = BY_CUSTOMER
) -> DataFrame:
    """Aggregate partial totals into running totals.

    The input should be partitioned by ``keys`` and ``order_id`` using `repartition_for_reuse`.

    Spark does not support ``count(distinct)`` on a stream, and a set of order ids per customer
    would grow without bound in a single state row. Instead, deduplication keeps one small state
    row per (key, order) pair, distributed across all partitions, and emits a single marker to the
    running count when the pair is first seen.
    """
    is_marker = col("_first_seen")
    first_seen = partials.dropDuplicates([*keys, "order_id"]).withColumn(
        "_first_seen", lit(True)
    )
    return (
        partials.withColumn("_first_seen", lit(False))
        .union(first_seen)
        .groupBy(*keys)
        .agg(
            count(when(is_marker, col("order_id"))).alias("orders_placed"),
            F.sum(when(~is_marker, col("products_purchased"))).alias(
                "products_purchased"
            ),
            F.sum(when(~is_marker, col("amount_spent"))).alias("amount_spent"),
        )
    )


def repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a stream so that all downstream branches share one scan and one shuffle.

    Spark reuses an exchange only if the subplans are identical. Observing every column prevents
    the optimizer from pushing branch-specific filters and projections below the exchange.
    """
    counts = [count(name).alias(name) for name in df.columns]
    return df.repartition(*keys).observe("shuffled", *counts)


def sum_within_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns per key within each Arrow batch, with no shuffle and no state.

    On a stream every ``groupBy`` is stateful, and ``dropDuplicates`` shuffles its input without
    pre-aggregating. This adds the missing map-side combine to mitigate skew: without it, an order
    that makes up a third of a batch would send all of those rows to one task.
    """
    keys = list(keys)
    measures = [name for name in df.columns if name not in keys]
    aggregations = [(name, "sum") for name in measures]
    summed_columns = [*keys, *(f"{name}_sum" for name in measures)]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summed = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            yield from summed.select(summed_columns).rename_columns(
                keys + measures
            ).to_batches()

    projected = df.select(*keys, *measures)
    return projected.mapInArrow(sum_batches, projected.schema.toNullable())


def read_state_size(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return one row with the ``stateful_steps`` and ``state_rows`` counts of a job checkpoint."""
    operator_ids = HadoopDirectory(spark, checkpoint_dir).list("state")
    entries = spark.range(0).select()
    for operator_id in operator_ids:
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(checkpoint_dir)
        )
        entries = entries.union(state_df.select())
    return entries.agg(
        lit(len(operator_ids)).alias("stateful_steps"), count("*").alias("state_rows")
    )
