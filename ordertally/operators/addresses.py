"""Customer address history as a type 2 slowly changing dimension (SCD)."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from ordertally.functions.periods import period_index

ADDRESS_COLUMNS = ("city", "state", "pincode")


def address_history(
    orders: DataFrame, chunk_duration: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return one row per customer and run of equal addresses, with its version and validity period.

    Timestamp ties are broken by the highest order id. To avoid a window over all of a customer's
    documents, runs are detected within time chunks of ``chunk_duration`` and then merged using one
    summary row per chunk. The result doesn't depend on ``chunk_duration``.
    """
    max_order = F.max(struct("order_id", struct(*ADDRESS_COLUMNS).alias("address")))
    address_events = (
        orders.filter(col("customer_id").isNotNull())
        .dropna(subset=ADDRESS_COLUMNS)
        .groupBy("customer_id", col("written_at").alias("valid_from"))
        .agg(max_order["address"].alias("address"))
        .withColumn("chunk", period_index(col("valid_from"), chunk_duration))
    )

    chunk_window = Window.partitionBy("customer_id", "chunk").orderBy("valid_from")
    runs = (
        address_events.withColumn("before", lag("address").over(chunk_window))
        .filter(~col("address").eqNullSafe(col("before")))
        .drop("before")
        .withColumn("place", row_number().over(chunk_window))
        .withColumn("valid_to", lead("valid_from").over(chunk_window))
    )

    # Every run has a matching chunk. The left join only stops Spark from adding a null filter to
    # one side, so that both sides reuse the same scan and shuffles.
    return (
        runs.join(_resolve_chunk_boundaries(runs), ["customer_id", "chunk"], "left")
        .filter((col("place") > 1) | ~col("continues").eqNullSafe(True))
        .select(
            "customer_id",
            (col("offset") + col("place")).cast("int").alias("version_no"),
            "address.*",
            "valid_from",
            coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )


def _resolve_chunk_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the per-chunk columns needed to merge runs across chunk boundaries.

    ``continues``: whether the chunk's first run continues the previous chunk's last run.
    ``offset``: added to a run's position within the chunk to get its version number.
    ``next_start``: the start time of the first new run after the chunk.
    """
    asc_window = Window.partitionBy("customer_id").orderBy("chunk")
    desc_window = Window.partitionBy("customer_id").orderBy(desc("chunk"))
    is_first_run = col("place") == 1
    chunks = runs.groupBy("customer_id", "chunk").agg(
        F.max("place").alias("runs"),
        min_by("address", "place").alias("first_address"),
        max_by("address", "place").alias("last_address"),
        F.min("valid_from").alias("first_start"),
        F.min(when(is_first_run, col("valid_to"))).alias("second_start"),
    )
    is_continuation = col("first_address").eqNullSafe(
        lag("last_address").over(asc_window)
    )
    num_new_runs = col("runs") - col("continues").cast("int")
    new_run_start = when(col("continues"), col("second_start")).otherwise(
        col("first_start")
    )
    later_chunks_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn("continues", is_continuation).select(
        "customer_id",
        "chunk",
        "continues",
        (F.sum(num_new_runs).over(asc_window) - col("runs")).alias("offset"),
        F.min(new_run_start).over(later_chunks_window).alias("next_start"),
    )
