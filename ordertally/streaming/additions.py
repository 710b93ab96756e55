"""Stream-stream join of flat item rows to their orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, unix_micros

from ordertally.functions.periods import to_micros
from ordertally.schemas import FLAT_ITEM_FIELDS
from ordertally.streaming.runner import Job, JobConfig, start_job
from ordertally.streaming.state import sum_within_arrow_batches
from ordertally.tables import Table

WINDOW_DURATION = timedelta(hours=336)
WATERMARK_DELAY = timedelta(hours=672)

_ID_COLUMNS = ["order_id", "customer_id"]


def keep_order_additions(
    orders: DataFrame,
    items: DataFrame,
    config: JobConfig,
    period: timedelta = WINDOW_DURATION,
    lateness: timedelta = WATERMARK_DELAY,
    spread: int = 1,
) -> Job:
    """Join each item to its order's placements up to ``period`` earlier and append the matches.

    A placement is a distinct (order, customer, ``written_at``) in ``orders``. Either side may
    arrive first and is buffered in state until it can no longer match. ``lateness`` is the
    watermark delay: a row at least that far behind its feed's latest event time may be dropped.

    To handle skew from orders with very many items, ``spread`` salts the join key into that many
    buckets, at the cost of replicating each placement once per bucket.
    """
    watermark_delay = f"{to_micros(lateness)} microseconds"
    order_events = orders.dropna(subset=_ID_COLUMNS).select(
        *_ID_COLUMNS, col("written_at").alias("ordered_at")
    )
    placements = (
        sum_within_arrow_batches(order_events, order_events.columns)
        .withWatermark("ordered_at", watermark_delay)
        .dropDuplicates()
        .withColumn("lane", explode(lit(list(range(spread)))))
        .alias("placement")
    )
    added_items = (
        items.dropna(subset=_ID_COLUMNS)
        .select(*_ID_COLUMNS, col("written_at").alias("added_at"), *FLAT_ITEM_FIELDS)
        .withColumn("lane", pmod(F.hash("added_at", *FLAT_ITEM_FIELDS), lit(spread)))
        .withWatermark("added_at", watermark_delay)
        .alias("added")
    )
    key_conditions = [
        col(f"placement.{key}") == col(f"added.{key}") for key in (*_ID_COLUMNS, "lane")
    ]
    # The time range condition lets Spark evict state. It counts days in the session time zone, so
    # it is padded by one day and the exact bound is applied after the join.
    ordered_at = col("ordered_at")
    added_at = col("added_at")
    in_padded_range = added_at.between(
        ordered_at, ordered_at + (period + timedelta(days=1))
    )
    in_exact_range = unix_micros(added_at) - unix_micros(ordered_at) <= to_micros(
        period
    )
    joined = placements.join(added_items, [*key_conditions, in_padded_range]).select(
        *(f"placement.{key}" for key in _ID_COLUMNS),
        ordered_at,
        added_at,
        *FLAT_ITEM_FIELDS,
    )
    table = Table.planned(
        orders.sparkSession, config.table_dir, joined.schema, name=config.name
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.filter(in_exact_range), batch_id)

    job_name = f"order-additions, period {period}, spread {spread}"
    return start_job(
        job_name, joined, write_batch, {"additions": table}, config, has_state=True
    )
