"""Backfill order history in one batch run, then continue incrementally from a stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordertally.operators.totals import BY_CUSTOMER, TOTALS_INPUT_COLUMNS
from ordertally.schemas import TOTALS_DDL
from ordertally.streaming.runner import HISTORY_BATCH, Job, JobConfig, start_job
from ordertally.tables import KeyedTable, MergeRule
from ordertally.tables.counted_orders import CountedOrders

_ORIGIN_EXPR = """CASE
    WHEN NOT bool_or(_live) THEN 'history' WHEN NOT bool_or(_history) THEN 'live' ELSE 'both'
END"""


def keep_backfilled_totals(
    history: DataFrame, live: DataFrame, config: JobConfig
) -> Job:
    """Maintain exact customer totals over a table of historical items and a live stream.

    Spark's state store can't be populated from a batch run, so orders already counted are tracked
    in the ``counted_orders`` table instead. The backfill is committed before the stream starts and
    is not reread on restart. ``origin`` records the source of each customer's items.
    """
    spark = live.sparkSession
    origin_aggs = {
        "origin": _ORIGIN_EXPR,
        "_history": "bool_or(_history)",
        "_live": "bool_or(_live)",
    }
    totals_table = KeyedTable.planned(
        spark,
        config.subfolder("totals"),
        f"{TOTALS_DDL}, origin string, _history boolean, _live boolean",
        MergeRule.adding(BY_CUSTOMER, origin_aggs),
        name=config.name,
    )
    counted_orders_table = CountedOrders.planned(
        spark, config.subfolder("counted_orders"), buckets=config.buckets
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_history = lit(batch_id == HISTORY_BATCH)
        with counted_orders_table.counting(batch_df, batch_id) as increments_df:
            flagged_df = increments_df.withColumns(
                {"_history": is_history, "_live": ~is_history}
            )
            totals_table.merge(flagged_df, batch_id)

    load_history = partial(write_batch, history, HISTORY_BATCH)
    stream = live.select(*TOTALS_INPUT_COLUMNS)
    tables = {"totals": totals_table, "counted_orders": counted_orders_table}
    return start_job(
        "backfilled-totals",
        stream,
        write_batch,
        tables,
        config,
        load_history=load_history,
    )
