"""Customer totals that account for redelivered and corrected documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertally.schemas import FLAT_COLUMNS
from ordertally.streaming.runner import Job, JobConfig, start_job
from ordertally.tables import LookupTable, MergeRule, Table
from ordertally.tables.reversible import ReversibleTotals
from ordertally.workspace import cached

_ITEM_VERSION_DDL = "order_id bigint, item_id bigint, written_at timestamp, subtotal float, customer_id bigint"
_LATEST_VERSION_RULE = MergeRule.greatest(
    ["order_id", "item_id"], ranking=["written_at", "subtotal", "customer_id"]
)


def keep_corrected_totals(items: DataFrame, config: JobConfig) -> Job:
    """Maintain customer totals, deduplicating each order item to its latest version.

    The ``versions`` table stores that version. For each order in a batch, the previous items are
    retracted from ``totals`` and the current ones added, which also handles items reassigned to
    another customer. Items with a null order or item ID can't be matched and are quarantined in
    ``set_aside``.
    """
    spark = items.sparkSession
    stream = items.select(*FLAT_COLUMNS, "written_at")
    totals_table = ReversibleTotals.planned(
        spark, config.subfolder("totals"), name=config.name
    )
    versions_table = LookupTable.planned(
        spark,
        config.subfolder("versions"),
        _ITEM_VERSION_DDL,
        _LATEST_VERSION_RULE,
        lookup_by=["order_id"],
        buckets=config.buckets,
    )
    quarantine_table = Table.planned(
        spark, config.subfolder("set_aside"), stream.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_keys = col("order_id").isNotNull() & col("item_id").isNotNull()
        quarantine_table.append(batch_df.filter(~has_keys), batch_id)
        with (
            versions_table.merging(batch_df.filter(has_keys), batch_id) as incoming_df,
            cached(versions_table.lookup(incoming_df)) as previous_df,
        ):
            latest_df = _LATEST_VERSION_RULE.prepare(
                previous_df.unionByName(incoming_df), versions_table.schema
            )
            totals_table.exchange(previous_df, latest_df, batch_id)

    tables = {
        "totals": totals_table,
        "versions": versions_table,
        "set_aside": quarantine_table,
    }
    return start_job("corrected-totals", stream, write_batch, tables, config)
