"""End-to-end jobs that stream a directory of JSON Lines files into a result table.

Each takes an input directory, a table location, a checkpoint location and a trigger, and returns a
started `Job`. When restarted with the same locations, a job resumes from its checkpoint. Additional
``settings``, such as the table's ``name``, are passed to `JobConfig`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, when, xxhash64

from ordertally.functions.items import has_items
from ordertally.operators.flatten import flatten
from ordertally.operators.totals import (
    BY_CUSTOMER,
    BY_ORDER,
    TOTALS_INPUT_COLUMNS,
    document_contributions,
)
from ordertally.schemas import FLOAT_TOTALS_DDL, KNOWN_SPELLINGS, order_schema_for
from ordertally.sources.json_orders import parse_lines, stream_lines, stream_orders
from ordertally.streaming.additive_jobs import keep_added_totals
from ordertally.streaming.runner import (
    AVAILABLE_NOW,
    Job,
    JobConfig,
    Trigger,
    start_append_job,
    start_job,
)
from ordertally.streaming.sql_jobs import BatchQuery, keep_batch_query
from ordertally.streaming.state import (
    aggregate_partial_totals,
    repartition_for_reuse,
    sum_within_arrow_batches,
)
from ordertally.streaming.stateful_jobs import (
    keep_complete_totals,
    keep_replaced_totals,
)
from ordertally.tables import KeyedTable, MergeRule, Table
from ordertally.workspace import Scratch


def start_complete_totals(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    **settings,
) -> Job:
    """Keep totals with approximate order counts in state, overwriting the table on each trigger."""
    config = JobConfig(table_dir, progress_dir, trigger, **settings)
    return keep_complete_totals(_read_item_stream(spark, input_dir, trigger), config)


def start_replaced_totals(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    strict_nulls: bool = False,
    **settings,
) -> Job:
    """Keep exact totals in state and upsert changed customers into the table."""
    config = JobConfig(table_dir, progress_dir, trigger, **settings)
    return keep_replaced_totals(
        _read_order_stream(spark, input_dir, trigger), config, strict_nulls
    )


def start_added_totals(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    strict_nulls: bool = False,
    opening_totals: DataFrame | None = None,
    **settings,
) -> Job:
    """Aggregate each micro-batch statelessly and merge it additively into the table.

    On the first start, the table is seeded from ``opening_totals``, an existing result table.
    """
    config = JobConfig(table_dir, progress_dir, trigger, **settings)
    items = _read_item_stream(spark, input_dir, trigger)
    return keep_added_totals(items, config, strict_nulls, opening_totals)


def start_batch_query(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    query: BatchQuery,
    opening_totals: DataFrame | None = None,
    **settings,
) -> Job:
    """Run custom SQL on each micro-batch and merge the result into the table by per-column rules.

    On the first start, the table is seeded from ``opening_totals``, an existing result table.
    """
    config = JobConfig(table_dir, progress_dir, trigger, **settings)
    orders = stream_orders(spark, input_dir, **trigger.source_options())
    return keep_batch_query(orders, query, config, opening_totals)


def start_item_log(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    **settings,
) -> Job:
    """Start a stateless job that appends one flattened row per item to a Parquet table."""
    config = JobConfig(table_dir, progress_dir, trigger, **settings)
    items = flatten(stream_orders(spark, input_dir, **trigger.source_options()))
    return start_append_job("item-log", items, config)


def start_repaired_totals(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    spellings: Sequence[str] = KNOWN_SPELLINGS,
    **settings,
) -> Job:
    """Maintain exact totals from an unreliable feed without silently dropping invalid records.

    ``spellings`` lists the accepted field names for the item array. In addition to ``totals``, the
    job writes every malformed line verbatim to ``quarantine``, and per-batch counts of malformed
    lines and documents with no item array to ``losses``.
    """
    config = JobConfig(table_dir, progress_dir, trigger, **settings)
    rule = MergeRule.replacing(BY_CUSTOMER)
    totals_table = KeyedTable.planned(
        spark, config.subfolder("totals"), FLOAT_TOTALS_DDL, rule, name=config.name
    )
    quarantine_table = Table.planned(
        spark, config.subfolder("quarantine"), "batch_id bigint, raw_line string"
    )
    error_counts_table = Table.planned(
        spark,
        config.subfolder("losses"),
        "batch_id bigint, unreadable_lines bigint, documents_without_array bigint",
    )

    parsed_df = parse_lines(
        stream_lines(spark, input_dir, **trigger.source_options()), spellings
    )
    error_type = col("fault")
    line_count = col("copies")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "batch") as scratch:
            # Caching would retain the stateful plan, so every task of the three writes would
            # report its metrics for all state partitions again.
            materialized_df = scratch.store(batch_df)
            counts_df = materialized_df.agg(
                F.sum(when(error_type == "unreadable", line_count)).alias(
                    "unreadable_lines"
                ),
                F.sum(when(error_type == "document", line_count)).alias(
                    "documents_without_array"
                ),
            )
            metadata_cols = {"batch_id": lit(batch_id)}
            error_counts_table.append(
                counts_df.fillna(0).withColumns(metadata_cols), batch_id
            )
            exploded_lines = explode(
                array_repeat("raw_line", line_count.cast("int"))
            ).alias("raw_line")
            malformed_df = materialized_df.filter(error_type == "unreadable").select(
                exploded_lines
            )
            quarantine_table.append(malformed_df.withColumns(metadata_cols), batch_id)
            totals_table.merge(materialized_df.filter(error_type.isNull()), batch_id)

    tables = {
        "totals": totals_table,
        "quarantine": quarantine_table,
        "losses": error_counts_table,
    }
    stream = _build_updates_and_errors(parsed_df)
    return start_job("repaired-totals", stream, write_batch, tables, config, "update")


def _build_updates_and_errors(parsed_df: DataFrame) -> DataFrame:
    """Return updated customer totals, plus error rows for non-blank lines with no item array.

    Error rows hold the error type in ``fault`` and the line count in ``copies``. They share the
    shuffle with the totals and are split off before the stateful aggregation, so each line is
    parsed once and all tables share the same batches.
    """
    line_kind = col("line_kind")
    error_type = when((line_kind != "blank") & col("line_items").isNull(), line_kind)
    # Most invalid records have null IDs, so hash the raw line to avoid skew onto a single task.
    order_id = when(error_type.isNull(), col("order_id")).otherwise(
        xxhash64("raw_line")
    )
    contributions_df = parsed_df.filter(has_items() | error_type.isNotNull()).select(
        "customer_id",
        order_id.alias("order_id"),
        error_type.alias("fault"),
        when(line_kind == "unreadable", col("raw_line")).alias("raw_line"),
        lit(1).cast("bigint").alias("copies"),
        *document_contributions(),
    )
    shuffled_df = repartition_for_reuse(
        sum_within_arrow_batches(contributions_df, [*BY_ORDER, "fault", "raw_line"]),
        BY_ORDER,
    )
    errors_df = shuffled_df.filter(col("fault").isNotNull()).select(
        "fault", "raw_line", "copies"
    )
    updates_df = aggregate_partial_totals(
        shuffled_df.filter(col("fault").isNull()).drop(*errors_df.columns)
    )
    return updates_df.unionByName(errors_df, allowMissingColumns=True)


def _read_order_stream(
    spark: SparkSession, input_dir: str, trigger: Trigger
) -> DataFrame:
    # Prune the schema, since Spark's JSON parser converts every declared item field, used or not.
    schema = order_schema_for(TOTALS_INPUT_COLUMNS)
    return stream_orders(spark, input_dir, schema, **trigger.source_options())


def _read_item_stream(
    spark: SparkSession, input_dir: str, trigger: Trigger
) -> DataFrame:
    return flatten(_read_order_stream(spark, input_dir, trigger), TOTALS_INPUT_COLUMNS)
