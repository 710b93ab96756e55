"""Streaming jobs that maintain running totals in Spark's state store.

Each takes a stream of flat item rows, creates its table if needed, and returns a started `Job`.
Jobs built on `running_totals` also accept nested documents, which is faster.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from ordertally.functions.money import cents
from ordertally.functions.periods import utc_date
from ordertally.operators.totals import (
    BY_CUSTOMER,
    APPROX_COUNT_RSD,
    TOTALS_INPUT_COLUMNS,
    approx_totals,
)
from ordertally.schemas import FLOAT_TOTALS_DDL, MEASURE_COLUMNS, TOTALS_DDL, as_schema
from ordertally.streaming.modes import check_output_mode
from ordertally.streaming.runner import Job, JobConfig, start_job
from ordertally.streaming.state import running_totals
from ordertally.tables import KeyedTable, MergeRule, Table
from ordertally.tables.folders import FORMAT_OPTIONS, ExportFolder
from ordertally.workspace import cached


def keep_rewritten(job_name: str, aggregate: DataFrame, config: JobConfig) -> Job:
    """Run a streaming aggregate in complete mode, overwriting its table on every trigger."""
    spark = aggregate.sparkSession
    table = Table.planned(spark, config.table_dir, aggregate.schema, name=config.name)
    return start_job(
        job_name, aggregate, table.overwrite, {"totals": table}, config, "complete"
    )


def start_upsert_job(
    job_name: str,
    aggregate: DataFrame,
    keys: Sequence[str],
    config: JobConfig,
    strict_nulls: bool = False,
) -> Job:
    """Run a streaming aggregate in update mode, upserting changed rows into its table."""
    spark = aggregate.sparkSession
    rule = MergeRule.replacing(keys, strict_nulls=strict_nulls)
    table = KeyedTable.planned(
        spark, config.table_dir, aggregate.schema, rule, name=config.name
    )
    return start_job(
        job_name, aggregate, table.merge, {"totals": table}, config, "update"
    )


def keep_complete_totals(items: DataFrame, config: JobConfig) -> Job:
    """Maintain customer totals with approximate order counts, overwritten on every trigger."""
    return keep_rewritten("complete-totals", approx_totals(items), config)


def keep_replaced_totals(
    items: DataFrame, config: JobConfig, strict_nulls: bool = False
) -> Job:
    """Maintain exact customer totals, upserting only the customers that changed in each batch."""
    totals = running_totals(items).to(as_schema(FLOAT_TOTALS_DDL))
    return start_upsert_job(
        "replaced-totals", totals, BY_CUSTOMER, config, strict_nulls
    )


def keep_combined_totals(feeds: Sequence[DataFrame], config: JobConfig) -> Job:
    """Maintain exact customer totals across feeds. An order in multiple feeds is counted once.

    The feeds are unioned into one query, so a single checkpoint tracks all of their offsets.
    """
    items = reduce(
        DataFrame.union, (feed.select(*TOTALS_INPUT_COLUMNS) for feed in feeds)
    )
    return start_upsert_job(
        "combined-totals", running_totals(items), BY_CUSTOMER, config
    )


def keep_daily_state_totals(items: DataFrame, config: JobConfig) -> Job:
    """Maintain exact totals per ``state`` and UTC date of ``written_at``.

    There is no watermark, so a file updates its day's totals no matter how late it arrives.
    """
    keys = ["order_day", "state"]
    totals = running_totals(
        items.withColumn("order_day", utc_date(col("written_at"))), keys
    )
    return start_upsert_job("daily-state-totals", totals, keys, config)


def keep_product_reach(items: DataFrame, config: JobConfig) -> Job:
    """Estimate the distinct customers and orders per product using two fixed-size sketches."""
    reach = (
        items.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("item_count"),
            approx_count_distinct("customer_id", APPROX_COUNT_RSD).alias("buyers"),
            approx_count_distinct("order_id", APPROX_COUNT_RSD).alias("orders_placed"),
        )
    )
    return start_upsert_job("product-reach", reach, ["product_id"], config)


def keep_leaderboard(items: DataFrame, config: JobConfig, size: int = 100) -> Job:
    """Maintain the top ``size`` customers by spend in exact cents, breaking ties by lowest id.

    A refund can drop a top customer below one that is not in the batch, so every trigger ranks
    all customers. Each task emits only its local top ``size`` rows.
    """
    schema = "spend_rank int, customer_id bigint, item_count bigint, cents_spent bigint"
    table = Table.planned(
        items.sparkSession, config.table_dir, schema, name=config.name
    )
    spending = (
        items.select("customer_id", cents(col("subtotal")).alias("cents"))
        .dropna()
        .groupBy("customer_id")
        .agg(count("*").alias("item_count"), F.sum("cents").alias("cents_spent"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry = struct((-col("cents_spent")).alias("order"), *batch_df.columns)
        top_customers = (
            batch_df.orderBy(desc("cents_spent"), "customer_id")
            .limit(size)
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .select(posexplode("entries").alias("place", "entry"))
            .select((col("place") + 1).alias("spend_rank"), "entry.*")
        )
        table.overwrite(top_customers, batch_id)

    return start_job(
        "leaderboard", spending, write_batch, {"leaders": table}, config, "complete"
    )


def keep_changelog(items: DataFrame, config: JobConfig) -> Job:
    """Append the exact running totals of each batch's customers to a log, with its ``batch_id``."""
    schema = f"batch_id bigint, {TOTALS_DDL}"
    log_table = Table.planned(
        items.sparkSession, config.table_dir, schema, name=config.name
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_table.append(batch_df.withColumn("batch_id", lit(batch_id)), batch_id)

    totals = running_totals(items)
    return start_job(
        "changelog", totals, write_batch, {"log": log_table}, config, "update"
    )


def totals_as_of(changelog: DataFrame, batch_id: int) -> DataFrame:
    """Return customer totals as of ``batch_id`` (inclusive) from a `keep_changelog` table."""
    latest = [max_by(name, "batch_id").alias(name) for name in MEASURE_COLUMNS]
    return (
        changelog.filter(col("batch_id") <= batch_id)
        .groupBy("customer_id")
        .agg(*latest)
    )


def keep_write_volumes(
    items: DataFrame, config: JobConfig, output_mode: str = "update"
) -> Job:
    """Log how many rows of customer totals each batch emits in ``output_mode``, discarding them."""
    check_output_mode(output_mode, "merged", aggregated=True)
    schema = "batch_id bigint, emitted_rows bigint"
    log_table = Table.planned(
        items.sparkSession, config.table_dir, schema, name=config.name
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_df = batch_df.agg(count("*").alias("emitted_rows"))
        log_table.append(count_df.withColumn("batch_id", lit(batch_id)), batch_id)

    job_name = f"{output_mode}-volumes"
    totals = approx_totals(items)
    return start_job(
        job_name, totals, write_batch, {"log": log_table}, config, output_mode
    )


def keep_exported_totals(
    items: DataFrame,
    config: JobConfig,
    formats: Sequence[str] = tuple(FORMAT_OPTIONS),
    output_mode: str = "complete",
) -> Job:
    """Export exact customer totals as plain files to ``<table_dir>/<format>`` on every trigger.

    Spark's file sinks are append-only, so they would leave stale customer rows in the output.
    """
    check_output_mode(output_mode, "rewritten", aggregated=True)
    spark = items.sparkSession
    folders = {
        fmt: ExportFolder(spark, config.table_dir, fmt, TOTALS_DDL) for fmt in formats
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for folder in folders.values():
                folder.refresh(batch_df)

    return start_job(
        "export", running_totals(items), write_batch, folders, config, output_mode
    )
