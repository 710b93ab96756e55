"""Streaming jobs whose aggregations are defined in SQL.

The placeholders ``{orders}``, ``{items}`` and ``{flat}`` resolve to the views created by
`register_views`; other braces are left unchanged. The query text is part of the job's identity, so
restarting with a different query is rejected.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from ordertally.operators.views import OrderViews, register_views
from ordertally.schemas import ORDER_SCHEMA, as_schema
from ordertally.streaming.runner import HISTORY_BATCH, Job, JobConfig, start_job
from ordertally.streaming.stateful_jobs import keep_rewritten, start_upsert_job
from ordertally.tables import KeyedTable, MergeRule
from ordertally.workspace import unique_name

_PLACEHOLDER = re.compile(rf"\{{({'|'.join(OrderViews._fields)})\}}")

# Matches an optimized plan that ends in an aggregate without grouping sets, ignoring projections.
_ENDS_IN_AGGREGATE = re.compile(
    r"== Optimized Logical Plan ==\n(\W*Project .*\n)*\W*Aggregate (?!.*spark_grouping_id)"
)


@dataclass(frozen=True)
class BatchQuery:
    """A per-batch SQL query whose result is merged on ``keys`` into a table with DDL ``schema``.

    ``rules`` maps each column to a merge strategy: "add" (the default), "greatest", "least" or
    "replace". With ``strict_nulls``, null keys never match and adding null yields null, as in a
    standard SQL MERGE.
    """

    sql: str
    keys: Sequence[str]
    schema: str
    rules: Mapping[str, str] = field(default_factory=dict)
    strict_nulls: bool = False


def keep_running_query(
    orders: DataFrame, sql: str, keys: Sequence[str], config: JobConfig
) -> Job:
    """Run a GROUP BY on ``keys`` over the whole stream and materialize the result in a table.

    Each batch upserts only the groups that changed. If rows can drop out of the result, as with
    HAVING or LIMIT, each batch overwrites the table instead. The same applies to ROLLUP, CUBE and
    GROUPING SETS, whose subtotals are indistinguishable from null keys. Spark does not support
    ``count(distinct)`` on a stream.
    """
    job_name = f"running-query by {', '.join(keys)}: {sql.strip()}"
    aggregate = orders.sparkSession.sql(_bind_views(sql, orders, unique_name("orders")))
    if _supports_upsert(orders.sparkSession, sql):
        return start_upsert_job(job_name, aggregate, keys, config)
    return keep_rewritten(job_name, aggregate, config)


def keep_batch_query(
    orders: DataFrame,
    query: BatchQuery,
    config: JobConfig,
    opening_rows: DataFrame | None = None,
) -> Job:
    """Run an arbitrary SQL query on each micro-batch and merge the result into a table.

    On the first run, the table is seeded with ``opening_rows``. Seed rows with duplicate keys stay
    separate until a batch contains that key, and are then merged with the incoming rows.
    """
    schema = as_schema(query.schema)
    if invalid_columns := set(query.rules) - (set(schema.names) - set(query.keys)):
        raise ValueError(
            f"the rules name {sorted(invalid_columns)}, which are no measures of the table"
        )
    rule = MergeRule.by_column(query.keys, query.rules, strict_nulls=query.strict_nulls)
    # Store floats as doubles, since small increments to a large float would be lost to rounding.
    storage_fields = [
        (
            StructField(column.name, DoubleType())
            if column.dataType == FloatType()
            else column
        )
        for column in schema
    ]
    table = KeyedTable.planned(
        orders.sparkSession,
        config.table_dir,
        StructType(storage_fields),
        replace(rule, keeps_repeats=True),
        shown=[
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        ],
        name=config.name,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to the stream's own SparkSession; its views are visible only there.
        table.merge(
            batch_df.sparkSession.sql(_bind_views(query.sql, batch_df, "batch")),
            batch_id,
        )

    job_name = f"batch-query: {query.sql.strip()}"
    seed_table = (
        None
        if opening_rows is None
        else partial(table.adopt, opening_rows, HISTORY_BATCH)
    )
    return start_job(
        job_name,
        orders,
        write_batch,
        {"totals": table},
        config,
        load_history=seed_table,
    )


def _supports_upsert(spark: SparkSession, sql: str) -> bool:
    """Check the query's optimized plan to determine whether its result can be upserted.

    Plans against an empty Parquet source, since a stream has no such plan until it starts.
    """
    statement = _bind_views(
        sql, spark.read.schema(ORDER_SCHEMA).parquet(), "_planned_orders"
    )
    return bool(
        _ENDS_IN_AGGREGATE.search(spark.sql(f"EXPLAIN EXTENDED {statement}").first()[0])
    )


def _bind_views(sql: str, orders: DataFrame, name: str) -> str:
    views = register_views(orders, name)
    return _PLACEHOLDER.sub(lambda match: getattr(views, match[1]), sql)
