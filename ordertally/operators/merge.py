"""SQL MERGE (upsert) for plain DataFrames, with pre-merge checks.

Both merges insert the source's new keys and leave unmatched target rows unchanged, including
duplicates. They differ in how matched rows are updated. By default, key matching is null-safe and
null measures are ignored; ``strict_nulls`` applies standard SQL merge semantics, where null keys
never match and nulls propagate through addition.

The target is only ever the left side of a semi or anti join, so adaptive query execution can split
its skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, last, least, lit, struct, when

from ordertally.operators.joins import join_on_keys
from ordertally.operators.merge_rules import MergeRule
from ordertally.schemas import MEASURE_COLUMNS


def merge_replace(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    strict_nulls: bool = False
) -> DataFrame:
    """Upsert the source into the target, replacing the rows of each matched key.

    A duplicate key in the source is ambiguous and fails the job.
    """
    rule = MergeRule.replacing(keys)
    replacements = rule.prepare(source, target.schema)
    source_keys = replacements.select(*keys)
    unmatched = join_on_keys(
        target, source_keys, keys, "left_anti", match_nulls=not strict_nulls
    )
    return unmatched.unionByName(replacements)


def merge_additive(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    strict_nulls: bool = False
) -> DataFrame:
    """Upsert the source into the target, summing measures into one row per matched key.

    The source is read three times, so materialise it if it is expensive to compute.
    """
    source_keys = source.select(*keys).distinct()
    unmatched, matched = (
        join_on_keys(target, source_keys, keys, how, match_nulls=not strict_nulls)
        for how in ("left_anti", "left_semi")
    )
    rule = MergeRule.adding(keys, strict_nulls=strict_nulls)
    sums = rule.prepare(
        matched.unionByName(source.select(*target.columns)), target.schema
    )
    return unmatched.unionByName(sums)


def latest_totals(
    changes: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return each key's running totals from its latest batch, taking the greatest on ties."""
    latest = F.max(struct("batch_no", *MEASURE_COLUMNS))
    return changes.groupBy(*keys).agg(
        *(latest[name].alias(name) for name in MEASURE_COLUMNS)
    )


def source_conflicts(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Find customers with multiple rows in a batch of changes, which would make a merge ambiguous.

    ``kind`` is 'repeat' if the rows are identical and 'conflict' if they differ.
    """
    duplicates = (
        changes.groupBy("batch_no", "customer_id", *MEASURE_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("batch_no", "customer_id")
        .agg(F.sum("copies").alias("source_rows"), count("*").alias("variants"))
        .filter(col("source_rows") > 1)
        .withColumn("kind", when(col("variants") == 1, "repeat").otherwise("conflict"))
    )
    target_counts = target.groupBy("customer_id").agg(count("*").alias("target_rows"))
    return join_on_keys(duplicates, target_counts, ["customer_id"], "left").fillna(
        {"target_rows": 0}
    )


def totals_to_deltas(changes: DataFrame) -> DataFrame:
    """Convert running totals to per-batch deltas for an additive merge.

    ``fell`` flags counts that decreased, which means that the producer lost its state. The window
    runs over one row per customer and batch, regardless of the customer's input row count.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("batch_no")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_delta(measure: str):
        previous = last(measure, ignorenulls=True).over(preceding_window)
        return col(measure) - coalesce(previous, lit(0))

    deltas = latest_totals(changes, ["customer_id", "batch_no"]).select(
        "customer_id",
        "batch_no",
        compute_delta("orders_placed").alias("orders_delta"),
        compute_delta("products_purchased").alias("products_delta"),
        compute_delta("amount_spent").alias("amount_delta"),
    )
    return deltas.withColumn("fell", least("orders_delta", "products_delta") < 0)
