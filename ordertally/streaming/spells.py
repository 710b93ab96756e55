"""Totals per customer session, with no limit on late-arriving data.

Spark's session windows require a watermark or complete mode, and they sort a customer's documents
in a single task. This job instead buckets time into *slots* as long as the session gap. Documents
in one slot always belong to the same session, so sessions can be derived from a few pre-aggregated
rows per customer and slot. Table and column names refer to a session as a "spell".

An order can occur in several slots of the same session but must be counted only once. Each
occurrence is therefore keyed by its slot and the order's previous slot. It is the order's first
occurrence in a session if and only if that previous slot is null or precedes the session.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from ordertally.functions.periods import to_micros, period_index
from ordertally.operators.totals import (
    BY_CUSTOMER,
    BY_ORDER,
    TOTALS_INPUT_COLUMNS,
    item_contributions,
)
from ordertally.schemas import MEASURES_DDL
from ordertally.streaming.runner import Job, JobConfig, start_job
from ordertally.tables import LookupTable, MergeRule

SESSION_GAP = timedelta(days=7)

_SESSION_KEY = ["customer_id", "spell_start"]
_TIME_BOUNDS_AGGREGATES = {"first_at": "min(first_at)", "last_at": "max(last_at)"}


def keep_active_spells(
    items: DataFrame, config: JobConfig, gap: timedelta = SESSION_GAP
) -> Job:
    """Maintain one row of totals per customer and session.

    A session ends when consecutive ``written_at`` values are more than ``gap`` apart. A late
    document may merge two sessions, whose rows are then replaced by a single row.
    """
    spark = items.sparkSession
    sessions = LookupTable.planned(
        spark,
        config.subfolder("spells"),
        "customer_id bigint, spell_start timestamp, spell_end timestamp, "
        f"{MEASURES_DDL}, _joined boolean",
        MergeRule.replacing(_SESSION_KEY, keep="_joined IS NULL"),
        lookup_by=BY_CUSTOMER,
        buckets=config.buckets,
        name=config.name,
    )
    slot_totals = LookupTable.planned(
        spark,
        config.subfolder("slot_totals"),
        "customer_id bigint, slot bigint, previous_slot bigint, "
        f"first_at timestamp, last_at timestamp, {MEASURES_DDL}",
        MergeRule.adding(
            ["customer_id", "slot", "previous_slot"], _TIME_BOUNDS_AGGREGATES
        ),
        lookup_by=BY_CUSTOMER,
        buckets=config.buckets,
    )
    order_slots = LookupTable.planned(
        spark,
        config.subfolder("order_slots"),
        "customer_id bigint, order_id bigint, slot bigint, first_at timestamp, last_at timestamp, "
        "products_purchased bigint, amount_spent double",
        MergeRule.adding([*BY_ORDER, "slot"], _TIME_BOUNDS_AGGREGATES),
        lookup_by=BY_ORDER,
        buckets=config.buckets,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        contributions = batch_df.select(
            *BY_ORDER,
            period_index(col("written_at"), gap).alias("slot"),
            *(col("written_at").alias(bound) for bound in _TIME_BOUNDS_AGGREGATES),
            *item_contributions(),
        )
        with order_slots.merging(contributions, batch_id) as incoming:
            occurrences = incoming.filter(col("order_id").isNotNull())
            existing = order_slots.lookup(occurrences)
            deltas = _recount_order_occurrences(existing, occurrences)
            slot_totals.merge(
                incoming.unionByName(deltas, allowMissingColumns=True), batch_id
            )
            current = _sessionize(slot_totals.lookup(incoming), gap)
            sessions.merge(
                _with_tombstones(current, sessions.lookup(incoming)), batch_id
            )

    stream = items.filter(col("customer_id").isNotNull()).select(
        *TOTALS_INPUT_COLUMNS, "written_at"
    )
    tables = {
        "spells": sessions,
        "slot_totals": slot_totals,
        "order_slots": order_slots,
    }
    return start_job(f"spells, gap {gap}", stream, write_batch, tables, config)


def _recount_order_occurrences(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return deltas that retract each order's existing occurrences and add the updated set."""
    slots = (
        existing.withColumn("known", lit(True))
        .unionByName(incoming.withColumn("known", lit(False)))
        .groupBy(*BY_ORDER)
        .agg(
            sort_array(collect_set(when(col("known"), col("slot")))).alias("before"),
            sort_array(collect_set("slot")).alias("after"),
        )
    )

    def build_deltas(column: str, sign: int) -> Column:
        return transform(
            column,
            lambda slot, index: struct(
                slot.alias("slot"),
                get(column, index - 1).alias("previous_slot"),
                lit(sign).alias("orders_placed"),
            ),
        )

    deltas = concat(build_deltas("before", -1), build_deltas("after", 1))
    return slots.select("customer_id", inline(deltas))


def _sessionize(slot_totals: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy("slot")
    slot_start = F.min("first_at").over(window.rangeBetween(0, 0))
    previous_end = F.max("last_at").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros(slot_start) - unix_micros(previous_end)
    is_session_start = coalesce(idle_micros > to_micros(gap), lit(True))
    is_first_in_session = coalesce(
        col("previous_slot") < col("opening_slot"), lit(True)
    )
    return (
        slot_totals.withColumn("opening_slot", when(is_session_start, col("slot")))
        .withColumn("opening_slot", F.max("opening_slot").over(window))
        .groupBy("customer_id", "opening_slot")
        .agg(
            F.min("first_at").alias("spell_start"),
            F.max("last_at").alias("spell_end"),
            F.sum(when(is_first_in_session, zeroifnull("orders_placed"))).alias(
                "orders_placed"
            ),
            F.sum("products_purchased").alias("products_purchased"),
            F.sum("amount_spent").alias("amount_spent"),
        )
    )


def _with_tombstones(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the current sessions plus a ``_joined`` tombstone for each superseded session."""
    joined = current.join(stored.select(*_SESSION_KEY), _SESSION_KEY, "full")
    return joined.withColumn("_joined", when(col("spell_end").isNull(), True))
