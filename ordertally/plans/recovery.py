"""Recovery: restart a job after a stop or an injected failure, and reprocess quarantined lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordertally.plans import sql_parts as sql
from ordertally.plans.feeds import DocumentFeed
from ordertally.schemas import ITEM_COLUMNS
from ordertally.sources import archive
from ordertally.streaming.additive_jobs import keep_audited_totals
from ordertally.streaming.stateful_jobs import keep_replaced_totals
from ordertally.tables.quarantine import QuarantinedLoad
from ordertally.workspace import Scratch


class InjectedFailure(RuntimeError):
    """A failure raised deliberately to test recovery."""


def stream_update_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact totals after stopping the job halfway, and again after two restarts.

    The first restart resumes from the checkpoint and finishes the feed; the second finds no new
    data. Every start validates that the checkpoint directory belongs to this job and table.
    """
    with DocumentFeed(spark, data_dir) as feed:
        replay = feed.nested_through(keep_replaced_totals)
        first_half, second_half = feed.halves()
        feed.deliver(first_half)
        stopped_totals = (
            replay.run_once().read().select(lit("stopped").alias("phase"), "*")
        )
        feed.deliver(second_half)
        replay.run_once()
        final_totals = replay.run_once().read().select(lit("final").alias("phase"), "*")
    return stopped_totals.union(final_totals)


STOPPED_AND_FINAL_TOTALS_SQL = f"""
{sql.SELECT_WITH_FLOAT_AMOUNT} (
    SELECT 'stopped' AS phase, customer_id, {sql.MEASURES} FROM {sql.DOC_ITEMS}
    WHERE batch_no <= {sql.MIDDLE_BATCH} GROUP BY ALL
    UNION ALL
    SELECT 'final', customer_id, {sql.MEASURES} FROM {sql.DOC_ITEMS} GROUP BY ALL)"""


def stream_additive_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive job's per-batch audit log from a run that crashes and restarts twice.

    The first crash leaves uncommitted data files. The second leaves a batch that is committed to
    the table but not to the checkpoint, so Spark replays it.
    """
    with DocumentFeed(spark, data_dir) as feed:
        batch_count = len(feed.batches)
        crash_points = {
            ("written", batch_count // 3),
            ("committed", 2 * batch_count // 3),
        }

        def inject_failure(step: str, batch_id: int) -> None:
            if (step, batch_id) in crash_points:
                crash_points.remove((step, batch_id))
                raise InjectedFailure(
                    f"planned crash now that batch {batch_id} is {step}"
                )

        replay = feed.through(keep_audited_totals, on_step=inject_failure)
        audit = replay.batch_by_batch(restarts=len(crash_points)).tables["audit"].read()
        return audit.select(feed.batch_no(), *audit.columns[1:])


BATCH_AUDIT_SQL = f"""
WITH totals AS (
    SELECT *, batch_no = min(batch_no) OVER (PARTITION BY customer_id) AS is_new
    FROM {sql.BATCH_TOTALS})
SELECT upto AS batch_no, count(*) FILTER (batch_no = upto AND is_new) AS customers_inserted,
       count(*) FILTER (batch_no = upto AND NOT is_new) AS customers_updated,
       count(*) FILTER (is_new) AS table_rows,
       coalesce(sum(orders_placed), 0)::BIGINT AS orders_placed,
       coalesce(sum(products_purchased), 0)::BIGINT AS products_purchased,
       sum(amount_spent) AS amount_spent
FROM (SELECT DISTINCT batch_no AS upto FROM order_docs) LEFT JOIN totals ON batch_no <= upto
GROUP BY upto"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Compute customer totals from the feed's valid lines and its repaired quarantined lines.

    The totals and quarantine tables are written to ``table_dir``. Lines that cannot be repaired
    stay in quarantine.
    """
    tables = QuarantinedLoad(spark, table_dir or Scratch(spark, "quarantined").path)
    tables.load(archive.order_feed(spark, data_dir))
    tables.replay()
    return tables.totals.read()


def _numeric_field_status_sql(
    parent: str, fields: Sequence[str], *, whole: bool
) -> str:
    """Build a SQL list that classifies each numeric field as 'sound', 'quoted' or 'mistyped'."""
    json_types = "'BIGINT', 'UBIGINT'"
    pattern = "-?[0-9]+"
    if not whole:
        json_types = f"{json_types}, 'DOUBLE'"
        pattern = rf"{pattern}(\.[0-9]+)?"
    return f"""[CASE
        WHEN (v ->> '$') IS NULL THEN 'sound'
        WHEN TRY_CAST(v ->> '$' AS {"BIGINT" if whole else "DOUBLE"}) IS NULL THEN 'mistyped'
        WHEN json_type(v) IN ({json_types}) THEN 'sound'
        WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '{pattern}') THEN 'quoted'
        ELSE 'mistyped' END FOR v IN json_extract({parent}, {list(fields)})]"""


RECOVERED_TOTALS_SQL = f"""
WITH keyed AS (
    SELECT doc, (doc ->> 'line_items') IS NULL AS misspelled,
           if(misspelled, doc -> 'line_iems', doc -> 'line_items') AS given,
           if(json_type(given) = 'OBJECT', [given], json_extract(given, '$[*]')) AS elements
    FROM {sql.FEED_LINES}),
judged AS (
    SELECT *, {_numeric_field_status_sql("doc", ["order_id", "customer_id", "pincode"], whole=True)} || flatten([
        {_numeric_field_status_sql("e", ITEM_COLUMNS[:3], whole=True)}
        || {_numeric_field_status_sql("e", ITEM_COLUMNS[3:], whole=False)}
        || [if(json_type(e) IN ('OBJECT', 'NULL'), 'sound', 'mistyped')]
        FOR e IN elements]) AS found
    FROM keyed),
items AS (
    SELECT (doc ->> 'customer_id')::BIGINT AS customer_id, (doc ->> 'order_id')::BIGINT AS order_id,
           e ->> 'order_item_id' AS item_id, (e ->> 'order_item_subtotal')::FLOAT AS subtotal,
           misspelled OR json_type(given) = 'OBJECT' OR 'quoted' IN found AS recovered
    FROM (SELECT *, unnest(elements) AS e FROM judged WHERE 'mistyped' NOT IN found))
SELECT customer_id, {sql.MEASURES}, count(*) FILTER (recovered) AS recovered_items
FROM items GROUP BY ALL"""
