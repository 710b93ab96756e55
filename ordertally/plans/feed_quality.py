"""Data quality reports for the raw JSON feed."""

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import feed_checks
from ordertally.operators.key_census import DECLARED_PATHS, profile_json_keys
from ordertally.plans import sql_parts as sql
from ordertally.schemas import ITEM_COLUMNS, ORDER_COLUMNS
from ordertally.sources import archive
from ordertally.workspace import Scratch


def json_null_rate_check(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Compute each declared field's null rate per batch to detect schema mismatches."""
    return feed_checks.null_rates(archive.order_feed(spark, data_dir), threshold)


_FIELD_COUNTS_SQL = ", ".join(
    [
        f"('{name}', (NOT blank)::INT, ({name} IS NOT NULL)::INT)"
        for name in ORDER_COLUMNS
    ]
    + [
        f"('{name}', len(line_items), list_count([e.{name} FOR e IN line_items]))"
        for name in ITEM_COLUMNS
    ]
)

NULL_RATES_SQL = f"""
SELECT *, null_count / nullif(checked, 0) AS null_rate, null_count * 20 > checked AS flagged
FROM (SELECT batch_no, counts[1] AS field_name, coalesce(sum(counts[2]), 0)::BIGINT AS checked,
             coalesce(sum(counts[2] - counts[3]), 0)::BIGINT AS null_count
      FROM (SELECT batch_no, unnest([{_FIELD_COUNTS_SQL}]) AS counts FROM {sql.FEED_LINES})
      GROUP BY ALL)"""


def json_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid feed lines to a typed table and return the rejected lines with their reasons."""
    lines = archive.order_feed(spark, data_dir).select("line_id", "file_id", "raw_line")
    _, rejected = feed_checks.quarantine_lines(
        lines, Scratch(spark, "validation") / "lines"
    )
    return rejected.select("line_id", "file_id", "reason", "raw_line")


REJECTED_LINES_SQL = f"""
SELECT * FROM (
    SELECT line_id, file_id, CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN (doc ->> 'line_items') IS NULL AND json_type(doc -> 'line_iems') = 'ARRAY'
            THEN 'misspelled_key'
        WHEN (doc ->> 'line_items') IS NOT NULL AND line_items IS NULL THEN 'wrong_shape'
        WHEN list_count(doc ->> ['order_id', 'customer_id', 'pincode'])
                > list_count([order_id, customer_id, pincode])
          OR list_sum([list_count(e ->> {list(ITEM_COLUMNS)})
                       FOR e IN json_extract(doc, '$.line_items[*]')])
                > list_sum([list_count([{", ".join(f"e.{name}" for name in ITEM_COLUMNS)}])
                            FOR e IN line_items])
            THEN 'wrong_type'
        WHEN order_id IS NULL OR customer_id IS NULL THEN 'missing_id'
        WHEN coalesce(len(line_items), 0) = 0 THEN 'no_items'
    END AS reason, raw_line
    FROM {sql.FEED_LINES} WHERE NOT blank)
WHERE reason IS NOT NULL"""


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's keys and JSON types, reporting whether the schema declares each key."""
    return profile_json_keys(archive.order_feed(spark, data_dir))


KEY_CENSUS_SQL = f"""
WITH members AS (
    SELECT line_id, batch_no, m.key AS key_path, m.value, m.type
    FROM {sql.FEED_LINES}, json_each(doc) m),
paths AS (
    FROM members
    UNION ALL
    SELECT line_id, batch_no, key_path || '.' || f.key, f.value, f.type
    FROM (FROM members WHERE type = 'OBJECT') m, json_each(m.value) f
    UNION ALL
    SELECT line_id, batch_no, key_path || '[].' || f.key, f.value, f.type
    FROM (SELECT *, unnest(json_extract(value, '$[*]')) AS element FROM members
          WHERE type = 'ARRAY') m, json_each(m.element) f
    WHERE json_type(m.element) = 'OBJECT')
SELECT key_path,
       CASE WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN type = 'DOUBLE' THEN 'decimal' WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT line_id) AS line_count, min(batch_no) AS first_batch,
       key_path IN {tuple(DECLARED_PATHS)} AS declared
FROM paths GROUP BY ALL"""


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per input file, flagging files whose orders yield no items."""
    return feed_checks.audit_files(archive.order_feed(spark, data_dir))


FILE_AUDIT_SQL = f"""
SELECT *, document_count > 0 AND item_count = 0 AS yields_nothing
FROM (SELECT file_id, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
             count(*) FILTER (NOT blank AND doc IS NULL) AS unreadable_lines,
             count(doc) AS document_count, coalesce(sum(len(line_items)), 0)::BIGINT AS item_count,
             sum(list_sum([e.order_item_subtotal::DOUBLE FOR e IN line_items])) AS amount
      FROM {sql.FEED_LINES} GROUP BY ALL)"""


def feed_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a new name and would be double-counted."""
    return feed_checks.find_duplicate_files(archive.order_feed(spark, data_dir))


DUPLICATE_FILES_SQL = """
SELECT file_id, batch_no,
       first(file_id) OVER (PARTITION BY content ORDER BY batch_no, file_id) AS original_file_id,
       len(content) AS line_count
FROM (SELECT file_id, min(batch_no) AS batch_no, list(raw_line ORDER BY raw_line) AS content
      FROM order_feed GROUP BY ALL)
QUALIFY file_id <> original_file_id"""


def feed_spelling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, items and spend per customer silently lost to the misspelled items key."""
    return feed_checks.key_variant_losses(archive.order_feed(spark, data_dir))


MISSPELLED_KEY_LOSSES_SQL = f"""
SELECT customer_id,
       count(DISTINCT order_id) - count(DISTINCT order_id) FILTER (NOT lost) AS orders_lost,
       count(item_id) FILTER (lost) AS products_lost,
       sum(subtotal::DOUBLE) FILTER (lost) AS amount_lost, bool_and(lost) AS customer_lost
FROM (SELECT *, items_key = 'line_iems' AS lost FROM {sql.REPAIRED_ITEMS})
GROUP BY customer_id HAVING bool_or(lost)"""
