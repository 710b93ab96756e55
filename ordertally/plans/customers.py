"""Customer analytics: address history, entity resolution, segmentation and purchase prediction."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ordertally.models import recommendations, repeat_purchase, segments
from ordertally.operators.addresses import address_history
from ordertally.operators.baskets import frequent_sets
from ordertally.operators.flatten import flatten
from ordertally.operators.linking import linked_totals
from ordertally.operators.totals import TOTALS_INPUT_COLUMNS
from ordertally.plans import sql_parts as sql
from ordertally.sources import archive
from ordertally.tables import Table
from ordertally.workspace import Scratch, new_persistent_path

logger = logging.getLogger(__name__)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address history as versioned validity intervals (SCD Type 2)."""
    return address_history(archive.order_docs(spark, data_dir))


ADDRESS_HISTORY_SQL = """
WITH moments AS (
    SELECT customer_id, written_at, city, state, pincode FROM order_docs
    WHERE customer_id IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND pincode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, written_at
                               ORDER BY order_id DESC NULLS LAST, city DESC, state DESC,
                                        pincode DESC) = 1),
moves AS (
    FROM moments QUALIFY (city, state, pincode) IS DISTINCT FROM
        lag((city, state, pincode)) OVER (PARTITION BY customer_id ORDER BY written_at))
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, city, state, pincode,
       written_at AS valid_from, lead(written_at) OVER w AS valid_to
FROM moves WINDOW w AS (PARTITION BY customer_id ORDER BY written_at)"""


def linked_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per group of accounts linked directly or transitively by name and postal code."""
    return linked_totals(archive.order_docs(spark, data_dir))


LINKED_TOTALS_SQL = """
WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, pincode,
           [translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN [customer_fname, customer_lname]] AS names
    FROM order_docs
    WHERE customer_id IS NOT NULL AND trim(customer_fname, ' ') <> ''
      AND trim(customer_lname, ' ') <> ''),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM identities a JOIN identities b USING (pincode, names)),
customers AS (
    SELECT customer_id, sum(list_sum([e.order_item_subtotal::DOUBLE FOR e IN line_items])) AS amount
    FROM order_docs WHERE customer_id IS NOT NULL GROUP BY ALL),
reach AS (
    SELECT customer_id, customer_id AS reached FROM customers
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached)
SELECT reach.customer_id, min(reached) AS group_id, count(*) AS group_size,
       sum(amount) AS group_amount
FROM reach JOIN customers ON customers.customer_id = reached GROUP BY ALL"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products that occur in at least 5 orders and 0.5% of all orders."""
    return frequent_sets(
        flatten(archive.order_docs(spark, data_dir), ["order_id", "product_id"])
    )


FREQUENT_SETS_SQL = f"""
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM {sql.DOC_ITEMS}
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM contents),
found AS (
    SELECT DISTINCT order_id, []::BIGINT[] AS product_ids FROM contents
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) FROM found JOIN contents USING (order_id)
    WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) * 200
        >= greatest(1000, (FROM total)))
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (FROM total) AS support
FROM found WHERE len(product_ids) > 1 GROUP BY product_ids"""


def customer_segments(
    spark: SparkSession, data_dir: str, centres_dir: str | None = None
) -> DataFrame:
    """Return each customer's totals and segment.

    The centroids are saved as a table at ``centres_dir`` for assigning new customers to segments.
    """
    items = flatten(archive.order_docs(spark, data_dir), TOTALS_INPUT_COLUMNS)
    measures = Scratch(spark, "segments").store(segments.customer_measures(items))
    centres_dir = centres_dir or new_persistent_path(spark, "segment_centres")
    centroids_table = Table(spark, centres_dir, segments.CENTROIDS_DDL)
    centroids_table.overwrite(segments.fit_centroids(measures))
    logger.info("segment centres saved in %s", centroids_table.folder.path)
    return segments.assign_segments(measures, centroids_table.read())


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, error_dir: str | None = None
) -> DataFrame:
    """Predict each customer's probability of ordering in the last batch from earlier batches.

    The model's and the baseline's errors on that held-out batch are saved as a table at
    ``error_dir``.
    """
    backtest = repeat_purchase.backtest(archive.order_docs(spark, data_dir))
    scores = Scratch(spark, "scores").store(backtest)
    metrics = repeat_purchase.prediction_error(scores)
    report = Table(
        spark,
        error_dir or new_persistent_path(spark, "repeat_purchase_error"),
        metrics.schema,
    )
    report.overwrite(metrics)
    logger.info(
        "held-out error %s saved in %s",
        report.read().first().asDict(),
        report.folder.path,
    )
    return scores.drop("plain_guess")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on similar customers' purchases."""
    items = flatten(archive.order_docs(spark, data_dir), ["customer_id", "product_id"])
    return recommendations.recommend(items)
