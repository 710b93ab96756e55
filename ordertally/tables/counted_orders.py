"""A lookup table of orders already counted, for exact order counts across incremental loads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordertally.operators.joins import join_on_keys
from ordertally.operators.merge_rules import MergeRule
from ordertally.operators.totals import BY_ORDER, select_contributions
from ordertally.schemas import ITEM_MEASURES_DDL
from ordertally.tables.table import LookupTable


class CountedOrders(LookupTable):
    """Item count and amount spent per customer and order."""

    def __init__(self, spark: SparkSession, path: str, **options):
        schema = f"customer_id bigint, order_id bigint, {ITEM_MEASURES_DDL}"
        super().__init__(
            spark, path, schema, MergeRule.adding(BY_ORDER), BY_ORDER, **options
        )

    @contextmanager
    def counting(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Record documents or flat item rows, with the commit semantics of `Table.appending`.

        Yields each order's increments to its customer's three measures.
        """
        with self.merging(select_contributions(df, *BY_ORDER), batch_id) as orders:
            existing = self.lookup(orders).select(*BY_ORDER, lit(True).alias("known"))
            is_new = col("order_id").isNotNull() & col("known").isNull()
            joined = join_on_keys(orders, existing, BY_ORDER, "left")
            yield joined.withColumn("orders_placed", is_new.cast("bigint"))
