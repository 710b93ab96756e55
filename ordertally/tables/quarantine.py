"""Customer totals from a feed's valid lines, with invalid lines quarantined for later replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit, when

from ordertally.functions.items import element_count, has_items
from ordertally.operators.merge_rules import MergeRule
from ordertally.operators.repair import repair_lines
from ordertally.operators.totals import BY_CUSTOMER, BY_ORDER
from ordertally.schemas import ITEMS_KEY, MISSPELLED_ITEMS_KEY, TOTALS_DDL
from ordertally.sources.json_orders import parse_lines
from ordertally.tables.counted_orders import CountedOrders
from ordertally.tables.table import KeyedTable, Table
from ordertally.workspace import Scratch

# Fixed batch ids that make the load and replay steps idempotent.
_LOAD, _REPLAY = 0, 1


class QuarantinedLoad:
    """Manages a feed's ``totals``, ``quarantine`` and ``counted_orders`` tables under ``path``.

    Each step commits to the quarantine table last. Steps are idempotent: rerunning one, for example
    after a crash, applies only the missing commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"{TOTALS_DDL}, recovered_items bigint",
            MergeRule.adding(BY_CUSTOMER),
        )
        self.quarantine = Table(spark, f"{path}/quarantine", "raw_line string")
        self._counted = CountedOrders(spark, f"{path}/counted_orders")

    def load(self, lines: DataFrame) -> None:
        """Aggregate the valid ``raw_line`` values and quarantine the rest unchanged.

        A line is invalid if it cannot be parsed, has a type mismatch, or has a value under the
        misspelled array key and none under the correct one. Blank lines are ignored.
        """
        kind = col("line_kind")
        misspelled_key_value = get_json_object("raw_line", f"$.{MISSPELLED_ITEMS_KEY}")
        has_misspelled_key = col(ITEMS_KEY).isNull() & misspelled_key_value.isNotNull()
        is_invalid = (kind == "unreadable") | col("mistyped") | has_misspelled_key
        self._commit(
            parse_lines(lines.select("raw_line")).filter(kind != "blank"),
            ~is_invalid,
            _LOAD,
        )

    def replay(self) -> None:
        """Move the lines that `repair_lines` can fix from the quarantine into the totals."""
        if not self.quarantine.version().includes(_LOAD):
            raise RuntimeError(
                "the load has to finish before its quarantine is replayed"
            )
        self._commit(repair_lines(self.quarantine.read()), col("repaired"), _REPLAY)

    def _commit(self, parsed: DataFrame, is_valid: Column, batch_id: int) -> None:
        if self.quarantine.version().includes(batch_id):
            return
        quarantined_line = when(~is_valid, col("raw_line")).alias("raw_line")
        with Scratch(parsed.sparkSession, "lines") as scratch:
            lines = scratch.store(parsed.select(*BY_ORDER, ITEMS_KEY, quarantined_line))
            orders = lines.filter(col("raw_line").isNull() & has_items())
            with self._counted.counting(orders, batch_id) as increments:
                increments = increments.withColumn("recovered_items", lit(0))
                if batch_id == _REPLAY:
                    items = orders.select(
                        "customer_id", element_count().alias("recovered_items")
                    )
                    increments = increments.unionByName(items, allowMissingColumns=True)
                self.totals.merge(increments, batch_id)
            self.quarantine.overwrite(lines.dropna(subset="raw_line"), batch_id)
