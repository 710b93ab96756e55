"""A table of customer totals that supports retracting items."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, when

from ordertally.operators.merge_rules import MergeRule
from ordertally.schemas import TOTALS_DDL
from ordertally.tables.table import KeyedTable

# Sum subtotals of at least this magnitude separately so that smaller ones don't lose precision.
LARGE_AMOUNT_THRESHOLD = 1e7

_INFINITY = float("inf")

# A plain sum is not invertible: it doesn't track whether any non-null amounts remain, and NaN or
# infinity can't be subtracted back out.
_ACCUMULATOR_DDL = (
    "_items bigint, _priced bigint, _amount double, _outsized bigint, _outsized_amount double, "
    "_rising bigint, _falling bigint"
)
_AMOUNT_EXPR = """CASE
    WHEN sum(_rising) > 0 AND sum(_falling) > 0 THEN double('NaN')
    WHEN sum(_rising) > 0 THEN double('Infinity')
    WHEN sum(_falling) > 0 THEN double('-Infinity')
    WHEN sum(_priced) > 0 THEN sum(_amount) + if(sum(_outsized) > 0, sum(_outsized_amount), 0)
END"""


class ReversibleTotals(KeyedTable):
    """Additive customer totals in which retracting an item fully reverses its contribution.

    A customer with no remaining items is deleted. If no subtotals remain, the amount becomes null.
    """

    def __init__(self, spark: SparkSession, path: str, **options):
        rule = MergeRule.adding(
            ["customer_id"], {"amount_spent": _AMOUNT_EXPR}, keep="_items > 0"
        )
        super().__init__(
            spark, path, f"{TOTALS_DDL}, {_ACCUMULATOR_DDL}", rule, **options
        )

    def exchange(
        self, old: DataFrame, new: DataFrame, batch_id: int | None = None
    ) -> None:
        """Retract the ``old`` flat item rows of a set of orders and add their ``new`` rows."""
        self.merge(
            _compute_order_deltas(old, -1).union(_compute_order_deltas(new, 1)),
            batch_id,
        )

    def loaded_batches(self) -> set[int]:
        return set(self.version().notes.get("loaded", []))

    def load(self, items: DataFrame, batches: Iterable[int]) -> None:
        """Add the flat item rows of any ``batches`` not yet loaded, in a single commit."""
        loaded = self.loaded_batches()
        missing = set(batches) - loaded
        if missing:
            deltas = _compute_order_deltas(
                items.filter(col("batch_no").isin(missing)), 1, "batch_no"
            )
            self.merge(deltas, notes={"loaded": sorted(loaded | missing)})

    def retract(self, items: DataFrame, batch_no: int) -> None:
        """Retract a batch, reading only its rows. This is a no-op if the batch is not loaded."""
        loaded = self.loaded_batches()
        if batch_no in loaded:
            deltas = _compute_order_deltas(
                items.filter(col("batch_no") == batch_no), -1
            )
            self.merge(deltas, notes={"loaded": sorted(loaded - {batch_no})})


def _compute_order_deltas(items: DataFrame, sign: int, *extra_keys: str) -> DataFrame:
    """Compute per-order deltas for the accumulator columns, negated if ``sign`` is -1."""
    subtotal = col("subtotal")
    is_regular = F.abs(subtotal) < LARGE_AMOUNT_THRESHOLD
    is_large = ~is_regular & (F.abs(subtotal) < _INFINITY)
    aggregates = {
        "orders_placed": col("order_id").isNotNull().cast("bigint"),
        "products_purchased": count("item_id"),
        "_items": count("*"),
        "_priced": count(subtotal),
        "_amount": F.sum(when(is_regular, subtotal).otherwise(0.0)),
        "_outsized": count_if(is_large),
        "_outsized_amount": F.sum(when(is_large, subtotal).otherwise(0.0)),
        "_rising": count_if(isnan(subtotal) | (subtotal == _INFINITY)),
        "_falling": count_if(isnan(subtotal) | (subtotal == -_INFINITY)),
    }
    signed_aggregates = [(expr * sign).alias(name) for name, expr in aggregates.items()]
    return items.groupBy("customer_id", "order_id", *extra_keys).agg(*signed_aggregates)
