"""Replayable streaming sources backed by the archived feeds."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators.flatten import flatten, prune_order_columns
from ordertally.operators.totals import TOTALS_INPUT_COLUMNS
from ordertally.sources import archive
from ordertally.streaming.replay import Replay, ReplayedFeed
from ordertally.streaming.runner import Job


class JsonFeed(ReplayedFeed):
    """Feed of raw lines, delivered as JSON Lines files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(archive.order_feed(spark, data_dir), "text")

    def through(self, job: Callable[..., Job], name: str | None = None) -> Replay:
        """Create a replay for an end-to-end job that monitors an input directory."""
        return Replay(
            lambda config: job(self.spark, self.inbox, **vars(config)), self, name=name
        )


class DocumentFeed(ReplayedFeed):
    """Feed of typed, nested documents, pruned to the requested order columns and item fields."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        columns: Sequence[str] = TOTALS_INPUT_COLUMNS,
    ):
        self._columns = columns
        orders = archive.order_docs(spark, data_dir)
        super().__init__(
            prune_order_columns(orders, list(dict.fromkeys([*columns, "batch_no"])))
        )

    def items(self) -> DataFrame:
        return flatten(self.stream(), self._columns)

    def through(self, job: Callable[..., Job], **options) -> Replay:
        """Create a replay for a job that consumes flat item rows."""
        return Replay(partial(job, self.items(), **options), self)

    def nested_through(self, job: Callable[..., Job]) -> Replay:
        """Create a replay for a job that consumes nested documents."""
        return Replay(partial(job, self.stream()), self)


class FlatFeed(ReplayedFeed):
    """Feed of flat item rows, pruned to the columns required for totals."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(
            archive.flat_lines(spark, data_dir).select(
                *TOTALS_INPUT_COLUMNS, "batch_no"
            )
        )

    def through(self, job: Callable[..., Job], **options) -> Replay:
        """Create a replay for a job that consumes flat item rows."""
        return Replay(partial(job, self.stream(), **options), self)
