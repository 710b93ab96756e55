"""Tables of totals per ``order_day``, laid out to minimize rescans when a day is finalized."""

from pyspark.sql import DataFrame

from ordertally.tables.table import KeyedTable, Table

# Scans skip whole Parquet pages, so cap each page at the batch size of Spark's vectorized reader.
_PAGE_ROWS = 4096


class OpenDays(KeyedTable):
    """Running totals, stored in small Parquet pages so that a date filter can skip other days.

    Page skipping is most effective when the feed arrives in roughly event-time order.
    """

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)


class ClosedDays(Table):
    """Finalized totals, written in at most one part per day and rewritten only by `compact`."""

    _settled_bytes = 0

    def append_nothing(self, batch_id: int) -> None:
        """Commit a batch that finalizes no days, without writing a part."""
        current = self.version()
        if not current.includes(batch_id):
            self._commit(current.followed_by(current.parts, batch_id))
