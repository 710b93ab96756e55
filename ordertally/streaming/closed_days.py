"""Final totals per day and customer, appended once when the day closes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from ordertally.functions.items import has_items
from ordertally.functions.periods import to_micros, utc_date
from ordertally.operators.totals import BY_ORDER, select_contributions
from ordertally.schemas import ITEM_MEASURES_DDL, TOTALS_DDL
from ordertally.streaming.additive_jobs import roll_up_orders
from ordertally.streaming.runner import Job, JobConfig, start_job
from ordertally.tables import MergeRule, Table
from ordertally.tables.days import ClosedDays, OpenDays
from ordertally.workspace import cached

ALLOWED_LATENESS = timedelta(hours=168)

# The first open day before any document has been processed, in days since the Unix epoch.
_MIN_DAY = -(2**31)


def keep_closed_days(
    orders: DataFrame, config: JobConfig, lateness: timedelta = ALLOWED_LATENESS
) -> Job:
    """Append each UTC day's exact customer totals once, keeping running totals for open days only.

    A day closes after the first batch with a ``written_at`` at least ``lateness`` past its end.
    Late documents for a closed day go to the ``too_late`` table. Documents without items are
    ignored.

    Spark's watermarks would silently drop late documents and take effect one batch later, so the
    first open day is committed with the ``open_days`` table instead.
    """
    spark = orders.sparkSession
    closed_days_table = ClosedDays.planned(
        spark,
        config.subfolder("closed_days"),
        f"order_day date, {TOTALS_DDL}",
        name=config.name,
    )
    late_table = Table.planned(spark, config.subfolder("too_late"), orders.schema)
    open_days_table = OpenDays.planned(
        spark,
        config.subfolder("open_days"),
        f"order_day date, customer_id bigint, order_id bigint, {ITEM_MEASURES_DDL}",
        MergeRule.adding(["order_day", *BY_ORDER]),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            route_batch(batch_df, batch_id)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_cutoff_day = open_days_table.version().notes.get(
            "first_open_day", _MIN_DAY
        )
        dated_df = batch_df.withColumn("order_day", utc_date(col("written_at")))
        cutoff_day = write_late_records(dated_df, prev_cutoff_day, batch_id)
        contributions_df = select_contributions(
            dated_df.filter(~_is_before(prev_cutoff_day)), "order_day", *BY_ORDER
        )
        if cutoff_day == prev_cutoff_day:
            closed_days_table.append_nothing(batch_id)
            open_days_table.merge(contributions_df, batch_id)
            return
        combined_df = open_days_table.read().union(contributions_df)
        finalized_df = open_days_table.rule.prepare(
            combined_df.filter(_is_before(cutoff_day)), open_days_table.schema
        )
        closed_days_table.append(
            roll_up_orders(finalized_df, ["order_day", "customer_id"]), batch_id
        )
        open_days_table.overwrite(
            combined_df.filter(~_is_before(cutoff_day)),
            batch_id,
            {"first_open_day": cutoff_day},
        )

    def write_late_records(
        dated_df: DataFrame, prev_cutoff_day: int, batch_id: int
    ) -> int:
        """Write late documents and return the new first open day, computed in the same pass."""
        watermark = timestamp_micros(
            unix_micros(F.max("written_at")) - to_micros(lateness)
        )
        cutoff_day_col = greatest(
            unix_date(utc_date(watermark)), lit(prev_cutoff_day)
        ).alias("first")
        if late_table.version().includes(batch_id):
            return dated_df.agg(cutoff_day_col).first()["first"]
        observation = Observation()
        late_table.append(
            dated_df.observe(observation, cutoff_day_col).filter(
                _is_before(prev_cutoff_day)
            ),
            batch_id,
        )
        return observation.get["first"]

    tables = {
        "closed_days": closed_days_table,
        "too_late": late_table,
        "open_days": open_days_table,
    }
    job_name = f"closed-days, lateness {lateness}"
    return start_job(job_name, orders.filter(has_items()), write_batch, tables, config)


def _is_before(epoch_day: int) -> Column:
    """Match rows before ``epoch_day``. Parquet predicate pushdown requires the bare column."""
    return col("order_day") < date_from_unix_date(lit(epoch_day))
