"""Checks on the raw JSON feed. A declared schema that misses the data fails silently; these don't.

Each takes a ``raw_line`` column, plus the ``file_id`` or ``batch_no`` that it groups by.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    conv,
    count,
    count_if,
    from_json,
    inline,
    lit,
    sha2,
    struct,
    substring,
    try_divide,
    when,
)

from ordertally.filesystem import HadoopDirectory
from ordertally.functions.items import document_amount, element_count, non_null_count
from ordertally.functions.json_text import JSON_OPTIONS
from ordertally.operators.flatten import flatten
from ordertally.operators.joins import with_group_aggregates
from ordertally.operators.totals import BY_ORDER, TOTALS_INPUT_COLUMNS
from ordertally.schemas import (
    ITEM_COLUMNS,
    ITEMS_KEY,
    KNOWN_SPELLINGS,
    MISSPELLED_ITEMS_KEY,
    ORDER_COLUMNS,
)
from ordertally.sources.json_orders import parse_lines
from ordertally.workspace import Scratch


def null_rates(lines: DataFrame, threshold: float = 0.05) -> DataFrame:
    """The share of nulls per batch and declared field, flagged where it exceeds ``threshold``.

    An unreadable line counts as a document of nulls, and a null element as an item of nulls.
    """
    counts = (
        parse_lines(lines)
        .groupBy("batch_no")
        .agg(
            count_if(col("line_kind") != "blank").alias("documents"),
            F.sum(element_count()).alias("elements"),
            *(count(field).alias(field) for field in ORDER_COLUMNS),
            *(F.sum(non_null_count(field)).alias(field) for field in ITEM_COLUMNS),
        )
    )
    bases = dict.fromkeys(ORDER_COLUMNS, "documents") | dict.fromkeys(
        ITEM_COLUMNS, "elements"
    )
    fields = [
        struct(
            lit(field).alias("field_name"),
            col(base).alias("checked"),
            (col(base) - col(field)).alias("null_count"),
        )
        for field, base in bases.items()
    ]
    # In decimal arithmetic, a rate of exactly the threshold is never flagged by accident.
    allowed = col("checked") * lit(Decimal(str(threshold)))
    return counts.select("batch_no", inline(array(*fields))).withColumns(
        {
            "null_rate": try_divide("null_count", "checked"),
            "flagged": col("null_count") > allowed,
        }
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Control totals per file. ``yields_nothing`` marks a file with documents but no items."""
    kind = col("line_kind")
    totals = (
        parse_lines(lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(kind == "blank").alias("blank_lines"),
            count_if(kind == "unreadable").alias("unreadable_lines"),
            count_if(kind == "document").alias("document_count"),
            F.sum(element_count()).alias("item_count"),
            F.sum(document_amount()).alias("amount"),
        )
    )
    in_vain = (col("document_count") > 0) & (col("item_count") == 0)
    return totals.withColumn("yields_nothing", in_vain)


def key_variant_losses(
    lines: DataFrame, spellings: Sequence[str] = KNOWN_SPELLINGS
) -> DataFrame:
    """What each customer's totals lack when only the first of ``spellings`` is read.

    An order is lost if none of its items comes under that spelling. ``customer_lost`` marks a
    customer that is missing from the totals altogether.
    """
    lost = col("items_key") != spellings[0]
    return (
        flatten(parse_lines(lines, spellings), [*TOTALS_INPUT_COLUMNS, "items_key"])
        .groupBy(*BY_ORDER)
        .agg(
            bool_or(lost).alias("partly"),
            bool_and(lost).alias("wholly"),
            count(when(lost, col("item_id"))).alias("products"),
            F.sum(when(lost, col("subtotal"))).alias("amount"),
        )
        .groupBy("customer_id")
        .agg(
            count(when(col("wholly"), col("order_id"))).alias("orders_lost"),
            F.sum("products").alias("products_lost"),
            F.sum("amount").alias("amount_lost"),
            bool_and("wholly").alias("customer_lost"),
            bool_or("partly").alias("affected"),
        )
        .filter("affected")
        .drop("affected")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines as an earlier file, each equally often, in any order.

    A file is known by its line count and the sums of its lines' SHA-256 digests. Sums ignore
    order and combine across tasks, so no line is shuffled and no file is gathered in one place.
    """
    digests = lines.select("file_id", "batch_no", sha2("raw_line", 256).alias("digest"))
    lanes = [conv(substring("digest", start, 16), 16, 10) for start in range(1, 64, 16)]
    sums = {
        f"sum_{place}": F.sum(lane.cast("decimal(20)"))
        for place, lane in enumerate(lanes)
    }
    fingerprints = digests.groupBy("file_id").agg(
        F.min("batch_no").alias("batch_no"),
        count("*").alias("line_count"),
        *(total.alias(name) for name, total in sums.items()),
    )
    files = Scratch(lines.sparkSession, "fingerprints").store(fingerprints)
    original = F.min(struct("batch_no", "file_id"))["file_id"].alias("original_file_id")
    return (
        with_group_aggregates(files, ["line_count", *sums], "file_id", original)
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "batch_no", "original_file_id", "line_count")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the non-blank lines and add ``reason``: a line's first fault, null if it has none."""
    no_array = col(ITEMS_KEY).isNull()
    # Read as text, any value that is there shows up, whatever its shape.
    loosely = f"{ITEMS_KEY} string, {MISSPELLED_ITEMS_KEY} array<string>"
    given = col("_given")
    reason = (
        when(col("line_kind") == "unreadable", "unreadable")
        .when(given[ITEMS_KEY].isNotNull(), "wrong_shape")
        .when(given[MISSPELLED_ITEMS_KEY].isNotNull(), "misspelled_key")
        .when(col("mistyped"), "wrong_type")
        .when(col("order_id").isNull() | col("customer_id").isNull(), "missing_id")
        .when(element_count() == 0, "no_items")
    )
    return (
        parse_lines(lines)
        .filter(col("line_kind") != "blank")
        .withColumn(
            "_given", when(no_array, from_json("raw_line", loosely, JSON_OPTIONS))
        )
        .select(*lines.columns, *ORDER_COLUMNS, reason.alias("reason"))
    )


def quarantine_lines(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Sort lines into two tables in a new folder; return the accepted and the rejected, read back.

    Accepted lines are stored in the declared order schema, rejected ones unchanged with their
    reason. One partitioned write makes both, so each line is parsed once and lands in just one.
    """
    accepted = col("reason").isNull()
    routed = validate_lines(lines).select(
        *(when(accepted, col(name)).alias(name) for name in ORDER_COLUMNS),
        *(when(~accepted, col(name)).alias(name) for name in lines.columns),
        "reason",
        when(accepted, "accepted").otherwise("rejected").alias("outcome"),
    )
    routed.write.partitionBy("outcome").parquet(folder)

    def read_back(outcome: str, columns: Sequence[str]) -> DataFrame:
        table = HadoopDirectory(lines.sparkSession, f"{folder}/outcome={outcome}")
        table.make()
        return lines.sparkSession.read.schema(routed.select(*columns).schema).parquet(
            table.path
        )

    return read_back("accepted", ORDER_COLUMNS), read_back(
        "rejected", [*lines.columns, "reason"]
    )
