"""Read archived feeds and result tables, each stored as ``<data_dir>/<name>.parquet``.

Archived feeds include ingestion metadata: ``batch_no`` is the batch that ingested the row, and
``written_at`` is when the producer wrote its file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ordertally.schemas import FLAT_SCHEMA, FLOAT_TOTALS_DDL, ORDER_SCHEMA, TOTALS_DDL

_ARRIVAL_FIELDS = (
    StructField("batch_no", LongType()),
    StructField("written_at", TimestampType()),
)
_LINE_POSITION_FIELDS = (
    StructField("line_id", LongType()),
    StructField("file_id", LongType()),
)

DOCUMENTS_SCHEMA = StructType([*ORDER_SCHEMA, *_ARRIVAL_FIELDS])
FEED_SCHEMA = StructType(
    [*_LINE_POSITION_FIELDS, *_ARRIVAL_FIELDS, StructField("raw_line", StringType())]
)
FLAT_LINES_SCHEMA = StructType([*FLAT_SCHEMA, *_ARRIVAL_FIELDS])
CHANGES_DDL = f"{TOTALS_DDL}, batch_no bigint"


def order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed order documents, one row per document."""
    return _read_table(spark, data_dir, "order_docs", DOCUMENTS_SCHEMA)


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed lines of the JSON feed."""
    return _read_table(spark, data_dir, "order_feed", FEED_SCHEMA)


def flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat feed, one row per item."""
    return _read_table(spark, data_dir, "flat_lines", FLAT_LINES_SCHEMA)


def stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the result table written by previous runs."""
    return _read_table(spark, data_dir, "stored_totals", FLOAT_TOTALS_DDL)


def totals_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an upstream system's running totals for the customers that changed in each batch."""
    return _read_table(spark, data_dir, "totals_changes", CHANGES_DDL)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
