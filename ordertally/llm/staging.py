"""Materialize the intermediate results of multi-step operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordertally.workspace import Scratch, session_settings, temporary_name

_STEP_SPARK_CONF = {
    # Every step materializes its output as a table, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


@contextmanager
def steps(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Yield shared scratch space scoped to the block, with eager shuffle file cleanup."""
    with session_settings(spark, _STEP_SPARK_CONF, override=False), Scratch(
        spark, label
    ) as scratch:
        yield scratch


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to storage that outlives a `steps` block, and read it back."""
    return Scratch(df.sparkSession, label).store(df)


def materialize_bucketed(
    df: DataFrame, label: str, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Materialize like `keep`, but as a bucketed table so joins on ``keys`` don't reshuffle it."""
    spark = df.sparkSession
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    with temporary_name(spark, label) as table_name:
        writer.saveAsTable(table_name, "parquet", path=Scratch(spark, label).path)
        return spark.table(table_name)
