"""Start and manage streaming queries that write to tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertally.filesystem import HadoopDirectory
from ordertally.streaming.ownership import claiming
from ordertally.tables import Table
from ordertally.tables.folders import ExportFolder, SinkTable
from ordertally.workspace import session_settings

Output = Table | ExportFolder | SinkTable

# Seed or backfill data is committed as the batch before the stream's first batch, batch 0.
HISTORY_BATCH = -1

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Each default applies only if the session doesn't already set it.
STREAM_DEFAULTS = {
    # State has one row per order and never expires, so store it on disk rather than on the heap,
    # and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With a single partition, Spark would otherwise run both stateful operators of the exact
    # totals in one task, which the state store rejects.
    "spark.sql.unionOutputPartitioning": "false",
}

# Renames on a mounted disk are already atomic; the default manager forks processes to check.
MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Trigger:
    """A job's trigger interval and per-batch input limits.

    With an ``interval`` such as "30 seconds", the job runs until it is stopped. Without one, it
    processes all available input and terminates. At most one of the two limits may be set.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int | None = None

    def source_options(self) -> dict[str, str]:
        limits = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
        }
        return {
            option: str(limit) for option, limit in limits.items() if limit is not None
        }

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


AVAILABLE_NOW = Trigger()
LIVE = Trigger("0 seconds")


@dataclass(frozen=True)
class JobConfig:
    """A job's output location, checkpoint location and trigger.

    When restarted with the same two locations, a job resumes from its checkpoint. A job with
    multiple tables stores them in subdirectories of ``table_dir``. If ``name`` is set, the result
    table can also be queried with SQL. ``state_partitions`` sets the number of state partitions or
    lookup table buckets. It defaults to the session's shuffle partitions and is fixed after the
    first start. ``lookup_buckets`` overrides it for lookup tables.
    """

    table_dir: str
    progress_dir: str
    trigger: Trigger = AVAILABLE_NOW
    name: str | None = None
    state_partitions: int | None = None
    lookup_buckets: int | None = None

    @property
    def buckets(self) -> int | None:
        return self.lookup_buckets or self.state_partitions

    def subfolder(self, table_name: str) -> str:
        return f"{self.table_dir}/{table_name}"


@dataclass(frozen=True)
class Job:
    """A started streaming query and its output tables. As a context manager, it stops on exit."""

    query: StreamingQuery
    tables: Mapping[str, Output]
    trigger: Trigger

    @property
    def table(self) -> Output:
        """The result table, which is the first of ``tables``."""
        return next(iter(self.tables.values()))

    def read(self) -> DataFrame:
        """Read the latest committed version of the result table.

        This is safe while the stream runs, except for exports, whose files are replaced on refresh.
        """
        return self.table.read()

    def read_in_step(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the tables as of the last batch they all committed."""
        last_batch_ids = [table.version().last_batch for table in self.tables.values()]
        if None in last_batch_ids:
            return {name: table.read().limit(0) for name, table in self.tables.items()}
        return {
            name: table.read(min(last_batch_ids)) for name, table in self.tables.items()
        }

    def catch_up(self) -> "Job":
        """Block until all available input is written to the tables. Raises if the stream failed."""
        if self.trigger.interval is None:
            self.query.awaitTermination()
        else:
            self.query.processAllAvailable()
        return self

    def stop(self) -> None:
        self.query.stop()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()


def start_job(
    job_name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    tables: Mapping[str, Output],
    config: JobConfig,
    output_mode: str = "append",
    *,
    has_state: bool = False,
    load_history: Callable[[], None] | None = None,
) -> Job:
    """Start a background query that calls ``write_batch(batch_df, batch_id)`` on each micro-batch.

    Spark replays the last batch after a crash, so ``write_batch`` must pass the batch ID to every
    table write to stay idempotent. Define ``tables`` with `Table.planned` so that nothing is
    created if validation fails. ``load_history`` is called before the stream starts, unless all
    tables have committed `HISTORY_BATCH`. Set ``has_state`` for a stateful stream in append mode.
    """
    has_state = has_state or output_mode != "append"
    _validate_and_create_tables(stream.sparkSession, job_name, tables, config)
    if load_history and not all(
        _is_batch_committed(table, HISTORY_BATCH) for table in tables.values()
    ):
        load_history()

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not all(_is_batch_committed(table, batch_id) for table in tables.values()):
            write_batch(batch_df, batch_id)
        elif has_state:
            # Spark only commits a batch's state when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    num_partitions = config.state_partitions if has_state else None
    with (
        session_settings(
            stream.sparkSession,
            {SHUFFLE_PARTITIONS_KEY: num_partitions} if num_partitions else {},
        ),
        _configure_stream_writer(stream, config) as writer,
    ):
        query = (
            writer.outputMode(output_mode).foreachBatch(write_if_uncommitted).start()
        )
    return Job(query, tables, config.trigger)


def start_append_job(job_name: str, stream: DataFrame, config: JobConfig) -> Job:
    """Append a non-aggregated stream to Parquet, as a catalog table if ``config.name`` is set."""
    table = SinkTable(stream.sparkSession, config.table_dir, stream.schema, config.name)
    tables = {"rows": table}
    _validate_and_create_tables(stream.sparkSession, job_name, tables, config)
    with _configure_stream_writer(stream, config) as writer:
        writer = writer.format("parquet").option("path", table.folder.path)
        query = writer.toTable(table.name) if table.name else writer.start()
    return Job(query, tables, config.trigger)


def _validate_and_create_tables(
    spark: SparkSession, job_name: str, tables: Mapping[str, Output], config: JobConfig
) -> None:
    """Run all validation checks before creating and registering the job's tables."""
    outputs = tables.values()
    with claiming(
        job_name,
        HadoopDirectory(spark, config.progress_dir),
        [table.folder for table in outputs],
    ):
        for output in outputs:
            if isinstance(output, Table | SinkTable):
                output.verify()
    for output in outputs:
        if isinstance(output, Table):
            output.open()


def _is_batch_committed(table: Output, batch_id: int) -> bool:
    return isinstance(table, Table) and table.version().includes(batch_id)


@contextmanager
def _configure_stream_writer(
    stream: DataFrame, config: JobConfig
) -> Iterator[DataStreamWriter]:
    """Yield a writer with the job's trigger and checkpoint location. Start it inside the block."""
    spark = stream.sparkSession
    checkpoint_dir = HadoopDirectory(spark, config.progress_dir)
    on_mounted_disk = checkpoint_dir.path.startswith("file:")
    defaults = STREAM_DEFAULTS | (MOUNTED_DISK_DEFAULTS if on_mounted_disk else {})
    with session_settings(spark, defaults, override=False):
        yield config.trigger.apply(stream.writeStream).option(
            "checkpointLocation", checkpoint_dir.path
        )
