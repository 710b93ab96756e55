"""Replay an archived feed through a streaming job, to rebuild a table or test the job.

Archived rows are staged once, unchanged and without a shuffle, in one directory per ``batch_no``.
A batch is delivered by moving its directory into the stream's input directory, so all of its files
become visible at once. Like Spark's own checkpoints, this requires a file system with atomic
renames.
"""

import math
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from ordertally.filesystem import HadoopDirectory
from ordertally.sources.json_orders import FILE_STREAM_OPTIONS
from ordertally.streaming.runner import (
    AVAILABLE_NOW,
    LIVE,
    SHUFFLE_PARTITIONS_KEY,
    Job,
    JobConfig,
    Trigger,
)
from ordertally.workspace import Scratch

# Spark can't coalesce small state partitions, so they are sized from the input up front.
BYTES_PER_PARTITION = 4 << 20
MIN_PARTITIONS = 4

# The staged copy is read only once, so dictionary encoding isn't worth the cost. Small row groups
# let a file be split across tasks.
_COPY_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": BYTES_PER_PARTITION,
}


class ReplayedFeed:
    """An archived feed staged for replay. As a context manager, it deletes its files on exit.

    In the "text" format, the files contain only the ``raw_line`` column.
    """

    def __init__(self, rows: DataFrame, file_format: str = "parquet"):
        self.spark = rows.sparkSession
        self._scratch = Scratch(self.spark, "feed")
        self._folder = HadoopDirectory(self.spark, self._scratch.path)
        self._schema = rows.schema
        self.inbox = self._folder / "inbox"

        data_cols = ["raw_line"] if file_format == "text" else rows.columns
        staged_df = rows.select(*data_cols, col("batch_no").alias("arrival"))
        writer = staged_df.write.format(file_format).options(**_COPY_OPTIONS)
        writer.partitionBy("arrival").save(self._folder / "waiting")
        self._folder.make("inbox")
        partition_dirs = [
            name for name in self._folder.list("waiting") if name.startswith("arrival=")
        ]
        self.batches = sorted(
            int(name.removeprefix("arrival=")) for name in partition_dirs
        )
        self.size = self._folder.size("waiting")

    def __enter__(self) -> "ReplayedFeed":
        return self

    def __exit__(self, *exc_info) -> None:
        self._scratch.remove()

    def stream(self) -> DataFrame:
        """Read the delivered rows of a Parquet feed as a stream."""
        reader = self.spark.readStream.schema(self._schema).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(self.inbox)

    def deliver(self, batch_numbers: Iterable[int]) -> None:
        for batch_no in batch_numbers:
            self._folder.move(f"waiting/arrival={batch_no}", f"inbox/batch_{batch_no}")

    def halves(self) -> tuple[list[int], list[int]]:
        """Split the batch numbers in half. If the count is odd, the first half gets the extra."""
        midpoint = (len(self.batches) + 1) // 2
        return self.batches[:midpoint], self.batches[midpoint:]

    def batch_no(self, batch_id_col: str = "batch_id") -> Column:
        """Map a micro-batch ID to its archived ``batch_no`` after a batch-by-batch replay."""
        batch_numbers = lit(self.batches).cast("array<bigint>")
        return get(batch_numbers, col(batch_id_col).cast("int")).alias("batch_no")


class Replay:
    """Run a job on replayed feeds, with its table and checkpoint in a new shared scratch directory.

    ``start`` is a job function with every argument already bound except its `JobConfig`.
    """

    def __init__(
        self,
        start: Callable[[JobConfig], Job],
        *feeds: ReplayedFeed,
        name: str | None = None,
    ):
        self._start = start
        self._feeds = feeds
        spark = feeds[0].spark
        scratch = Scratch(spark, "replay")
        data_partitions = max(
            MIN_PARTITIONS, sum(feed.size for feed in feeds) // BYTES_PER_PARTITION
        )
        state_partitions = _compute_state_partitions(
            data_partitions, spark.sparkContext.defaultParallelism
        )
        max_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        self.config = JobConfig(
            scratch / "table",
            scratch / "progress",
            name=name,
            state_partitions=min(state_partitions, max_partitions),
            lookup_buckets=min(data_partitions, max_partitions),
        )

    def start(self, trigger: Trigger = LIVE) -> Job:
        """Start the job, resuming from its checkpoint if one exists."""
        return self._start(replace(self.config, trigger=trigger))

    def run_once(self) -> Job:
        """Run the job until all delivered input has been processed, then stop."""
        with self.start(AVAILABLE_NOW) as job:
            return job.catch_up()

    def batch_by_batch(self, restarts: int = 0) -> Job:
        """Replay each archived batch as one micro-batch, for jobs sensitive to batch boundaries.

        A failed job is restarted from its checkpoint up to ``restarts`` times.
        """
        (feed,) = self._feeds
        pending_batches = iter(feed.batches)
        while True:
            try:
                with self.start() as job:
                    job.catch_up()
                    for batch_no in pending_batches:
                        feed.deliver([batch_no])
                        job.catch_up()
                return job
            except StreamingQueryException:
                if restarts == 0:
                    raise
                restarts -= 1

    def in_two_runs(self) -> Job:
        """Process the first half of the batches, stop, and resume with the second half.

        When batch boundaries don't affect the result, a few large batches are cheaper than many
        small ones.
        """
        for half in (0, 1):
            for feed in self._feeds:
                feed.deliver(feed.halves()[half])
            job = self.run_once()
        return job


def replay_concurrently(feed: ReplayedFeed, *replays: Replay) -> list[Job]:
    """Run several jobs concurrently on one feed, with one micro-batch per archived batch."""
    with ExitStack() as stack:
        jobs = [stack.enter_context(replay.start()) for replay in replays]
        for batch_no in feed.batches:
            feed.deliver([batch_no])
            for job in jobs:
                job.catch_up()
    return jobs


def _compute_state_partitions(data_partitions: int, num_cores: int) -> int:
    """Return the square root of ``data_partitions``, rounded up to a multiple of ``num_cores``.

    Rounding keeps all cores busy. The result is capped at ``data_partitions`` but is never below
    `MIN_PARTITIONS`.

    Every task of a stateful operator reports a metric for every state partition, so per-batch
    metrics grow quadratically with the partition count. State is on disk, so partitions can be
    large.
    """
    task_waves = math.ceil(math.sqrt(data_partitions) / num_cores)
    return max(MIN_PARTITIONS, min(data_partitions, task_waves * num_cores))
