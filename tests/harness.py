"""Test harness for feeding a streaming job one input file at a time."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordertally.operators.flatten import flatten
from ordertally.schemas import FLAT_COLUMNS
from ordertally.sources.archive import DOCUMENTS_SCHEMA
from ordertally.streaming.runner import Job, JobConfig
from tests.samples import make_arrow_table


class StreamingJobHarness:
    """Manage the input directory, output table path and checkpoint location of a job under test."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.inbox = root / "inbox"
        self.table = root / "table"
        self.progress = root / "progress"
        self.inbox.mkdir()
        self._draft = root / "draft"
        self._file_numbers = count()

    def send_lines(self, *lines: str) -> Path:
        self._draft.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return self._deliver("json")

    def send(self, *orders: dict) -> Path:
        """Write orders to a Parquet input file, for jobs that read `orders` or `items`."""
        pq.write_table(make_arrow_table(orders, DOCUMENTS_SCHEMA), self._draft)
        return self._deliver("parquet")

    def orders(self) -> DataFrame:
        return self.spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(str(self.inbox))

    def items(self) -> DataFrame:
        return flatten(self.orders(), [*FLAT_COLUMNS, "written_at"])

    def start(self, job: Callable[..., Job], *inputs, **options) -> Job:
        """Start a job on ``inputs``, or on the input directory if none are given."""
        locations = (str(self.table), str(self.progress))
        if inputs:
            return job(*inputs, JobConfig(*locations), **options)
        return job(self.spark, str(self.inbox), *locations, **options)

    def run(self, job: Callable[..., Job], *inputs, **options) -> Job:
        """Run a job until it has processed all available input."""
        with self.start(job, *inputs, **options) as running_job:
            return running_job.catch_up()

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after the batch's writes."""
        commits_dir = self.progress / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
                path.unlink()

    def _deliver(self, extension: str) -> Path:
        return self._draft.rename(
            self.inbox / f"{next(self._file_numbers)}.{extension}"
        )
