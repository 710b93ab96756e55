"""Scratch directories on shared storage and context managers for temporary session state."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ordertally.filesystem import HadoopDirectory

_settings_locks: WeakKeyDictionary[SparkSession, threading.RLock] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertally-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory, view or table name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, outside the scratch space that users clean up."""
    return f"{shared_root(spark)}/ordertally_results/{unique_name(label)}"


class Scratch:
    """A scratch directory under the shared root, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._parent = HadoopDirectory(spark, f"{shared_root(spark)}/ordertally")
        self._name = unique_name(label)
        self.path = self._parent / self._name

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._parent.remove(self._name)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back.

        This truncates the lineage in a way that tolerates executor loss, and gives Spark accurate
        size statistics for choosing a join strategy.
        """
        path = self / unique_name("rows")
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object], *, override: bool = True
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings. Streams started in the block keep their own copy.

    If ``override`` is false, settings already present in the session are left unchanged.
    """
    with _settings_locks.setdefault(spark, threading.RLock()):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                if override or original_settings[key] is None:
                    spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes, and unpersist it on exit.

    Lineage is preserved, so lost blocks are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_name(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique name for a view or external table, and drop it from the catalog on exit."""
    name = unique_name(label)
    try:
        yield name
    finally:
        if spark.catalog.tableExists(name):
            is_view = spark.catalog.getTable(name).tableType == "VIEW"
            spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {name}")
