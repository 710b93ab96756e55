"""Result tables on plain Parquet, for Spark deployments without a MERGE-capable table format."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from ordertally.filesystem import HadoopDirectory
from ordertally.operators.joins import BROADCAST_ROWS
from ordertally.operators.merge_rules import BASELINE_VERSION, VERSION_COLUMN, MergeRule
from ordertally.schemas import as_schema
from ordertally.tables.commits import RETENTION_SECONDS, Commits, Parts, Version
from ordertally.workspace import temporary_name

# Minimum number of eligible parts required to trigger automatic compaction.
COMPACTION_FAN_IN = 8

# Column that stores the hash of the lookup key.
_LOOKUP_HASH = "_lookup_hash"


class Table:
    """A versioned table supporting append and overwrite. Opening a new path creates an empty table.

    Writes accept an optional, increasing micro-batch ID for idempotency: batches that are already
    committed are skipped.

    Reads select the SQL expressions in ``shown``, which defaults to all columns except internal
    ones (prefixed with an underscore). If ``name`` is set, a catalog view with that name is
    updated on every commit so the table can be queried with SQL.
    """

    # Parts of at least this size are excluded from automatic compaction.
    _settled_bytes: float = 1 << 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        shown: Sequence[str] | None = None,
        name: str | None = None,
        retention_seconds: float = RETENTION_SECONDS,
        open_now: bool = True,
    ):
        self.spark = spark
        self.schema = as_schema(schema)
        self.name = name
        self.folder = HadoopDirectory(spark, path)
        self.commits = Commits(self.folder, retention_seconds)
        public_columns = [
            f"`{column}`" for column in self.schema.names if not column.startswith("_")
        ]
        self._shown = list(shown or public_columns)
        if open_now:
            self.verify()
            self.open()

    @classmethod
    def planned(cls, *args, **options) -> Self:
        """Define a table, deferring storage and catalog access until `start_job` accepts its job."""
        return cls(*args, **options, open_now=False)

    def verify(self) -> None:
        """Raise if the path holds a different table definition or another table uses the name."""
        if (
            self.commits.exist()
            and (stored_definition := self.version().definition) != self._definition()
        ):
            raise ValueError(
                f"{self.folder.path} holds a different table: {stored_definition}"
            )
        if self.name and self.spark.catalog.tableExists(self.name):
            entry = self.spark.catalog.getTable(self.name)
            if entry.tableType != "VIEW" or entry.description not in (
                None,
                self.folder.path,
            ):
                raise ValueError(f"the name {self.name} belongs to another table")

    def open(self) -> None:
        """Create the table if it does not exist, and publish its catalog view if it has a name."""
        if not self.commits.exist():
            self.commits.add(self._first_version())
        self._publish(self.version())

    def version(self) -> Version:
        return self.commits.latest()

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the latest snapshot, or one as of a recent batch. Later commits don't affect it."""
        return self._rows(self.commits.latest(as_of_batch).parts).selectExpr(
            *self._shown
        )

    def append(
        self, rows: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Append rows. ``notes`` is stored as commit metadata and exposed through `version`."""
        current_version = self.version()
        if not current_version.includes(batch_id):
            part = self._write(self._to_store(rows, current_version))
            self._commit(
                current_version.followed_by(
                    current_version.parts | part, batch_id, notes
                )
            )

    @contextmanager
    def appending(
        self, rows: DataFrame, batch_id: int | None = None
    ) -> Iterator[DataFrame]:
        """Like `append`, but yield the new rows and defer the commit until the block exits.

        Update downstream tables inside the block. They read the staged files instead of
        recomputing the rows, and after a crash they still see this table's previous version.
        """
        current_version = self.version()
        prepared_df = self._to_store(rows, current_version)
        if current_version.includes(batch_id):
            yield prepared_df.select(*self.schema.names)
        else:
            part = self._write(prepared_df)
            yield self._scan(part).select(*self.schema.names)
            self._commit(
                current_version.followed_by(current_version.parts | part, batch_id)
            )

    def overwrite(
        self, rows: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Replace all rows. ``rows`` may be derived from this table."""
        current_version = self.version()
        if not current_version.includes(batch_id):
            part = self._write(self._to_store(rows, current_version))
            self._commit(current_version.followed_by(part, batch_id, notes))

    def compact(self) -> None:
        """Compact the table into a single part so that reads are a plain Parquet scan."""
        current_version = self.version()
        if len(current_version.parts) > 1:
            self._compact(current_version, current_version.parts)

    def _definition(self) -> dict:
        return {"schema": self.schema.simpleString(), "shown": self._shown}

    def _first_version(self) -> Version:
        return Version(self._definition())

    def _stored_schema(self) -> StructType:
        return self.schema

    def _to_store(self, rows: DataFrame, current_version: Version) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _rows(self, parts: Collection[str], whole_table: bool = True) -> DataFrame:
        return self._scan(parts)

    def _rows_sql(self, parts: Collection[str]) -> str:
        return self._scan_sql(parts)

    def _scan(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return self.spark.sql(f"SELECT * FROM {self._scan_sql(parts)}")
        paths = [self.folder / part for part in parts]
        return self.spark.read.schema(self._stored_schema()).parquet(*paths)

    def _scan_sql(self, parts: Collection[str]) -> str:
        if parts:
            return f"parquet.`{self._pattern(parts)}`"
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._stored_schema()
        )
        return f"(SELECT {null_columns} WHERE false)"

    def _pattern(self, parts: Collection[str]) -> str:
        return f"{self.folder.path}/{{{','.join(parts)}}}"

    def _write(self, rows: DataFrame) -> Parts:
        part = self.commits.new_part()
        self._save(rows, self.folder / part)
        return {part: self.folder.size(part)}

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _commit(self, version: Version) -> None:
        self.commits.add(version)
        self._publish(version)
        if parts_to_compact := select_parts_to_compact(
            version.parts, self._settled_bytes
        ):
            self._compact(version, parts_to_compact)

    def _compact(
        self, current_version: Version, parts_to_compact: Collection[str]
    ) -> None:
        retained_parts = {
            part: size
            for part, size in current_version.parts.items()
            if part not in parts_to_compact
        }
        compacted_part = self._write(
            self._rows(parts_to_compact, whole_table=not retained_parts)
        )
        self._commit(current_version.followed_by(retained_parts | compacted_part))

    def _publish(self, version: Version) -> None:
        if self.name:
            # Use ALTER VIEW: replacing a view drops it first, which could break concurrent readers.
            if self.spark.catalog.tableExists(self.name):
                statement = f"ALTER VIEW {self.name}"
            else:
                statement = f"CREATE VIEW {self.name} COMMENT {self.folder.path!r}"
            columns = ", ".join(self._shown)
            source_sql = self._rows_sql(version.parts)
            self.spark.sql(f"{statement} AS SELECT {columns} FROM {source_sql}")


class KeyedTable(Table):
    """A table with one row per key, upserted according to its `MergeRule`.

    Uses merge-on-read: a merge writes only the source rows, so its cost depends on the batch size
    rather than the table size. Rows with the same key are merged at read time, and compaction
    materializes the result.
    """

    _settled_bytes = float("inf")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        rule: MergeRule,
        **options,
    ):
        self.rule = rule
        super().__init__(spark, path, schema, **options)

    def merge(
        self, source: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Upsert ``source`` using the merge rule, leaving unmatched target rows unchanged."""
        self.append(source, batch_id, notes)

    def merging(
        self, source: DataFrame, batch_id: int | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Merge with a deferred commit (see `appending`). Yield the source with one row per key."""
        return self.appending(source, batch_id)

    def adopt(self, rows: DataFrame, batch_id: int) -> None:
        """Load another table's rows as a baseline, without deduplicating them.

        Intended for rules with ``keeps_repeats``. Missing columns are filled with nulls.
        """
        missing_columns = {
            name: lit(None) for name in self.schema.names if name not in rows.columns
        }
        current_version = self.version()
        if not current_version.includes(batch_id):
            typed_df = super()._to_store(
                rows.withColumns(missing_columns), current_version
            )
            part = self._write(
                typed_df.withColumn(
                    VERSION_COLUMN, lit(BASELINE_VERSION).cast("bigint")
                )
            )
            self._commit(
                current_version.followed_by(current_version.parts | part, batch_id)
            )

    def _definition(self) -> dict:
        return super()._definition() | {"rule": asdict(self.rule)}

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(VERSION_COLUMN, LongType())])

    def _to_store(self, rows: DataFrame, current_version: Version) -> DataFrame:
        next_version = lit(current_version.number + 1).cast("bigint")
        return self.rule.prepare(rows, self.schema).withColumn(
            VERSION_COLUMN, next_version
        )

    def _rows(self, parts: Collection[str], whole_table: bool = True) -> DataFrame:
        merged_df = self._combine(self._scan(parts), parts)
        # Retain tombstones while an older part may still contain the deleted row.
        return merged_df.filter(self.rule.keep) if whole_table else merged_df

    def _rows_sql(self, parts: Collection[str]) -> str:
        if len(parts) > 1:
            return self.rule.combine_sql(self._scan_sql(parts), self.schema)
        return f"{self._scan_sql(parts)} WHERE {self.rule.keep}"

    def _combine(self, stored_df: DataFrame, parts: Collection[str]) -> DataFrame:
        return (
            self.rule.combine(stored_df, self.schema) if len(parts) > 1 else stored_df
        )


class LookupTable(KeyedTable):
    """A keyed table that supports batch lookups on ``lookup_by`` without a full table shuffle.

    Parts are written with Spark bucketing, so a join shuffles only the batch side. ``buckets``
    defaults to the session's shuffle partition count and is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        rule: MergeRule,
        lookup_by: Sequence[str],
        buckets: int | None = None,
        **options,
    ):
        self._lookup_by = list(lookup_by)
        self._first_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        super().__init__(spark, path, schema, rule, **options)

    def lookup(self, batch_df: DataFrame) -> DataFrame:
        """Return rows matching a key in the materialized ``batch_df``, with internal columns."""
        parts = self.version().parts
        lookup_key = struct(
            *(col(name).cast(self.schema[name].dataType) for name in self._lookup_by)
        )
        keys_df = batch_df.select(
            xxhash64(lookup_key).alias("_hash"), lookup_key.alias("_key")
        ).distinct()
        # Use BETWEEN: an equality predicate would become a join key and prevent the bucketed join.
        key_matches = lookup_key.between(col("_key"), col("_key"))
        join_condition = (col(_LOOKUP_HASH) == col("_hash")) & key_matches
        join_strategy = (
            "broadcast" if batch_df.count() <= BROADCAST_ROWS else "shuffle_hash"
        )
        matched_df = self._bucketed_scan(parts).join(
            keys_df.hint(join_strategy), join_condition, "left_semi"
        )
        return (
            self._combine(matched_df, parts)
            .filter(self.rule.keep)
            .select(*self.schema.names)
        )

    def _definition(self) -> dict:
        return super()._definition() | {"lookup_by": self._lookup_by}

    def _first_version(self) -> Version:
        return Version(self._definition(), notes={"buckets": self._first_buckets})

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_LOOKUP_HASH, xxhash64(*self._lookup_by))

    def _save(self, rows: DataFrame, path: str) -> None:
        num_buckets = self.version().notes["buckets"]
        # Rebalance to write one file per bucket, unless Spark splits an oversized partition.
        bucketed_df = self._hashed(rows).withColumn(
            "_bucket", pmod(F.hash(_LOOKUP_HASH), num_buckets)
        )
        writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
        with temporary_name(rows.sparkSession, "part") as name:
            writer.bucketBy(num_buckets, _LOOKUP_HASH).saveAsTable(
                name, "parquet", path=path
            )

    def _bucketed_scan(self, parts: Collection[str]) -> DataFrame:
        """Scan the parts through a temporary bucketed table.

        Spark reads bucketing metadata only from the catalog, and needs it only during planning.
        """
        empty_df = self._hashed(self._scan([]))
        if not parts:
            return empty_df
        with temporary_name(self.spark, "parts") as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({empty_df.schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({_LOOKUP_HASH}) INTO {self.version().notes["buckets"]} BUCKETS
                LOCATION {self._pattern(parts)!r}"""
            )
            return self.spark.table(name)


def open_table(spark: SparkSession, path: str, **options) -> Table:
    """Open an existing table using only its path, e.g. from another application."""
    definition = Commits(HadoopDirectory(spark, path)).latest().definition
    if "rule" not in definition:
        return Table(spark, path, **definition, **options)
    rule = MergeRule(**definition.pop("rule"))
    table_class = LookupTable if "lookup_by" in definition else KeyedTable
    return table_class(spark, path, rule=rule, **definition, **options)


def select_parts_to_compact(parts: Parts, size_threshold_bytes: float) -> list[str]:
    """Select the newest parts, back to the oldest one no larger than all newer parts combined.

    The search stops at the first part of at least ``size_threshold_bytes``. Return an empty list
    if fewer than `COMPACTION_FAN_IN` parts qualify.

    This bounds write amplification: a row is rewritten at most once each time the table doubles,
    and the number of parts grows logarithmically with table size.
    """
    candidates = []
    cumulative_bytes = 0
    selected_parts = []
    for part, size in reversed(parts.items()):
        if size >= size_threshold_bytes:
            break
        candidates.append(part)
        if size <= cumulative_bytes:
            selected_parts = list(candidates)
        cumulative_bytes += size
    return selected_parts if len(selected_parts) >= COMPACTION_FAN_IN else []
