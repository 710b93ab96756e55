import math
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, rand, when

from ordertally.filesystem import HadoopDirectory
from ordertally.operators.flatten import flatten
from ordertally.operators.totals import TOTALS_INPUT_COLUMNS
from ordertally.tables import KeyedTable, LookupTable, MergeRule, Table, open_table
from ordertally.tables.folders import FORMAT_OPTIONS, ExportFolder
from ordertally.tables.reversible import ReversibleTotals
from ordertally.tables.table import COMPACTION_FAN_IN, select_parts_to_compact
from ordertally.workspace import unique_name
from tests.comparing import assert_same_rows
from tests.samples import INFINITY, NAN, documents, make_df, item, order

SCHEMA = "key bigint, amount double"
ADDING = MergeRule.adding(["key"])
REPLACING = MergeRule.replacing(["key"])


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA).coalesce(1)


def test_new_table_is_empty_with_expected_schema(spark, path):
    table = KeyedTable(
        spark, path, f"{SCHEMA}, _working int", ADDING, name=unique_name("new")
    )
    for df in (table.read(), spark.table(table.name)):
        assert df.dtypes == [("key", "bigint"), ("amount", "double")]
        assert df.isEmpty()


def test_write_casts_to_declared_type(spark, path, rows):
    table = Table(spark, path, "key bigint, amount float")
    table.append(rows((1, 1.1)))
    assert_same_rows(table.read(), [(1, 1.100000023841858)])


def test_batch_writes_are_idempotent(spark, path, rows):
    for _ in range(2):
        table = Table(spark, path, SCHEMA)
        table.append(rows((1, 1.0)), batch_id=0)
        table.append(rows((1, 2.0)), batch_id=1)
    table.overwrite(rows(), batch_id=1)
    assert_same_rows(table.read(), [(1, 1.0), (1, 2.0)])
    assert_same_rows(table.read(as_of_batch=0), [(1, 1.0)])


def test_reader_snapshot_is_isolated_from_overwrite(spark, path, rows):
    table = Table(spark, path, SCHEMA)
    table.overwrite(rows((1, 1.0)))
    snapshot = table.read()
    table.overwrite(snapshot.withColumn("amount", col("amount") + 1))
    assert_same_rows(snapshot, [(1, 1.0)])
    assert_same_rows(table.read(), [(1, 2.0)])


def test_failed_write_leaves_table_unchanged(spark, path, rows):
    table = Table(spark, path, SCHEMA)
    table.overwrite(rows((1, 1.0)))
    failing_col = when(col("id") == 3, raise_error("disk full")).otherwise(0.0)
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(
            spark.range(4).withColumns({"key": col("id"), "amount": failing_col})
        )
    assert_same_rows(table.read(), [(1, 1.0)])


def test_merge_commits_only_on_successful_context_exit(spark, path, rows):
    table = KeyedTable(spark, path, SCHEMA, ADDING)
    with pytest.raises(RuntimeError), table.merging(rows((1, 8.0)), 0):
        raise RuntimeError
    with table.merging(rows((1, 1.0), (1, 2.0)), 0) as staged_df:
        assert_same_rows(staged_df, [(1, 3.0)])
        assert open_table(spark, path).read().isEmpty()
    with table.merging(rows((1, 1.0), (1, 2.0)), 0) as replayed_df:
        assert_same_rows(replayed_df, [(1, 3.0)])
    assert_same_rows(table.read(), [(1, 3.0)])


def test_active_writer_does_not_list_versions(spark, path, rows, monkeypatch):
    table = KeyedTable(spark, path, SCHEMA, ADDING)
    monkeypatch.delattr(HadoopDirectory, "list")
    for batch_id in (0, 1, 1):
        table.merge(rows((1, 1.0)), batch_id)
    assert_same_rows(table.read(), [(1, 2.0)])


@pytest.mark.parametrize(
    ("strict", "of_null"), [(False, [7.0]), (True, [1.0, 2.0, 4.0])]
)
def test_seeded_duplicates_are_preserved_until_matched(
    spark, path, rows, strict, of_null
):
    rule = replace(MergeRule.adding(["key"], strict_nulls=strict), keeps_repeats=True)
    table = KeyedTable(spark, path, SCHEMA, rule, name=unique_name("adopted"))
    for _ in range(2):
        table.adopt(
            rows(*((key, amount) for key in (1, 2, None) for amount in (1.0, 2.0))), -1
        )
    table.merge(rows((1, 4.0), (None, 4.0)))
    expected = [(1, 7.0), (2, 1.0), (2, 2.0), *((None, amount) for amount in of_null)]
    for _ in range(2):
        assert_same_rows(table.read(), expected)
        assert_same_rows(spark.table(table.name), expected)
        table.compact()
        table.merge(rows())


def test_open_rejects_missing_or_mismatched_table(spark, path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, path)
    KeyedTable(spark, path, SCHEMA, ADDING)
    with pytest.raises(ValueError, match="different table"):
        KeyedTable(spark, path, SCHEMA, REPLACING)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (REPLACING, [(1, 2.0), (2, None), (None, 8.0)]),
        (ADDING, [(1, 7.0), (2, 1.0), (None, 12.0)]),
        (MergeRule.greatest(["key"], ["amount"]), [(1, 5.0), (2, 1.0), (None, 8.0)]),
        (
            MergeRule.replacing(["key"], keep="amount IS NOT NULL"),
            [(1, 2.0), (None, 8.0)],
        ),
        (
            MergeRule.adding(["key"], strict_nulls=True),
            [(1, 7.0), (2, None), (None, 4.0), (None, 8.0)],
        ),
    ],
    ids=["replacing", "adding", "greatest", "deleting", "strict"],
)
def test_all_readers_see_merge_before_and_after_compaction(
    spark, path, rows, rule, expected
):
    table = KeyedTable(spark, path, SCHEMA, rule, name=unique_name("merged"))
    table.merge(rows((1, 5.0), (2, 1.0), (None, 4.0), (3, 3.0)))
    table.merge(rows((1, 2.0), (2, None), (None, 8.0), (4, 4.0)))
    for _ in range(2):
        for df in (
            table.read(),
            spark.table(table.name),
            open_table(spark, path).read(),
        ):
            assert_same_rows(df, [*expected, (3, 3.0), (4, 4.0)])
        table.compact()
    assert len(table.version().parts) == 1


def test_small_merges_apply_deletes_without_rewriting_large_part(spark, path, rows):
    rule = MergeRule.replacing(["key"], keep="amount >= 0")
    table = LookupTable(spark, path, SCHEMA, rule, lookup_by=["key"])
    table.merge(
        spark.range(50_000).select(col("id").alias("key"), rand(0).alias("amount"))
    )
    (large_part,) = table.version().parts
    for key in range(COMPACTION_FAN_IN):
        table.merge(rows((key, -1.0)))

    assert large_part in table.version().parts
    assert len(table.version().parts) == 2
    assert table.read().count() == 50_000 - COMPACTION_FAN_IN
    assert table.lookup(rows((0, 0.0), (99, 0.0), (99, 0.0)).select("key")).count() == 1


def test_compaction_bounds_part_count_and_write_amplification():
    num_batches = 100_000
    part_sizes = {}
    rewritten_size = 0
    for batch in range(num_batches):
        part_sizes[f"batch {batch}"] = 1
        if to_compact := select_parts_to_compact(part_sizes, INFINITY):
            part_sizes[f"up to {batch}"] = size = sum(map(part_sizes.pop, to_compact))
            rewritten_size += size
        assert len(part_sizes) <= COMPACTION_FAN_IN + math.log2(num_batches)
    assert rewritten_size / num_batches <= math.log2(num_batches) / 2


@pytest.mark.parametrize("poison", [NAN, INFINITY, 2.0**100])
def test_retracting_batch_restores_previous_totals(spark, path, poison):
    orders = documents(
        spark,
        order(1, 5, item(1, 0.25)),
        order(2, 6, item(2, None)),
        order(1, 5, item(3, poison), batch_no=1),
        order(3, 6, item(4), batch_no=1),
        order(4, 7, item(5), batch_no=1),
    )
    items = flatten(orders, [*TOTALS_INPUT_COLUMNS, "batch_no"])
    table = ReversibleTotals(spark, path)
    table.load(items, [0, 1])
    table.load(items, [1])
    assert_same_rows(
        table.read(), [(5, 2, 2, poison), (6, 2, 2, 10.0), (7, 1, 1, 10.0)]
    )

    for _ in range(2):
        ReversibleTotals(spark, path).retract(items.filter("batch_no = 1"), 1)
        assert_same_rows(table.read(), [(5, 1, 1, 0.25), (6, 1, 1, None)])
    assert table.loaded_batches() == {0}


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_refresh_overwrites_previous_rows(spark, path, rows, file_format):
    latest = [(None, None), (1, 0.1 + 0.2), (2, NAN), (3, -INFINITY)]
    folder = ExportFolder(spark, path, file_format, SCHEMA)
    assert folder.read().isEmpty()
    folder.refresh(rows((9, 9.0)))
    folder.refresh(rows(*latest))
    assert_same_rows(folder.read(), latest)
