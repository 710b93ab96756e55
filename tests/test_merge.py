import pytest
from pyspark.errors import PySparkException

from ordertally.operators import merge
from ordertally.operators.totals import BY_CUSTOMER
from ordertally.schemas import TOTALS_DDL
from ordertally.sources.archive import CHANGES_DDL
from tests.comparing import assert_same_rows
from tests.samples import make_df

UNTOUCHED_ROWS = [(9, 1, 1, 9.0), (9, 1, 1, 9.0)]
INSERTED_ROW = (3, 1, 1, 3.0)


@pytest.fixture(scope="module")
def target(spark):
    rows = [
        (1, 5, 5, 50.0),
        (1, 1, 1, 1.0),
        (2, 2, 2, 20.0),
        (None, 1, 1, 4.0),
        *UNTOUCHED_ROWS,
    ]
    return make_df(spark, rows, TOTALS_DDL)


@pytest.fixture(scope="module")
def source(spark):
    return make_df(
        spark,
        [(1, 1, 2, 8.0), (2, 1, 1, None), (None, 2, 2, 2.0), INSERTED_ROW],
        TOTALS_DDL,
    )


def test_merge_replace_is_idempotent(target, source):
    expected = [
        (1, 1, 2, 8.0),
        (2, 1, 1, None),
        (None, 2, 2, 2.0),
        INSERTED_ROW,
        *UNTOUCHED_ROWS,
    ]
    merged_df = merge.merge_replace(target, source, BY_CUSTOMER)
    assert_same_rows(merged_df, expected)
    assert_same_rows(merge.merge_replace(merged_df, source, BY_CUSTOMER), expected)


def test_strict_merge_replace_never_matches_null_keys(target, source):
    merged_df = merge.merge_replace(target, source, BY_CUSTOMER, strict_nulls=True)
    assert_same_rows(
        merged_df.filter("customer_id IS NULL"), [(None, 1, 1, 4.0), (None, 2, 2, 2.0)]
    )


def test_merge_replace_rejects_duplicate_source_keys(target, source):
    with pytest.raises(PySparkException, match="ambiguous merge"):
        merge.merge_replace(target, source.union(source), BY_CUSTOMER).collect()


def test_merge_additive_skips_null_amounts(target, source):
    expected = [
        (1, 7, 8, 59.0),
        (2, 3, 3, 20.0),
        (None, 3, 3, 6.0),
        INSERTED_ROW,
        *UNTOUCHED_ROWS,
    ]
    assert_same_rows(merge.merge_additive(target, source, BY_CUSTOMER), expected)


def test_strict_merge_additive_follows_sql_null_semantics(target, source):
    null_key_rows = [(None, 1, 1, 4.0), (None, 2, 2, 2.0)]
    expected = [
        (1, 7, 8, 59.0),
        (2, 3, 3, None),
        *null_key_rows,
        INSERTED_ROW,
        *UNTOUCHED_ROWS,
    ]
    assert_same_rows(
        merge.merge_additive(target, source, BY_CUSTOMER, strict_nulls=True), expected
    )


def test_distinguishes_exact_duplicates_from_conflicting_source_rows(spark, target):
    rows = [
        (1, 1, 1, 1.0, 0),
        (1, 1, 1, None, 0),
        (1, 2, 2, 2.0, 1),
        *[(7, 1, 1, None, 0)] * 3,
    ]
    conflicts_df = merge.source_conflicts(make_df(spark, rows, CHANGES_DDL), target)
    assert_same_rows(
        conflicts_df, [(0, 1, 2, 2, "conflict", 2), (0, 7, 3, 1, "repeat", 0)]
    )


def test_deltas_use_last_non_null_amount_and_flag_decreases(spark):
    changes_df = make_df(
        spark, [(1, 2, 4, 10.0, 0), (1, 3, 5, None, 3), (1, 1, 6, 4.0, 4)], CHANGES_DDL
    )
    expected = [
        (1, 0, 2, 4, 10.0, False),
        (1, 3, 1, 1, None, False),
        (1, 4, -2, 1, -6.0, True),
    ]
    assert_same_rows(merge.totals_to_deltas(changes_df), expected)
