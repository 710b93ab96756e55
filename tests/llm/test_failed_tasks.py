"""Test that multi-stage operators return the same rows when partly completed tasks are retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ordertally.llm.decontamination import find_contamination
from ordertally.llm.likelihood import score_likelihood
from ordertally.llm.quality import classify_quality, train_quality_model
from ordertally.llm.simhash import simhash_groups
from ordertally.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import documents, generate_text

OPERATORS = {
    "quality": lambda docs: classify_quality(
        docs, train_quality_model(docs, docs, order=1)
    ),
    "repeats": lambda docs: remove_duplicate_substrings(docs, waves=1).drop("repeats"),
    "likelihood": lambda docs: score_likelihood(docs, iterations=1),
    "simhash": simhash_groups,
    "contamination": lambda docs: find_contamination(
        docs, docs.filter("doc_id = 0").withColumnRenamed("doc_id", "item_id")
    ).selectExpr("doc_id", "n_words", "size(hit_words)", "contaminated"),
}


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each stage's first task once after it emits its rows."""

    def fail_on_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == task.attemptNumber() == 0:
            raise OSError("lost the executor")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_output(spark, name):
    docs = documents(
        spark, [(i, generate_text(i % 8, 120)) for i in range(24)], partitions=2
    )
    expected, retried = (
        OPERATORS[name](df).orderBy("doc_id").collect()
        for df in (docs, inject_task_failures(docs))
    )
    assert len(expected) == 24
    assert list(map(tuple, retried)) == [pytest.approx(tuple(row)) for row in expected]
