"""Tests for all reports and pipeline stages on regular, edge-case and empty corpora."""

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

import corpus_pipeline
from ordertally import llm
from ordertally.llm import pieces, quality, reports
from ordertally.llm.reports import REPORTS
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

BENCHMARK_ITEM = generate_text(50, 20)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(20, 300))] * 2,
    (21, generate_text(20, 300).upper(), None),
    (22, f"{generate_text(22, 100)} {BENCHMARK_ITEM}"),
    # The email address is synthetic test data.
    (23, f"{generate_text(23, 100)} ann@example.org", None),
    (None, generate_text(24, 100)),
    (None, None, None),
]


def write_corpus(spark: SparkSession, output_dir: Path, rows: list[tuple]) -> str:
    """Write the four tables, adding a column per name quoted in operator code to expose collisions."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    quoted_names = set(re.findall(r'"([a-z][a-z_]*)"', source))
    # Deliberately corrupt one text with an invalid UTF-8 byte.
    corrupted = expr("if(doc_id = 3, concat(text, string(X'FF')), text)")
    docs = documents(spark, rows, partitions=1).withColumn("text", corrupted)
    tables = {
        "documents": docs,
        "labels": docs.selectExpr("doc_id", "1 AS quality", "int(NULL) AS toxic"),
        "benchmark": docs.select(
            col("doc_id").alias("item_id"), lit(BENCHMARK_ITEM).alias("text")
        ),
        "embeddings": docs.selectExpr(
            "doc_id AS vec_id", "array(float(doc_id), 9F) AS embedding"
        ),
    }
    for name, table in tables.items():
        extra_columns = dict.fromkeys(
            sorted(quoted_names - set(table.columns)), lit("extra")
        )
        table.withColumns(extra_columns).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("awkward_corpus"), ROWS)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(scope="module")
def results(
    spark, awkward_corpus, empty_corpus
) -> Iterator[dict[Callable, list[Future]]]:
    """Run all jobs on both corpora in a thread pool, since jobs this small mostly sit idle."""
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        job: [
            pool.submit(job, spark.newSession(), data_dir)
            for data_dir in (awkward_corpus, empty_corpus)
        ]
        for job in [corpus_pipeline.run, *REPORTS]
    }
    pool.shutdown(cancel_futures=True)


def join_table(result: DataFrame, data_dir: str, name: str) -> DataFrame:
    return result.join(
        reports.read_table(result.sparkSession, data_dir, name), "doc_id"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_row_per_input_row(results, report):
    edge_case_df, empty_df = (future.result() for future in results[report])
    rows = edge_case_df.collect()
    assert sorted(str(row[0]) for row in rows) == sorted(str(row[0]) for row in ROWS)
    assert not any("extra" in tuple(row) for row in rows)
    assert (empty_df.collect(), empty_df.dtypes) == ([], edge_case_df.dtypes)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.repeated_passages, reports.REPEATED_PASSAGES_SQL),
        (reports.benchmark_overlap, reports.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["repeats", "overlap"],
)
def test_report_matches_reference_sql(spark, small_archive, report, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_archive}/{name}.parquet").create_view(name)
        assert_same_rows(report(spark, small_archive), connection.sql(sql).fetchall())


def test_digests_hash_pii_spans_and_benchmark_item_ids(results):
    start = len(generate_text(23, 100)) + 1
    spans = f"email:{start}:{start + 15}"
    pii_row = collect_by_id(results[reports.personal_data][0].result())[23]
    assert pii_row == (23, 1, 0, 0, 0, sha256(spans), spans)
    item_ids = sorted({str(row[0]) for row in ROWS} - {"None"})
    overlap_row = collect_by_id(results[reports.benchmark_overlap][0].result())[22]
    assert overlap_row == (22, 120, 20, len(item_ids), sha256(",".join(item_ids)), True)


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_archive):
    predicted = reports.predicted_languages(spark, medium_archive)
    rows = join_table(predicted, medium_archive, "documents").drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_threshold_separates_low_and_high_quality_text(spark, medium_archive):
    docs = reports.read_table(spark, medium_archive, "documents")
    labels = reports.read_table(spark, medium_archive, "labels")
    model = quality.train_quality_model(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0")
    )
    held_out = quality.classify_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_input_columns(
    spark, awkward_corpus, name, stage
):
    docs = reports.read_table(spark, awkward_corpus, "documents")
    result = stage(spark, docs, awkward_corpus)
    assert result.dtypes == docs.dtypes
    assert set(collect_by_id(result)[20][5:]) == {"extra"}


def test_pipeline_applies_every_stage(results):
    encoded, empty_df = (future.result() for future in results[corpus_pipeline.run])
    result = pieces.decode_documents(encoded, pieces.load_piece_model())
    rows = collect_by_id(result)
    assert result.count() == len(rows)
    assert {20, 23, None} <= set(rows) and not {0, 1, 2, 10, 21, 22} & set(rows)
    assert rows[23].decoded == f"{generate_text(23, 100)} <EMAIL>"
    assert rows[23].decoded_sha256 == sha256(rows[23].decoded)
    assert rows[23].ids_sha256 == sha256(",".join(map(str, rows[23].ids)))
    assert empty_df.isEmpty()
