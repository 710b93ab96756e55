import pytest
from pyspark.errors import AnalysisException

from ordertally.llm.__main__ import main
from ordertally.llm.reports import REPORTS
from tests.llm.corpus import documents


def test_writes_report_and_fails_if_output_exists(spark, tmp_path):
    # The email address is synthetic test data.
    docs_df = documents(spark, [(1, "to ann@example.org")], partitions=1)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    args = ["personal_data", str(tmp_path), str(tmp_path / "report")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert spark.read.parquet(args[-1]).select("doc_id", "spans").collect() == [
        (1, "email:3:18")
    ]


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {report.__name__ for report in REPORTS} <= set(
        capsys.readouterr().out.split()
    )
