from functools import partial

import pytest
from pyspark.errors import AnalysisException

from ordertally.operators.totals import approx_totals, exact_totals
from ordertally.streaming.modes import OUTPUT_MODES, OutputModeError, check_output_mode
from ordertally.streaming.stateful_jobs import keep_exported_totals, keep_rewritten


def _succeeds(action, error_type: type[Exception]) -> bool:
    try:
        action()
    except error_type:
        return False
    return True


@pytest.mark.parametrize("aggregated", [False, True])
@pytest.mark.parametrize("mode", OUTPUT_MODES)
@pytest.mark.parametrize("output", ["csv", "json", "parquet", "merged"])
def test_output_mode_validation_matches_spark(harness, output, mode, aggregated):
    stream = approx_totals(harness.items()) if aggregated else harness.items()
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", str(harness.progress)
    )
    if output == "merged":
        writer.foreachBatch(lambda batch_df, batch_id: None)
    else:
        writer.format(output).option("path", str(harness.table))

    spark_accepts = _succeeds(lambda: writer.start().stop(), AnalysisException)
    check = partial(check_output_mode, mode, output, aggregated=aggregated)
    assert _succeeds(check, OutputModeError) == spark_accepts


@pytest.mark.parametrize("mode", ["update", "append", "upsert"])
def test_export_rejects_unsupported_mode_before_writing(harness, mode):
    with pytest.raises(OutputModeError, match=mode):
        harness.start(keep_exported_totals, harness.items(), output_mode=mode)
    assert not harness.table.exists() and not harness.progress.exists()


def test_spark_rejects_streaming_distinct_aggregation(harness):
    with pytest.raises(
        AnalysisException, match="Distinct aggregations are not supported"
    ):
        harness.start(keep_rewritten, "totals", exact_totals(harness.items()))
