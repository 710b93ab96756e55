import pytest

from ordertally.streaming.additions import keep_order_additions
from tests.comparing import assert_same_rows
from tests.harness import StreamingJobHarness
from tests.samples import at, item, order


@pytest.mark.parametrize("spread", [1, 3])
def test_stream_join_handles_any_arrival_order_and_evicts_state(
    spark, harness, tmp_path_factory, spread
):
    items_harness = StreamingJobHarness(spark, tmp_path_factory.mktemp("lines"))

    def run_job():
        return harness.run(
            keep_order_additions, harness.orders(), items_harness.items(), spread=spread
        )

    # The two-week window spans a DST transition in the session time zone.
    timestamps = [
        at(microseconds=-1),
        at(),
        at(hours=336),
        at(hours=336, microseconds=1),
    ]
    harness.send(order(1, 5), order(1, 5), order(None, 5))
    items_harness.send(
        order(2, 5, item(7), item(7)), order(1, 6, item(8)), order(None, 5, item(9))
    )
    assert run_job().read().isEmpty()
    harness.send(order(2, 5), order(1, 5))
    items_harness.send(
        *(order(1, 5, item(i), written_at=ts) for i, ts in enumerate(timestamps))
    )
    run_job()
    harness.forget_last_batch()

    harness.send(order(3, 5, written_at=at(days=100)))
    items_harness.send(order(4, 5, item(1), written_at=at(days=100)))
    additions_df = run_job().read().select("order_id", "item_id", "added_at")
    assert_same_rows(
        additions_df, [(1, 1, at()), (1, 2, at(hours=336)), *[(2, 7, at())] * 2]
    )
    for side, expected_order_id in (("left", 3), ("right", 4)):
        reader = spark.read.format("statestore").option("joinSide", side)
        state_df = (
            reader.load(str(harness.progress)).select("value.order_id").distinct()
        )
        assert_same_rows(state_df, [(expected_order_id,)])
