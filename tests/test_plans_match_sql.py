"""Compare every exact report and job replay with DuckDB on regular, edge-case and empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ordertally.plans import additive_streams, feed_streams, merges, recovery
from tests.awkward_archive import write_archive
from tests.comparing import assert_matches_sql
from tests.exact_plans import EXACT_PLANS
from tests.samples import at, item, line, order

ARCHIVES = ("small_archive", "awkward_archive", "empty_archive")


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases in a thread pool, since wait time dominates on such small inputs."""
    cases = [
        (test.callspec.params["plan"], test.callspec.params["archive"])
        for test in request.session.items
        if test.function is test_plan_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (plan, archive): pool.submit(
            _run_plan, spark, plan, request.getfixturevalue(archive)
        )
        for plan, archive in cases
    }
    pool.shutdown(cancel_futures=True)


def _run_plan(spark, plan, data_dir):
    return plan(spark.newSession(), data_dir)


@pytest.mark.parametrize("archive", ARCHIVES)
@pytest.mark.parametrize("plan", EXACT_PLANS)
def test_plan_matches_its_sql(request, results, plan, archive):
    result = results[plan, archive].result()
    assert_matches_sql(result, EXACT_PLANS[plan], request.getfixturevalue(archive))


@pytest.mark.parametrize(
    "plan",
    [
        additive_streams.stream_backfill_handover,
        feed_streams.stream_live_totals_read,
        merges.totals_retract_batch,
        recovery.stream_additive_crash_replay,
        recovery.stream_update_resume_after_stop,
    ],
)
def test_batch_splitting_plans_handle_single_batch(spark, tmp_path, plan):
    order_doc = order(1, 5, item(1), batch_no=2**40)
    feed_row = (1, 1, order_doc["batch_no"], at(), line(order_doc))
    data_dir = write_archive(tmp_path, order_docs=[order_doc], order_feed=[feed_row])
    assert_matches_sql(plan(spark, data_dir), EXACT_PLANS[plan], data_dir)
