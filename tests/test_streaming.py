"""Streaming tests with out-of-order and duplicate input, and failures between a batch's write and its commit."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, get_executed_plan
from tillcast.columns import SERIES_DAY_KEY
from tillcast.sources.inputs import InputFolder
from tillcast.sources.tables import StoredTable
from tillcast.streaming import monitoring, prices, requests, sales

FEED, LINES, REPLIES, REQUESTS = STREAMS = (
    "sales_feed",
    "price_lines",
    "forecast_replies",
    "forecast_requests",
)

# Maps each expected result to its job, streaming inputs and static inputs.
JOBS = {
    "stream_sales_upsert": (sales.follow_daily_sales, [FEED], ["calendar"]),
    "stream_lag_features": (sales.follow_lag_features, [FEED], ["export", "calendar"]),
    "stream_item_profile": (sales.follow_item_profiles, [FEED], ["calendar"]),
    "stream_store_totals": (sales.follow_store_totals, [FEED], ["calendar", "prices"]),
    "stream_price_upsert": (prices.follow_prices, [LINES], ["prices"]),
    "stream_reply_health": (monitoring.follow_reply_health, [REPLIES], []),
    "stream_forecast_errors": (
        monitoring.follow_forecast_errors,
        [REPLIES, FEED],
        ["calendar"],
    ),
    "stream_predict_requests": (
        requests.serve_requests,
        [REQUESTS],
        ["features", "calendar", "forecaster", "recorded_replies"],
    ),
}


@pytest.fixture
def deliver(tiny, tmp_path):
    """Return a function that writes a slice of each randomly ordered input table to its stream's source directory."""

    def write_slice(start: float, end: float) -> None:
        for name in STREAMS:
            table = pq.read_table(f"{tiny.folder}/{name}.parquet")
            permutation = random.Random(name).sample(range(len(table)), len(table))
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            rows = table.take(permutation)[
                int(start * len(table)) : int(end * len(table))
            ]
            pq.write_table(
                rows, tmp_path / f"{name}.parquet" / f"{start}-{end}.parquet"
            )

    return write_slice


@pytest.mark.parametrize("name", JOBS)
def test_results_match_after_duplicates_and_restarts(
    name, data, tiny, warehouse, deliver, tmp_path, monkeypatch
):
    job, streams, tables = JOBS[name]
    source = InputFolder(data.spark, str(tmp_path))

    def start_job():
        return job(
            *map(source.stream, streams),
            *(getattr(data, table) for table in tables),
            warehouse,
        )

    deliver(0, 0.4)
    first_run = start_job()
    first_run.wait()
    assert not first_run.query.lastProgress["stateOperators"]

    real_upsert = StoredTable.upsert

    def upsert_then_fail(table, *args):
        written = real_upsert(table, *args)
        if table.folder == first_run.table.folder:
            raise InterruptedError
        return written

    deliver(0.3, 0.8)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        start_job().wait()

    deliver(0.8, 1)
    deliver(0, 0.1)
    expected = tiny.table(name)
    assert_same_rows(start_job().wait().select(expected.column_names), expected)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_batch(name, data, warehouse, deliver, tmp_path):
    job, streams, tables = JOBS[name]
    deliver(0, 0)
    input_streams = map(InputFolder(data.spark, str(tmp_path)).stream, streams)
    df = job(
        *input_streams, *(getattr(data, table) for table in tables), warehouse
    ).wait()
    assert df.isEmpty() == (name != "stream_price_upsert")


def test_running_stream_quarantines_rejected_reports(data, tiny, warehouse):
    stream = sales.follow_daily_sales(
        data.stream(FEED), data.calendar, warehouse, interval="1 second"
    )
    try:
        stream.query.processAllAvailable()
        assert stream.query.isActive
    finally:
        stream.query.stop()
    rejected = tiny.table("validate_sales_feed", "delay_days IS NULL").drop_columns(
        "delay_days"
    )
    assert_same_rows(
        warehouse.rejected_reports.read().selectExpr("report_id", "reason AS status"),
        rejected,
    )


def test_recomputing_lags_shuffles_only_affected_series(data, warehouse):
    reports = warehouse.table("reports", SERIES_DAY_KEY, "d")
    changes = reports.upsert(
        data.current_reports.filter("item_id = 'gap'").select(*SERIES_DAY_KEY, "sales")
    )
    plan_lines = get_executed_plan(
        sales._recompute_affected_features(changes, reports, data.export)
    ).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if re.search(r"FileScan parquet \[.*d_\d+#", line)
    )
    downstream_node = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Exchange|Join", line)
    )
    assert "BroadcastHashJoin" in downstream_node and "LeftSemi" in downstream_node
