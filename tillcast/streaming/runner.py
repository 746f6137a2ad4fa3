"""Helpers for running streaming queries that incrementally maintain a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.keyed import (
    get_latest_records,
    filter_by_keys,
    filter_newer_rows,
)
from tillcast.session import staged
from tillcast.sources.tables import StoredTable

# Takes a micro-batch and a tag that identifies it. The last batch may be replayed after a restart.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that maintains it."""

    table: StoredTable
    query: StreamingQuery

    def wait(self) -> DataFrame:
        """Wait for the query to terminate, then read the table. Raise the query's exception if it fails."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.table.read()


def start(
    stream: DataFrame, table: StoredTable, handler: BatchHandler, interval: str | None
) -> LiveTable:
    """Start a query that calls ``handler`` on each micro-batch, resuming from the checkpoint stored with ``table``.

    With an ``interval`` such as '1 minute', the query runs until stopped. Without one, it processes
    the available data and terminates, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.option("checkpointLocation", f"{table.folder}/checkpoint")
        .foreachBatch(lambda batch, batch_id: handler(batch, f"batch{batch_id}"))
        .trigger(**trigger)
        .start()
    )
    return LiveTable(table, query)


def upsert_newer_rows(
    table: StoredTable, batch: DataFrame, order_cols: Sequence[str], tag: str
) -> DataFrame:
    """Upsert and return the batch's latest row per key, if newer than any stored row by ``order_cols``.

    Rows are compared with the table's pre-batch snapshot, so a replay returns the same rows.
    """
    latest = get_latest_records(
        batch, sorted(table.key, key=lambda name: name != table.along), order_cols
    )
    if not table.exists(before=tag):
        return table.upsert(latest, tag)
    with staged(latest) as incoming:
        stored = filter_by_keys(
            table.read_near(incoming, before=tag), incoming.select(table.key)
        )
        return table.upsert(
            filter_newer_rows(incoming, stored, table.key, order_cols).drop("stored"),
            tag,
        )


def union_with_stored(df: DataFrame, table: StoredTable, tag: str) -> DataFrame:
    """Union ``df`` with the rows matching its keys in the pre-batch snapshot of ``table``, for re-aggregation."""
    if not table.exists(before=tag):
        return df
    stored = filter_by_keys(table.read_near(df, before=tag), df.select(table.key))
    return df.unionByName(stored.select(df.columns))


def recompute_totals(
    changes: DataFrame,
    detail_table: StoredTable,
    totals_table: StoredTable,
    aggregate: Callable[[DataFrame, Column], DataFrame],
    tag: str,
) -> None:
    """Recompute ``totals_table`` for the days or weeks of ``detail_table`` affected by ``changes``.

    The number of periods is bounded by the calendar. ``aggregate`` receives their stored rows and
    the predicate that selects them. This operation is idempotent.
    """
    is_affected = F.col(detail_table.along).isin(
        [row[0] for row in changes.select(detail_table.along).distinct().collect()]
    )
    totals_table.upsert(
        aggregate(detail_table.read_near(changes).filter(is_affected), is_affected), tag
    )
