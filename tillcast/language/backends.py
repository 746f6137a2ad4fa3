"""Pluggable backends that add LLM replies to a DataFrame of prompts."""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.operators.keyed import get_latest_records
from tillcast.session import stage

Client = Callable[[str], str]


class Backend(Protocol):
    """Interface for LLM backends.

    ``name`` identifies the backend in the call log. ``calls_per_task`` is None when calls have no cost.
    """

    name: str
    calls_per_task: int | None
    tasks_per_job: int | None

    def answer(self, calls: DataFrame) -> DataFrame:
        """Add a ``reply`` column with the response to each ``prompt``, or null if the call failed."""


@dataclass(frozen=True)
class LiveBackend:
    """Backend that makes one LLM call per row on the executors.

    Every evaluation of the result repeats the calls, so jobs use this backend through a call log.

    ``connect`` runs once per task and returns a client: a function from a prompt to a reply. An error
    in ``connect`` fails the job; a failed call logs a warning on the executor, affects only its own
    row and is not retried. An interruption loses at most ``calls_per_task`` calls per running task,
    and ``tasks_per_job`` limits the number of concurrent tasks.
    """

    connect: Callable[[], Client]
    name: str = "live"
    calls_per_task: int = 100
    tasks_per_job: int = 10_000

    @classmethod
    def of(cls, client: Client, **options) -> "LiveBackend":
        """Create a backend from a client that needs no per-task initialization."""
        return cls(lambda: client, **options)

    def answer(self, calls: DataFrame) -> DataFrame:
        connect = self.connect

        @F.arrow_udf("string")
        def call_llm(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            client = connect()
            for prompts in batches:
                yield pa.array(
                    [_try_call(client, prompt) for prompt in prompts.to_pylist()],
                    pa.string(),
                )

        # Mark the UDF as non-deterministic so the optimizer does not duplicate the call into filters.
        return calls.withColumn("reply", call_llm.asNondeterministic()("prompt"))


def _try_call(client: Client, prompt: str) -> bytes | None:
    try:
        return client(prompt).encode(errors="replace")
    except Exception as error:
        warnings.warn(
            f"A language-model call failed: {error!r}", RuntimeWarning, stacklevel=1
        )
        return None


def get_latest_forecast_replies(replies: DataFrame) -> DataFrame:
    """Return the latest recorded reply for each series and target date, even if it is invalid."""
    return get_latest_records(
        replies, ["target_date", *SERIES_KEY], ["replied_at", "reply_id"]
    )


@dataclass(frozen=True)
class RecordedBackend:
    """Backend that replays recorded forecast replies by series and date. A missing reply counts as a failed call."""

    replies: DataFrame
    name = "recorded"
    calls_per_task = tasks_per_job = None

    @cached_property
    def newest(self) -> DataFrame:
        """A map from date to latest reply for each series, computed once and reused across batches."""
        latest_replies = get_latest_forecast_replies(self.replies).dropna(
            subset=[*SERIES_KEY, "target_date"]
        )
        replies_by_date = F.map_from_entries(
            F.collect_list(F.struct("target_date", "reply"))
        )
        return stage(
            latest_replies.groupBy(SERIES_KEY).agg(replies_by_date.alias("recorded"))
        )

    def answer(self, calls: DataFrame) -> DataFrame:
        joined = calls.join(self.newest.hint("merge"), SERIES_KEY, "left")
        return joined.selectExpr(
            *SERIES_DATE_KEY,
            *calls.drop(*SERIES_DATE_KEY).columns,
            "recorded[date] AS reply",
        )
