"""Persistent log of all LLM calls, used as a cache to avoid sending or paying for a call twice."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.language.backends import Backend
from tillcast.session import stage
from tillcast.sources import files
from tillcast.sources.tables import StoredTable


def filter_unanswered(df: DataFrame, results: StoredTable) -> DataFrame:
    """Return the rows whose key is not in ``results``. Reads of a clustered table are pruned to match ``df``."""
    if not results.exists():
        return df
    return df.join(results.read_near(df), results.key, "left_anti").select(df.columns)


class CallLog:
    """A log of LLM calls with their prompts and raw replies, stored under ``folder``.

    A call is identified by its backend name, its prompt and the values of its ``key_columns``.
    """

    def __init__(self, spark: SparkSession, folder: str, key_columns: list[str]):
        self.table = StoredTable(spark, folder, ["call_id"], key_columns)

    def ask(
        self, calls: DataFrame, backend: Backend, sequence_number: Column | None = None
    ) -> DataFrame:
        """Add a ``reply`` column to ``calls``, which must be distinct. Only unlogged calls are sent to the backend.

        Each task makes about ``backend.calls_per_task`` calls, consecutive if ``sequence_number`` is given,
        and commits its replies as soon as it finishes. Tasks run in parallel, and an interrupted run loses
        only the calls of unfinished tasks. Failed calls are logged with a null reply and are not retried.
        """
        key_json = F.to_json(
            F.struct(F.lit(backend.name).alias("backend"), *self.table.cluster_by)
        )
        calls = calls.withColumn("call_id", F.sha2(F.concat(key_json, "prompt"), 256))
        if not self.recover():
            self._send(calls, backend, sequence_number)
            return self.table.read()
        calls = stage(calls)
        self._send(filter_unanswered(calls, self.table), backend, sequence_number)
        return calls.join(
            self.table.read_near(calls).select("call_id", "reply").hint("merge"),
            "call_id",
        )

    def recover(self) -> bool:
        """Upsert the replies committed by finished tasks and return whether the table now exists."""
        spark = self.table.spark
        folder = self._progress_folder()
        if any(name.startswith("part-") for name in files.list_names(spark, folder)):
            self.table.upsert(spark.read.parquet(folder).dropDuplicates(["call_id"]))
        return self.table.exists()

    def _progress_folder(self) -> str:
        """Return the staging folder for unmerged replies. Each table version gets a new, empty folder."""
        latest_version = self.table.newest()
        return f"{self.table.folder}/progress/{latest_version.number if latest_version else 0:08d}"

    def _send(
        self, calls: DataFrame, backend: Backend, sequence_number: Column | None
    ) -> None:
        if backend.calls_per_task is None:
            self.table.upsert(backend.answer(calls))
            return
        calls = stage(calls)
        num_tasks = max(1, math.ceil(calls.count() / backend.calls_per_task))
        task_key = (
            F.hash("call_id")
            if sequence_number is None
            else F.floor(sequence_number / backend.calls_per_task)
        )
        calls = calls.withColumn("task", F.pmod(task_key, F.lit(num_tasks)).cast("int"))
        if num_tasks > backend.tasks_per_job:
            calls = stage(calls.repartitionByRange("task").sortWithinPartitions("task"))
        for start in range(0, num_tasks, backend.tasks_per_job):
            num_partitions = min(backend.tasks_per_job, num_tasks - start)
            partition_id = F.col("task") - start
            batch = calls.filter(
                F.col("task").between(start, start + num_partitions - 1)
            ).repartitionById(num_partitions, partition_id)
            writer = backend.answer(batch.drop("task")).write.mode("append")
            writer.option(
                "mapreduce.fileoutputcommitter.algorithm.version", "2"
            ).parquet(self._progress_folder())
            self.recover()
