"""Training rows packed into cached blocks for iterative model fitting.

A block is a single DataFrame row that holds tens of thousands of training rows as NumPy buffers, which
avoids per-row conversion. Each pass ships the current model to the executors and returns only sums.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillcast.session import materialize, staged

BLOCK_ROWS = 50_000
# Keeps a block's dictionary codes within 16 bits, regardless of Spark's batch size.
MAX_BLOCK_ROWS = 1 << 16
BLOCK_BATCH_BYTES = 512 << 10
MERGE_FAN_IN = 32
BLOCKS_PER_FILE = 32
BLOCKS_PER_TASK = 200
SCRATCH_BYTES = 16 << 20

Block = dict[str, np.ndarray]
# The dtype of each buffer in a block, or None if it varies between blocks.
Layout = dict[str, np.dtype | None]

_SUMS_LAYOUT = {"sums": np.dtype(float)}
_ENCODED_LAYOUT = {"batch": np.dtype(np.uint8)}
_SCHEMA = StructType([StructField("block", BinaryType())])


class SparseSums(NamedTuple):
    """A sparse vector of length ``size``, defined as the sum of the (indices, values) pairs in ``parts``."""

    size: int
    parts: list[tuple[np.ndarray, np.ndarray]]


BlockAggregator = Callable[[Block], np.ndarray | SparseSums]


@contextmanager
def _arrow_batch_byte_limit(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Set the Arrow batch byte limit for this thread's jobs. A session-level setting takes precedence."""
    sc = spark.sparkContext
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous = sc.getLocalProperty(key)
    sc.setLocalProperty(key, str(max_bytes))
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous)


def row_limited_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches by row count only, for narrow numeric rows.

    To enforce a byte limit, Spark checks the batch size after every row, which for narrow rows takes
    several times as long as the transfer itself.
    """
    return _arrow_batch_byte_limit(spark, 2**31 - 1)


def _serialize_block(block: Block, layout: Layout) -> pa.RecordBatch:
    """Serialize a block to one binary value: a header of dtypes and lengths, then the 8-byte-aligned buffers."""
    buffers = [np.asarray(block[name], dtype) for name, dtype in layout.items()]
    header = np.array(
        [(ord(buffer.dtype.char), buffer.size) for buffer in buffers], np.int64
    )
    payload = b"".join(
        buffer.tobytes() + bytes(-buffer.nbytes % 8) for buffer in (header, *buffers)
    )
    return pa.record_batch({"block": [payload]})


def _deserialize_block(stored: bytes | pa.Buffer, layout: Layout) -> Block:
    header = np.frombuffer(stored, np.int64, 2 * len(layout))
    block, offset = {}, header.nbytes
    for name, (type_code, size) in zip(
        layout, header.reshape(-1, 2).tolist(), strict=True
    ):
        block[name] = np.frombuffer(stored, chr(type_code), size, offset)
        offset += 8 * math.ceil(block[name].nbytes / 8)
    return block


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], layout: Layout
) -> Iterator[Block]:
    return (
        _deserialize_block(value.as_buffer(), layout)
        for batch in batches
        for value in batch["block"]
    )


def downcast_integers(numbers: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest unsigned dtype that fits. Return them unchanged if any is negative."""
    return (
        numbers
        if numbers.min(initial=0) < 0
        else numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Coalesce incoming Arrow batches into batches of about ``size`` rows."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += batch.num_rows
        if num_rows >= size:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(pending)


def _iter_block_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        yield from (
            batch.slice(offset, MAX_BLOCK_ROWS)
            for offset in range(0, batch.num_rows, MAX_BLOCK_ROWS)
        )


class CompressedRows(NamedTuple):
    """Rows of the given ``dtypes``, stored as one compressed Arrow batch per row of ``batches``."""

    batches: DataFrame
    dtypes: list[tuple[str, str]]


Rows = DataFrame | CompressedRows


def _dictionary_encode(values: pa.Array) -> pa.DictionaryArray:
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return pa.DictionaryArray.from_arrays(codes, encoded.dictionary)


@contextmanager
def coded_rows(rows: DataFrame, columns: Sequence[str]) -> Iterator[CompressedRows]:
    """Stage ``rows`` in shared storage for the duration of the context, with ``columns`` dictionary-encoded.

    Rows are computed once, and rereading them has no per-row JVM overhead. Regardless of input partitioning,
    batches are assigned evenly and deterministically to tasks of bounded size, balanced across cores.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_block_batches(batches):
            arrays = dict(zip(batch.schema.names, batch.columns, strict=True))
            encoded = pa.record_batch(
                arrays | {name: _dictionary_encode(batch[name]) for name in columns}
            )
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
            with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
                writer.write(encoded)
            yield _serialize_block(
                {"batch": np.frombuffer(sink.getvalue(), np.uint8)}, _ENCODED_LAYOUT
            )

    spark, batches = rows.sparkSession, rows.mapInArrow(encode_batches, _SCHEMA)
    batches = batches.withColumns(
        {"source": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
    )
    with ExitStack() as stack:
        with row_limited_batches(spark):
            staged_df = stack.enter_context(
                staged(batches, maxRecordsPerFile=BLOCKS_PER_FILE, compression="none")
            )
        num_blocks = max(staged_df.count(), 1)
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = min(
            num_blocks,
            num_cores * math.ceil(num_blocks / (num_cores * BLOCKS_PER_TASK)),
        )
        # The low 33 bits of monotonically_increasing_id are the batch's index within its source partition.
        task_id = F.pmod(
            F.col("source") + F.col("number") % (1 << 33), F.lit(num_tasks)
        ).cast("int")
        yield CompressedRows(
            staged_df.repartitionById(num_tasks, task_id)
            .sortWithinPartitions("number")
            .select("block"),
            rows.dtypes,
        )


def map_batches(
    rows: Rows, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each block-sized batch. Evaluate the result within :func:`arrow_batch_context`."""

    def map_uncompressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _iter_block_batches(batches))

    def map_compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for block in _deserialize_blocks(batches, _ENCODED_LAYOUT):
            yield from map(
                func, pa.ipc.open_stream(pa.py_buffer(block["batch"]), options=options)
            )

    if isinstance(rows, CompressedRows):
        return rows.batches.mapInArrow(map_compressed, schema)
    return rows.mapInArrow(map_uncompressed, schema)


def arrow_batch_context(rows: Rows) -> AbstractContextManager:
    """Return a context manager that sets a suitable Arrow batch size for transferring ``rows`` to Python."""
    if isinstance(rows, CompressedRows):
        return _arrow_batch_byte_limit(rows.batches.sparkSession, BLOCK_BATCH_BYTES)
    return row_limited_batches(rows.sparkSession)


def _partial_sums(
    df: DataFrame, layout: Layout, aggregator: BlockAggregator
) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Allocate and free a large array so that glibc reuses scratch memory instead of calling mmap per block.
        np.empty(SCRATCH_BYTES, np.uint8)
        total = None
        for sums in map(aggregator, _deserialize_blocks(batches, layout)):
            if total is None:
                total = np.zeros(sums.size)
            if isinstance(sums, SparseSums):
                for indices, values in sums.parts:
                    np.add.at(total, indices, values)
            else:
                total += sums
        if total is not None:
            yield _serialize_block({"sums": total}, _SUMS_LAYOUT)

    return df.mapInArrow(sum_partition, _SCHEMA)


class Blocks:
    """Cached blocks, built by applying ``build_block`` to batches of ``rows``. Use as a context manager.

    After executor loss, blocks are recomputed from ``rows``, or from the checkpoint and subsequent updates.
    """

    def __init__(
        self,
        rows: Rows,
        layout: Layout,
        build_block: Callable[[pa.RecordBatch], Block],
        storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    ):
        self.updates = 0
        self._layout = layout
        self._original = None
        self._frame = map_batches(
            rows, lambda batch: _serialize_block(build_block(batch), layout), _SCHEMA
        ).persist(storage_level)
        with arrow_batch_context(rows):
            self._frame.count()
        self._partitions = self._frame.rdd.getNumPartitions()

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *error) -> None:
        self._frame.unpersist()

    def sum(self, aggregator: BlockAggregator) -> np.ndarray:
        """Sum one vector per block, using tree aggregation to limit the partial sums any process receives."""
        sums_df, num_partitions = (
            _partial_sums(self._frame, self._layout, aggregator),
            self._partitions,
        )
        while num_partitions > MERGE_FAN_IN:
            num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
            sums_df = _partial_sums(
                sums_df.repartition(num_partitions),
                _SUMS_LAYOUT,
                lambda block: block["sums"],
            )
        with _arrow_batch_byte_limit(sums_df.sparkSession, BLOCK_BATCH_BYTES):
            return sum(
                _deserialize_block(row.block, _SUMS_LAYOUT)["sums"]
                for row in sums_df.collect()
            )

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Apply ``transform`` to every cached block. Only the original blocks are checkpointed, on the first update."""
        layout = self._layout

        def transform_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(transform(block), layout)
                for block in _deserialize_blocks(batches, layout)
            )

        with _arrow_batch_byte_limit(self._frame.sparkSession, BLOCK_BATCH_BYTES):
            if self._original is None:
                self._original = materialize(self._frame)
                self.reset()
            updated_df = self._frame.mapInArrow(transform_partition, _SCHEMA).persist()
            updated_df.count()
        self._frame.unpersist()
        self._frame, self.updates = updated_df, self.updates + 1

    def reset(self) -> None:
        """Undo all updates."""
        self._frame.unpersist()
        self._frame, self.updates = self._original, 0
