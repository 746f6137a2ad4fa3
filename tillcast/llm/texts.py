"""Texts stored as flat byte arrays, for vectorized processing inside Python tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_constants(count: int) -> np.ndarray:
    """Return ``count`` pseudorandom 64-bit values that are identical on every machine."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_group(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each consecutive group. Empty groups sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts. Nulls are treated as empty strings."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range ``low`` to ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def ascii_lower(self) -> "Texts":
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.offsets)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs((self.data != ord(" ")) & ~self.between("\t", "\r"))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = ends - starts
        sums = mix64(chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])

        long_spans = np.flatnonzero(lengths > 8)
        tail_offsets = sizes_to_offsets((lengths[long_spans] - 1) // 8)
        span_ids = long_spans[group_indices(tail_offsets)]
        byte_offsets = 8 * (positions_in_group(tail_offsets) + 1)
        tail_chunks = (
            chunks[starts[span_ids] + byte_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        sums[long_spans] += group_sums(
            mix64(tail_chunks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            tail_offsets,
            np.uint64,
        )
        return mix64(sums + lengths.astype(np.uint64))


def iter_block_slices(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a text column at row boundaries into slices of about ``block_bytes`` bytes, to bound task memory."""
    starts = Texts.of(column).offsets[:-1]
    first_rows = np.flatnonzero(np.diff(starts // block_bytes, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*first_rows, len(column)]))


def release_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and NumPy each retain freed memory, and Python workers are reused across tasks. A worker would
    otherwise hold the peak allocations of both throughout all later steps.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def apply_text_udf(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to one block of complete texts at a time."""

    @F.arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for block in iter_block_slices(column, block_bytes):
                yield function(column[block])
            release_memory()

    return process_blocks(text)


def as_struct(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting existing columns with the same names."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )
