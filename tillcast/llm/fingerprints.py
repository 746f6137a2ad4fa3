"""Text fingerprints based on content-defined chunking, which is robust to insertions and deletions.

A chunk ends where the gear hash of the last 16 bytes falls below a threshold. The threshold is stricter before the
target size and looser after it, which keeps chunks close to that size (Xia et al. 2016). A fingerprint lists a text's
distinct chunks in sorted order, each encoded as 12 hex digits of digest and 4 of byte length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import (
    Texts,
    as_struct,
    iter_block_slices,
    apply_text_udf,
    random_constants,
    with_struct_fields,
)

NORMAL_SIZE = 64
WINDOW = 16

_GEAR = random_constants(256).astype(np.uint16)
_LENGTH_MASK = np.uint64(0xFFFF)


def find_chunk_ends(texts: Texts, normal_size: int) -> np.ndarray:
    """Return the chunk end offsets for all texts. Only a text's last chunk can be shorter than ``normal_size // 4``."""
    hashes, width = _GEAR[texts.data], 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    threshold = 2**WINDOW // normal_size
    sentinel = len(hashes) + 4 * normal_size
    strict, loose = (
        np.append(np.flatnonzero(hashes < limit) + 1, sentinel)
        for limit in (threshold // 2, threshold * 4)
    )

    chunk_ends = [np.empty(0, np.int64)]
    cursor = texts.offsets[:-1]
    text_end = texts.offsets[1:]
    while (active := cursor < text_end).any():
        cursor = cursor[active]
        text_end = text_end[active]
        strict_end = strict[strict.searchsorted(cursor + normal_size // 4)]
        loose_end = np.minimum(
            loose[loose.searchsorted(cursor + normal_size)], cursor + 4 * normal_size
        )
        cursor = np.minimum(np.minimum(strict_end, loose_end), text_end)
        chunk_ends.append(cursor)
    return np.sort(np.concatenate(chunk_ends))


def _chunk_sets(column: pa.Array, normal_size: int) -> list[np.ndarray]:
    texts = Texts.of(column)
    ends = find_chunk_ends(texts, normal_size)
    starts = np.append(0, ends)[:-1]
    chunks = texts.hashes(starts, ends) & ~_LENGTH_MASK | (ends - starts).astype(
        np.uint64
    )
    sorted_chunks = (
        np.sort(chunks[low:high])
        for low, high in pairwise(starts.searchsorted(texts.offsets).tolist())
    )
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]
        for hashes in sorted_chunks
    ]


def _encode_fingerprints(chunk_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [chunks.astype(">u8").tobytes().hex() for chunks in chunk_sets], pa.string()
    )


def _containment_ratio(part: np.ndarray, whole: np.ndarray) -> float:
    if not len(part) or not len(whole):
        return float(len(part) == len(whole))
    lengths = part & _LENGTH_MASK
    return float(
        lengths[whole.take(whole.searchsorted(part), mode="clip") == part].sum()
        / lengths.sum()
    )


def _validate_chunk_size(normal_size: int) -> None:
    if not 4 * WINDOW <= normal_size <= _LENGTH_MASK // 4:
        raise ValueError(
            f"normal_size must lie between {4 * WINDOW} and {_LENGTH_MASK // 4}"
        )


def fingerprint(text: Column | str, normal_size: int = NORMAL_SIZE) -> Column:
    """Compute a deterministic fingerprint of each full text. Null and empty texts yield an empty fingerprint."""
    _validate_chunk_size(normal_size)
    return apply_text_udf(
        text,
        lambda column: _encode_fingerprints(_chunk_sets(column, normal_size)),
        "string",
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the length-weighted fraction of chunks in fingerprint ``part`` that also appear in ``whole``.

    Null is treated as the empty fingerprint, which is contained (1.0) only in another empty fingerprint.
    """

    @F.arrow_udf("double")
    def compute_containment(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        left, right = (
            [
                np.frombuffer(bytes.fromhex(encoded or ""), ">u8").astype(np.uint64)
                for encoded in column.to_pylist()
            ]
            for column in (parts, wholes)
        )
        return pa.array(map(_containment_ratio, left, right), pa.float64())

    return compute_containment(part, whole)


def compare_versions(
    docs: DataFrame, versions: Sequence[str], normal_size: int = NORMAL_SIZE
) -> DataFrame:
    """Fingerprint ``text`` and its other versions in the same row, and measure how much of it each version retains.

    For every name in ``versions``, reads ``<name>_text`` and adds ``<name>_fingerprint`` and ``near_<name>``,
    the :func:`containment` of the text in that version. Also adds the text's own ``fingerprint``. Existing
    columns with these names are replaced. Runs in a single pass with no shuffle.

    Null texts are treated as empty, and long texts are not truncated. Duplicate chunks count once.
    No other column is read, duplicate rows are preserved, and empty input produces empty output.
    """
    _validate_chunk_size(normal_size)
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"{name}_fingerprint string, near_{name} double" for name in versions),
        ]
    )

    @F.arrow_udf(schema)
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(batch.field("text"), 4 << 20):
                text_chunks = _chunk_sets(batch.field("text")[block], normal_size)
                fields = {"fingerprint": _encode_fingerprints(text_chunks)}
                for name in versions:
                    version_chunks = _chunk_sets(
                        batch.field(f"{name}_text")[block], normal_size
                    )
                    fields[f"{name}_fingerprint"] = _encode_fingerprints(version_chunks)
                    fields[f"near_{name}"] = pa.array(
                        map(_containment_ratio, text_chunks, version_chunks),
                        pa.float64(),
                    )
                yield as_struct(fields)

    return with_struct_fields(
        docs, compare(F.struct("text", *(f"{name}_text" for name in versions))), schema
    )
