import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillcast.llm.fingerprints import (
    find_chunk_ends,
    compare_versions,
    containment,
    fingerprint,
)
from tillcast.llm.texts import Texts, random_constants


def reference_chunks(text):
    gear_table = random_constants(256).tolist()
    data = (text or "").encode()
    chunks = []
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        size = end - start
        if (
            size == 256
            or end == len(data)
            or size >= 16
            and rolling_hash < (512 if size < 64 else 4096)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def test_chunk_boundaries_match_rolling_hash_and_sizes_are_near_target():
    texts = [*(text for _, text, _ in EDGE_CASE_DOCS), "a" * 1_000, "ab" * 700]
    sizes = np.diff(find_chunk_ends(Texts.of(pa.array(texts)), 64), prepend=0)
    assert sizes.tolist() == [
        len(chunk) for text in texts for chunk in reference_chunks(text)
    ]
    assert 56 < sizes.mean() < 72 and sizes.std() < 30


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    versions = {
        "shifted_text": F.concat(F.lit("A new beginning. "), "text"),
        "halved_text": F.left("text", F.length("text") / 2),
        "other_text": F.lit(generate_text(1, 300)),
    }
    version_names = [name.removesuffix("_text") for name in versions]
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, (20, "ab" * 700)])
    )
    comparison_df = compare_versions(docs.withColumns(versions), version_names)
    containment_col = containment("fingerprint", "halved_fingerprint")
    rows = comparison_df.withColumns(
        {"own": fingerprint("text"), "stored": containment_col}
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    for row in rows:
        assert (row.own, row.stored, row["a.b"]) == (
            row.fingerprint,
            row.near_halved,
            "mine",
        )
        chunks = set(reference_chunks(row.text))
        for name in version_names:
            other_chunks = set(reference_chunks(row[f"{name}_text"]))
            expected = (
                sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
                if chunks
                else float(not other_chunks)
            )
            assert row[f"near_{name}"] == pytest.approx(expected)

    longest_doc = max(rows, key=lambda row: len(row.text or ""))
    assert [longest_doc[f"near_{name}"] for name in version_names] == pytest.approx(
        [1, 0.5, 0], abs=0.01
    )


def test_handles_empty_input(spark):
    assert compare_versions(documents(spark, []), []).isEmpty()
