"""Tests that Arrow batch sizes and peak memory stay bounded in Python workers."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tillcast.llm import frames, segmentation
from tillcast.llm.lattice import LatticeBuilder
from tillcast.llm.texts import iter_block_slices


def test_pipeline_limits_arrow_batch_bytes(spark):
    @F.arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    docs = spark.range(4000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 100) AS text"
    )
    corpus_pipeline.encode(spark, docs, "")
    assert (
        docs.agg(F.max(get_batch_bytes("text"))).first()[0]
        < 1.1 * frames.TEXT_BATCH_BYTES
    )


def test_lattice_peak_memory_is_bounded(vocabulary):
    ids = list(range(1000))
    batch = pa.record_batch(
        {
            "doc_id": ids,
            "text": ["the quick brown fox jumps " * 100] * len(ids),
            "seed": ids,
        }
    )
    builder = LatticeBuilder(vocabulary)
    block = next(iter_block_slices(batch["text"], segmentation.LATTICE_BYTES))
    tracemalloc.start()
    try:
        segmentation._sample_block(batch[block], builder, vocabulary, 3, 0.5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
