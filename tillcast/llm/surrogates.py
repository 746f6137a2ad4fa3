"""Replacing personal data by keyed look-alikes, consistently across a whole corpus."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.entities import (
    PII_PREFILTER_PATTERN,
    find_mentions,
    generate_surrogate,
    write_like,
)
from tillcast.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    attach,
    document_key,
    let,
    salted_join,
    scratch_tables,
)
from tillcast.llm.texts import iter_block_slices
from tillcast.session import stage

MENTIONS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in DOCUMENT_KEY_COLUMNS),
        *((name, pa.int32()) for name in ("start", "end", "start_byte", "end_byte")),
        *((name, pa.string()) for name in ("kind", "value", "written")),
    ]
)


def _mention_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for row in batch.filter(
        pc.match_substring_regex(batch["text"], PII_PREFILTER_PATTERN)
    ).to_pylist():
        text, read, read_bytes = row.pop("text"), 0, 0
        for mention in find_mentions(text):
            written = text[mention.start : mention.end]
            start_byte = read_bytes + len(text[read : mention.start].encode())
            read = mention.end
            read_bytes = start_byte + len(written.encode())
            yield row | mention._asdict() | dict(
                start_byte=start_byte, end_byte=read_bytes, written=written
            )


def detect_personal_data(docs: DataFrame) -> DataFrame:
    """A row per mention: its document, place, ``kind``, normalised ``value`` and the text as ``written``."""

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], 8 << 20):
                yield pa.RecordBatch.from_pylist(
                    list(_mention_rows(batch[block])), MENTIONS_SCHEMA
                )

    kinds = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}
    schema = ", ".join(
        f"`{field.name}` {kinds[field.type]}" for field in MENTIONS_SCHEMA
    )
    return docs.select(
        *document_key(), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(detect, schema)


def assign_surrogates(mentions: DataFrame, key: bytes, keep: Materializer) -> DataFrame:
    """Per distinct ``kind`` and ``value``: its ``count`` of mentions, and a ``surrogate`` that no other has.

    A proposal that is a real value of the corpus, or already taken, is refused. Of entities that propose the
    same, the lowest wins. The others try again, and are fewer each time. Given names only trade places.
    """

    @F.arrow_udf("string")
    def propose(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array(
            [generate_surrogate(*entity, key) for entity in entities], pa.string()
        )

    pending = keep(mentions.groupBy("kind", "value").count())
    taken = pending.filter("kind != 'given_name'").select(
        "kind", F.col("value").alias("surrogate")
    )
    settled = []
    for attempt in count():
        proposals = pending.withColumn(
            "surrogate", propose("kind", "value", F.lit(attempt))
        )
        free = proposals.join(taken, ["kind", "surrogate"], "left_anti")
        winner = F.min("value").alias("value"), F.min_by("count", "value").alias(
            "count"
        )
        settled.append(keep(free.groupBy("kind", "surrogate").agg(*winner)))
        if settled[-1].count() == pending.count():
            return reduce(DataFrame.unionByName, settled)
        pending = keep(pending.join(settled[-1], ["kind", "value"], "left_anti"))
        taken = taken.unionByName(settled[-1].select("kind", "surrogate"))


def _apply_edits(data: Column, edits: Column) -> Column:
    """Splice the edits into a text's bytes, which unlike characters can be cut without reading from the start."""
    starts = F.array_prepend(edits["end_byte"], 0)
    ends = F.array_append(edits["start_byte"], F.length(data))
    between = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(
        F.zip_with(
            between, edits["surrogate"], lambda kept, new: F.concat_ws("", kept, new)
        ),
        "",
    )


def replace_personal_data(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Replace names, mail and IP addresses, and phone, card, account and national id numbers in ``text``.

    An entity gets the same surrogate wherever and however it is written, in the format of each mention, and
    two entities never share one. Names keep their gender and script. Without ``key``, surrogates cannot be
    recomputed from guessed originals. Only distinct entities are given surrogates, and the mentions of a
    frequent one are spread over tasks. The tables that hold originals are removed before this returns.

    Adds ``replacements``, in place of any such column: ``kind``, ``surrogate``, and ``start`` and exclusive
    ``end`` in code points of the original text. Texts without personal data, null and empty ones included,
    are unchanged, and very long ones are read whole. Rows with a null or repeated id each get the result
    of their own text. Other columns are kept, and an empty table stays empty.
    """
    if not key:
        raise ValueError("key must not be empty")

    @F.arrow_udf("string")
    def formatted(kinds: pa.Array, surrogates: pa.Array, written: pa.Array) -> pa.Array:
        return pa.array(
            map(
                write_like,
                kinds.to_pylist(),
                surrogates.to_pylist(),
                written.to_pylist(),
            ),
            pa.string(),
        )

    with scratch_tables() as keep:
        mentions = keep(detect_personal_data(docs).distinct())
        surrogates = assign_surrogates(
            mentions, key.encode() if isinstance(key, str) else key, keep
        )
        replaced = salted_join(mentions, surrogates, ["kind", "value"])
        replaced = replaced.withColumn(
            "surrogate", formatted("kind", "surrogate", "written")
        )
        in_order = F.sort_array(
            F.collect_list(
                F.struct("start", "end", "kind", "surrogate", "start_byte", "end_byte")
            )
        )
        planned = stage(
            replaced.groupBy(*DOCUMENT_KEY_COLUMNS).agg(in_order.alias("replacements"))
        )

    edits = F.col("replacements")
    rewritten = let(
        F.make_valid_utf8("text").cast("binary"), lambda data: _apply_edits(data, edits)
    )
    reported = F.transform(
        edits, lambda edit: edit.dropFields("start_byte", "end_byte")
    )
    text = F.when(edits.isNull(), F.col("text")).otherwise(rewritten)
    edited = attach(docs, planned, "replacements")
    return edited.withColumns(
        {"text": text, "replacements": F.coalesce(reported, F.array())}
    )
