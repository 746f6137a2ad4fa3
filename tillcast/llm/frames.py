"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import staged

Materializer = Callable[[DataFrame], DataFrame]

DOCUMENT_KEY_COLUMNS = ["position", "version"]
_NULL_ID_SENTINEL = 2**63 - 1

HOT_KEYS = 10_000
ROWS_PER_SALT = 250_000
TEXT_BATCH_BYTES = 4 << 20


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for subsequent jobs on this thread, unless the session sets a limit.

    A batch of 10,000 texts takes tens of megabytes, and both the JVM and the Python worker hold copies of it.
    """
    spark.sparkContext.setLocalProperty(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES)
    )


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage for the lifetime of the context.

    Materialized tables survive executor loss and give the planner accurate size statistics.
    """
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup``, salting hot keys to reduce skew.

    ``lookup`` must have one row per ``key`` and a ``count`` column with that key's frequency in ``rows``.
    The ``HOT_KEYS`` most frequent keys are split into salt buckets of about ``ROWS_PER_SALT`` rows, and the lookup
    row is replicated for each salt. Only the hot key list is broadcast. Every other key either has few rows or
    accounts for less than ``1 / HOT_KEYS`` of them. An inaccurate count can skew the join but not change its result.
    ``how`` may be any join type that does not preserve unmatched ``lookup`` rows.
    """
    n_salts = F.greatest(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(1))
    hot_keys = (
        lookup.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *key)
        .limit(HOT_KEYS)
    )
    with_salt_count = rows.join(
        F.broadcast(hot_keys.select(*key, n_salts.alias("salts"))), list(key), "left"
    )
    salted = with_salt_count.withColumn(
        "salt", F.coalesce(F.pmod(F.xxhash64(*rows.columns), "salts"), F.lit(0))
    ).drop("salts")
    replicated_lookup = lookup.withColumn(
        "salt", F.explode_outer(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*key, "salt"], how).drop("salt")


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``, which identify and order documents even with null or duplicate ids."""
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [position.alias("position"), F.xxhash64("text").alias("version")]


def attach(docs: DataFrame, annotations: DataFrame, name: str) -> DataFrame:
    """Left join column ``name`` from ``annotations``, which must have at most one row per document key.

    A shuffle hash join builds on the much smaller annotations and streams the texts, avoiding a sort or spill.
    """
    keyed = docs.select(*document_key(), F.struct("*").alias("row"))
    joined = keyed.join(
        annotations.select(*DOCUMENT_KEY_COLUMNS, name).hint("shuffle_hash"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return joined.select(F.col("row").withField(name, F.col(name)).alias("row")).select(
        "row.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, flags: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return their ``doc_id``, ``text`` and 0/1 ``flags``.

    Label rows with a null id or flag are dropped, and duplicate ids are merged by taking the maximum of each flag.
    ``max_rows`` bounds the broadcast size.
    """
    valid_labels = labels.select(
        "doc_id", *(F.col(flag).cast("int") for flag in flags)
    ).dropna()
    merged_labels = valid_labels.groupBy("doc_id").agg(
        *(F.max(flag).alias(flag) for flag in flags)
    )
    sampled_labels = merged_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
