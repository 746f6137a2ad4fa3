"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = """row position version size source_size target rate copy copies rated kept base_failed n_words p_toxic name
    offset start end count key secrets replacements removed_runs component_id n_shingles n_tokens sample seed
    fingerprint quality toxic terms a.b""".split()


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (assigned sequential ids) or (doc_id, text[, source]) tuples."""
    normalized_rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (i, row, "web")
        for i, row in enumerate(rows)
    ]
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": source,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, source in normalized_rows
    ]
    return local_table(spark, records, DOCUMENTS_SCHEMA)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "klmnprstv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def stored(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


EDGE_CASE_DOCS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \n\t\r\n", "web"),
    (4, "one", None),
    (5, "Ünï ▁ 日本語 😀 x\x00y\x0bz\r\n", "books"),
    (6, generate_text(6, 80), "web"),
    (6, generate_text(6, 80), "web"),
    (7, generate_text(7, 70), "books"),
    (7, generate_text(8, 60), "books"),
    (None, generate_text(9, 90), "web"),
    (None, None, None),
    (
        -(2**62),
        "\n".join(generate_text(100 + line, 30) for line in range(2_000)),
        "books",
    ),
]
