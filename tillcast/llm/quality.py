"""Score document quality using two heuristic rules and gradient-boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import sample_labelled_docs
from tillcast.llm.monotone_trees import FlatForest, TreeSettings, fit_forest
from tillcast.llm.texts import (
    GOLDEN_GAMMA,
    Spans,
    Texts,
    as_struct,
    group_sums,
    mix64,
    group_indices,
    apply_text_udf,
    with_struct_fields,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 50_000
SYMBOLS = b"#*$%&|<>"

OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in OUTPUT_STATISTICS),
        "base_failed boolean, kept boolean, quality_score double",
    ]
)

# Model features as (statistic, denominator, monotonic constraint). The score is
# non-decreasing (1), non-increasing (-1) or unconstrained (0) in each feature.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_letters", "word_chars", 1),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    hashes = texts.hashes(words.starts, words.ends)
    text_ids = group_indices(words.offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = (
        mix64(
            mix64(hashes[starts] + text_ids[starts].astype(np.uint64) * GOLDEN_GAMMA)
            + hashes[starts + 1]
        )
        + hashes[starts + 2]
    )
    order = np.argsort(trigram_hashes)
    duplicates = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)]][:, None] + np.arange(3)
    ] = True
    return group_sums(is_repeated, words.offsets)


def compute_text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute counts over each full text. Characters are code points, and all non-ASCII ones count as letters."""
    texts = Texts.of(column)
    words = texts.words()
    byte_counts = np.empty((len(texts), 256), np.int64)
    line_counts = np.empty((2, len(texts)), np.int64)
    for row, text in enumerate(texts.to_arrow().to_pylist()):
        byte_counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts[:, row] = len(non_blank_lines), len(non_blank_lines) - len(
            set(non_blank_lines)
        )

    def count_bytes(values: bytes | range) -> np.ndarray:
        return byte_counts[:, list(values)].sum(axis=1)

    n_capitals = count_bytes(range(ord("A"), ord("Z") + 1))
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": group_sums(words.ends - words.starts, words.offsets)
        - count_bytes(range(0x80, 0xC0)),
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": line_counts[1],
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": line_counts[0],
        "n_short_words": group_sums(words.ends - words.starts <= 3, words.offsets),
        "n_stops": count_bytes(b".?!"),
        "n_letters": n_capitals
        + count_bytes(range(ord("a"), ord("z") + 1))
        + count_bytes(range(0xC0, 0x100)),
        "n_capitals": n_capitals,
        "n_digits": count_bytes(b"0123456789"),
    }


def _features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[name]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for name, denominator, _ in FEATURES
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: TreeSettings = TreeSettings(),
) -> FlatForest:
    """Fit trees to the ``quality`` label (1 good, 0 bad) on a hash-based sample of at most ``max_rows`` documents.

    Features rather than texts are collected to the driver, one row per id. Null ids, texts and labels are
    excluded. With no labels, the model accepts every document.
    """

    def extract_features(column: pa.Array) -> pa.Array:
        return pa.array(
            list(_features(compute_text_statistics(column))), pa.list_(pa.float64())
        )

    sample = sample_labelled_docs(docs, labels, ["quality"], max_rows)
    sample_features = sample.select(
        "doc_id",
        "quality",
        apply_text_udf("text", extract_features, "array<double>").alias("features"),
    )
    rows = (
        sample_features.groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(
        feature_matrix,
        rows["quality"].to_numpy() > 0,
        [constraint for *_, constraint in FEATURES],
        settings,
    )


def score_quality(
    docs: DataFrame, model: FlatForest, threshold: float = 0.5
) -> DataFrame:
    """Add full-text statistics, ``quality_score`` and the ``kept`` flag in a single pass.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines equal to an
    earlier one) and ``n_repeat_words`` (words in trigrams repeated within the text).
    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent
    repeated words. Other texts are kept if their score is greater than or equal to ``threshold``.

    Null and empty texts have zero counts and fail the base rules. Existing output columns are replaced, and
    only ``text`` is read. Duplicate rows are scored independently, and empty input produces empty output.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(column)
        n_words = statistics["n_words"]
        score = model.probability(_features(statistics))
        failed = (n_words < MIN_WORDS) | (
            100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        predictions = dict(
            base_failed=failed, kept=~failed & (score >= threshold), quality_score=score
        )
        return as_struct(
            {name: statistics[name] for name in OUTPUT_STATISTICS} | predictions
        )

    return with_struct_fields(
        docs, apply_text_udf("text", score_batch, VERDICT_SCHEMA), VERDICT_SCHEMA
    )
