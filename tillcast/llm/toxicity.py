"""Multi-label toxicity scoring, using a classifier chain over hashed words and word prefixes."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.classifier_chain import (
    CategoryModel,
    TermMatrix,
    fit_chain,
    predict_chain,
)
from tillcast.llm.frames import sample_labelled_docs
from tillcast.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    as_struct,
    sizes_to_offsets,
    group_indices,
    apply_text_udf,
    positions_in_group,
    with_struct_fields,
)
from tillcast.session import staged

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000
FOLDS = 3
STEM_BYTES = (4, 5, 6)

# A term is recurring if it appears more than once in a text, and at least once per this many bytes.
RECURRENCE_BYTES = 1_000

# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83

# Seed words that assign a category to documents already labelled toxic, for labels without categories.
CATEGORY_SEEDS = {
    "obscenity": ("asshole", "bastard", "bitch", "crap", "fuck", "shit"),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab"),
    "insult": ("dumb", "fool", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "filth", "scum", "trash", "vermin", "worthless"),
}


@dataclass(frozen=True)
class ToxicityModel:
    """One chained classifier per category over the sorted hashes ``terms``, with its cross-validation accuracy."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: list[CategoryModel]
    held_out_accuracy: dict[str, float]


def _extract_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and even hash of each lowercased word and word prefix. Prefixes match inflected forms."""
    texts = Texts.of(pc.utf8_lower(column))
    word_mask = np.append(
        texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 0x80), False
    )
    # These UTF-8 lead bytes start two- and three-byte punctuation, space and symbol characters.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        word_mask[
            np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(size)
        ] = False
    words = texts.runs(word_mask[:-1])

    word_rows = group_indices(words.offsets)
    rows = [word_rows]
    hashes = [texts.hashes(words.starts, words.ends)]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(words.ends - words.starts >= size)
        rows.append(word_rows[eligible])
        hashes.append(
            texts.hashes(words.starts[eligible], words.starts[eligible] + size)
            + GOLDEN_GAMMA
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64) & ~1


def _count_terms(
    column: pa.Array, rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs, sorted by row, and their term frequencies.

    A recurring term is emitted again under the odd hash ``hash + 1``. This feature lets a model distinguish
    a text that uses a word repeatedly from a long one that contains it by chance.
    """
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    group_starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(hashes, prepend=0)
    )
    rows = rows[group_starts]
    hashes = hashes[group_starts]
    counts = np.diff(group_starts, append=len(order))
    is_recurring = (counts > 1) & (
        counts * RECURRENCE_BYTES >= np.diff(Texts.of(column).offsets)[rows]
    )
    feature_offsets = sizes_to_offsets(1 + is_recurring)
    pair_indices = group_indices(feature_offsets)
    return (
        rows[pair_indices],
        hashes[pair_indices] + positions_in_group(feature_offsets),
        counts[pair_indices],
    )


def _term_lists(column: pa.Array) -> pa.Array:
    rows, hashes, _ = _count_terms(column, *_extract_terms(column))
    return pa.ListArray.from_arrays(
        pa.array(
            sizes_to_offsets(np.bincount(rows, minlength=len(column))), pa.int32()
        ),
        hashes,
    )


def _build_term_matrix(column: pa.Array, terms: np.ndarray) -> TermMatrix:
    """Build a sparse document-term matrix over the sorted ``terms``, with term frequency saturating at 3."""
    rows, hashes = _extract_terms(column)
    prefilter = np.zeros(1 << 18, bool)
    prefilter[terms >> 1 & (len(prefilter) - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes >> 1 & (len(prefilter) - 1)])
    rows, hashes, counts = _count_terms(column, rows[candidates], hashes[candidates])
    term_indices = np.minimum(terms.searchsorted(hashes), len(terms) - 1)
    is_known = terms[term_indices] == hashes
    return TermMatrix(
        rows[is_known],
        term_indices[is_known],
        (3 * counts / (counts + 2))[is_known],
        len(column),
    )


def _g_statistic(
    positive: Column, negative: Column, total_positive: int, total_negative: int
) -> Column:
    """Return the G statistic of a term's document counts against the overall positive rate; 0 unless above it."""
    positive_rate = (total_positive + 1) / (total_positive + total_negative + 2)
    expected_positive = (positive + negative) * positive_rate
    cells = [
        (positive, expected_positive),
        (negative, positive + negative - expected_positive),
    ]
    contributions = [
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    ]
    return F.when(positive > expected_positive, 2 * sum(contributions)).otherwise(0.0)


def _select_terms(examples: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms associated with any category, and a selection mask per held-out fold and for all data."""
    cells = [(fold, positive) for fold in range(FOLDS) for positive in (True, False)]
    count_aggs = [
        F.count_if((F.col("fold") == fold) & (F.col("positive") == positive)).alias(
            f"n_{fold}_{positive}"
        )
        for fold, positive in cells
    ]
    labelled = examples.select(
        "fold", F.array_contains("labels", True).alias("positive"), "text"
    )
    totals = labelled.agg(*count_aggs).first()

    def score_excluding_fold(held_out_fold: int) -> Column:
        columns_by_label = [
            [f"n_{fold}_{label}" for fold in range(FOLDS) if fold != held_out_fold]
            for label in (True, False)
        ]
        term_counts = [sum(map(F.col, columns)) for columns in columns_by_label]
        label_totals = [
            sum(totals[name] for name in columns) for columns in columns_by_label
        ]
        return _g_statistic(*term_counts, *label_totals)

    doc_terms = labelled.select(
        "fold",
        "positive",
        apply_text_udf("text", _term_lists, "array<long>").alias("terms"),
    )
    doc_frequencies = (
        doc_terms.withColumn("term", F.explode_outer("terms"))
        .dropna(subset="term")
        .groupBy("term")
        .agg(*count_aggs)
    )
    scored = doc_frequencies.select(
        "term", F.array(*map(score_excluding_fold, range(FOLDS + 1))).alias("evidence")
    )
    max_score = F.array_max("evidence")
    selected = sorted(
        scored.filter(max_score >= MIN_G_STATISTIC)
        .orderBy(max_score.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    g_statistics = np.array([row.evidence for row in selected]).reshape(-1, FOLDS + 1)
    return (
        np.array([row.term for row in selected], np.int64),
        g_statistics.T >= MIN_G_STATISTIC,
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a classifier chain on up to ``max_rows`` hash-sampled labelled documents and ``max_terms`` predictive terms.

    ``categories`` are 0/1 columns of ``labels`` in chain order; the last is the overall toxicity label. Each entry
    of ``seeds`` prepends an extra category: toxic documents that contain one of its words. Seeds never
    make a document toxic. Pass an empty mapping if the labels already have categories.

    Null ids, texts and labels are dropped. Texts are deduplicated to prevent leakage between
    folds. A category with no positive examples gets a constant low probability.
    """
    sample = sample_labelled_docs(docs, labels, categories, max_rows)
    deduplicated = sample.groupBy(F.make_valid_utf8("text").alias("text")).agg(
        F.array(*(F.max(name) > 0 for name in categories)).alias("given")
    )
    is_toxic = F.element_at("given", -1)
    content_hash = F.xxhash64("text")
    seed_labels = [
        is_toxic & F.lower("text").rlike(rf"\b({'|'.join(map(re.escape, words))})\b")
        for words in seeds.values()
    ]
    training_df = deduplicated.select(
        "text",
        content_hash.alias("content"),
        F.pmod(content_hash, F.lit(FOLDS)).alias("fold"),
        F.concat(F.array(*seed_labels), "given").alias("labels"),
    )

    with staged(training_df) as examples:
        terms, term_masks = _select_terms(examples, max_terms)

        def vectorize(column: pa.Array) -> pa.Array:
            matrix = _build_term_matrix(column, terms)
            offsets = pa.array(
                sizes_to_offsets(np.bincount(matrix.rows, minlength=len(column))),
                pa.int32(),
            )
            return pa.ListArray.from_arrays(
                offsets, as_struct(dict(term=matrix.terms, value=matrix.values))
            )

        features_df = examples.withColumn(
            "found",
            apply_text_udf("text", vectorize, "array<struct<term long, value double>>"),
        )
        table = features_df.drop("text").orderBy("content").limit(max_rows).toArrow()

    category_names = (*seeds, *categories)
    feature_lists = table["found"].combine_chunks()
    rows = group_indices(sizes_to_offsets(feature_lists.value_lengths().to_numpy()))
    term_matrix = TermMatrix(
        rows,
        *(field.to_numpy() for field in feature_lists.flatten().flatten()),
        len(feature_lists),
    )
    targets = np.array(table["labels"].to_pylist(), bool).reshape(
        -1, len(category_names)
    )
    classifiers, held_out_probs = fit_chain(
        term_matrix, targets, table["fold"].to_numpy(), term_masks
    )
    accuracy = ((held_out_probs >= 0.5) == targets).sum(axis=0) / max(len(targets), 1)
    return ToxicityModel(
        category_names, terms, classifiers, dict(zip(category_names, accuracy.tolist()))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` scores for each full text, and ``kept``: whether the last score is below ``threshold``.

    A score equal to the threshold is rejected. Runs in a single pass without a shuffle. Null and empty texts get the
    model's lowest probabilities. In a very long text, a term has the same weight but needs more occurrences to
    count as recurring. Existing output columns are overwritten, and only ``text`` is read. Duplicate rows are
    each scored, and empty input returns no rows.
    """
    score_columns = [f"p_{category}" for category in model.categories]
    schema = ", ".join([*(f"{name} double" for name in score_columns), "kept boolean"])

    def score_block(column: pa.Array) -> pa.Array:
        probabilities = predict_chain(
            model.links, _build_term_matrix(column, model.terms)
        )
        return as_struct(
            dict(
                zip(score_columns, probabilities.T),
                kept=probabilities[:, -1] < threshold,
            )
        )

    return with_struct_fields(
        docs, apply_text_udf(F.make_valid_utf8("text"), score_block, schema), schema
    )
