"""Predefined corpus queries. Each applies one operator with default settings to a directory's ``documents`` table."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.credentials import RULES, STRONG_KINDS, find_secrets
from tillcast.llm.line_dedup import remove_repeated_lines
from tillcast.llm.mixing import mix_sources
from tillcast.llm.near_dedup import near_duplicate_groups
from tillcast.llm.quality import OUTPUT_STATISTICS, fit_quality_model, score_quality
from tillcast.llm.segmentation import sample_segmentations
from tillcast.llm.surrogates import replace_personal_data
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tillcast.llm.vocabulary import load_vocabulary

NEAR_DUPLICATES_SQL = (
    files(__package__).joinpath("near_duplicates.sql").read_text("utf-8")
)

SURROGATE_KEY_SETTING = "spark.tillcast.surrogates.secret"
PUBLIC_TEST_KEY = "public key for rehearsals only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with inclusion scores and a decoding check."""
    return sample_segmentations(read_documents(spark, data_dir), load_vocabulary())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with realistic surrogate values.

    The key is read from the Spark config ``SURROGATE_KEY_SETTING``. If it is unset, a publicly known test key
    is used, which lets anyone verify guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_TEST_KEY)
    replaced = replace_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text"), key
    )
    return replaced.withColumn("n_replaced", F.size("replacements").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it passes the filter."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_labels(spark, data_dir))
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    row_id = F.monotonically_increasing_id().alias("nth")
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source", row_id)
    grouped = mix_sources(docs, keep_unused=True).groupBy(
        "nth", "doc_id", "size", "source_size", "target", "source"
    )
    copy_counts = grouped.agg(F.count("copy").alias("copies")).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    Returns counts by kind and a hash of the strong findings, plus all spans, including linked weak findings.
    A strong finding spans its whole match, so an assignment includes its keyword. A weak one spans its value.
    """

    def to_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(STRONG_KINDS), finding.match_start).otherwise(
            finding.start
        )
        rule_order = F.array_position(
            F.lit([rule.kind for rule in RULES]), finding.kind
        )
        return F.struct(
            start.alias("start"),
            rule_order.alias("order"),
            finding.kind.alias("kind"),
            finding.end.alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = find_secrets(read_documents(spark, data_dir))
    return findings.withColumn(
        "spans", F.sort_array(F.transform("secrets", to_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.array_compact("secrets.partner")).cast("long").alias("n_linked"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result, ``kept`` flag and model score."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, fit_quality_model(docs, read_labels(spark, data_dir)))
    return scored.select(
        "doc_id", *OUTPUT_STATISTICS, "base_failed", "kept", "quality_score"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each cleaned text and its removed runs."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed_lines = F.aggregate(
        "removed_runs",
        F.lit(0).cast("long"),
        lambda acc, run: acc + run.end - run.start,
    )
    return cleaned.withColumn("n_removed_lines", n_removed_lines)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count and log-probability."""
    counts = count_tokens(read_documents(spark, data_dir), load_vocabulary())
    return counts.select(
        "doc_id", "source", "n_pre_tokens", "n_tokens", "best_score", "log_likelihood"
    )
