"""Convert raw documents to training token ids: toxicity filter, line dedup, near dedup, source mixing, tokenization.

Every stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and ignores extra columns.
Each operator documents how it handles nulls, empty and very long texts, ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.frames import limit_arrow_batch_bytes
from tillcast.llm.line_dedup import remove_repeated_lines
from tillcast.llm.mixing import mix_sources
from tillcast.llm.near_dedup import drop_near_duplicates
from tillcast.llm.queries import read_documents, read_labels
from tillcast.llm.segmentation import sample_segmentations
from tillcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tillcast.llm.vocabulary import load_vocabulary
from tillcast.session import stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    limit_arrow_batch_bytes(spark)
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return score_toxicity(docs.select(COLUMNS), model).filter("kept").select(COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line runs, keeping the first. Modified texts get a new ``n_chars``, or are dropped if now blank."""
    is_unchanged = F.size("removed_runs") == 0
    cleaned = remove_repeated_lines(docs.select(COLUMNS)).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return cleaned.withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows with no words or a null id are all kept."""
    limit_arrow_batch_bytes(spark)
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Copies of a document share its ``doc_id``."""
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct tokenizations of every input row; each ``sample`` value corresponds to one epoch."""
    limit_arrow_batch_bytes(spark)
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each output as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
