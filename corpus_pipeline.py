"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs`` with the same columns; the last returns the token ids. ``run`` writes
each stage's result to the shared folder before the next one reads it, so a
lost executor costs at most the tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm import bpe, decontamination, near_copies, pii, quality
from topicpulse.llm.jobs import tokenizer_path
from topicpulse.llm.texts import read_table
from topicpulse.session import staged

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.with_quality(rows, model).filter(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    redacted = pii.redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, lang, source, the token ids of the text and their number."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_path())
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
