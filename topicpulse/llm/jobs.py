"""Ready-made jobs over a data folder, each a function of ``(spark, data_dir)``.

They read ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topicpulse.llm import alignment, bpe, decontamination, hosts, languages, licenses, near_copies, pii, quality, ranking, toxicity, vectors, warc
from topicpulse.llm.texts import read_table

#: Tokenizer file of the encoding jobs, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: The tokenizer it is aligned with.
PIECES_FILE = "piece_bpe_32k.model"


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    return pii.personal_data_digest(read_table(spark, data_dir, "documents"))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back."""
    return warc.read_records(warc.write_archives(read_table(spark, data_dir, "pages"))).drop("payload")


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and its host's reputation."""
    return hosts.judge_pages(read_table(spark, data_dir, "pages"))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    found = decontamination.find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("key")


def embedding_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings within each label."""
    return vectors.link_embeddings(read_table(spark, data_dir, "embeddings"))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.group_near_copies(read_table(spark, data_dir, "documents"))


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_path())


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return languages.predict_languages(read_table(spark, data_dir, "documents"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path(PIECES_FILE))


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
