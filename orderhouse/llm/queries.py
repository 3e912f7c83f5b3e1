"""Each operator applied to the tables of a corpus folder, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.language_labels import label_languages, labelled_sample, train
from orderhouse.llm.licenses import license_scan
from orderhouse.llm.main_text import extract_main_text
from orderhouse.llm.mixing import mix_sources
from orderhouse.llm.near_duplicates import near_duplicates
from orderhouse.llm.outliers import outlier_verdicts
from orderhouse.llm.personal_data import personal_data, span_report
from orderhouse.llm.ranked_search import ranked_search
from orderhouse.llm.repeated_passages import without_repeats
from orderhouse.llm.token_links import token_links
from orderhouse.llm.unigram import encode, load_vocabulary
from orderhouse.llm.vector_forest import near_vectors
from orderhouse.llm.warc import archive_pages
from orderhouse.operators.storage import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def statistical_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are outliers among those of their language and source."""
    return outlier_verdicts(_table(spark, folder, "documents"))


def contextual_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by format and by context."""
    return span_report(personal_data(_table(spark, folder, "documents")))


def sketched_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as piece ids, decoded again to confirm that nothing is lost."""
    pieces = load_vocabulary(vocabulary or vocabulary_file())
    return encode(_table(spark, folder, "documents").select("doc_id", "text"), pieces, check=True)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a training run reads the documents, sources mixed by temperature."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.col("source"))
    return mix_sources(documents).drop("text")


def word_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that a fifth of them never trained."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _table(spark, folder, "documents")
    field = train(labelled_sample(documents.where(~held_out), "text", "lang", "doc_id"))
    marked = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return label_languages(marked, field)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def projected_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(_table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from new archives, with the size and digest of its payload."""
    path = run_folder(spark, "archives")
    archive_pages(_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    own = F.col("record_type") == "response"
    return spark.read.format("warc").load(path).select(
        number("record_id").alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"),
    )


def first_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 50 words that an earlier one holds."""
    left = without_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common their pairs are."""
    links = token_links(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file())
    return links.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
