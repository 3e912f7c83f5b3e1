"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns the documents it keeps or
changes; the last returns token ids. `run` applies them in order and writes each
result, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.mixing import mix_sources
from orderhouse.llm.near_duplicates import near_duplicates
from orderhouse.llm.outliers import outlier_verdicts
from orderhouse.llm.personal_data import masked, personal_data
from orderhouse.llm.queries import vocabulary_file
from orderhouse.llm.tables import stored
from orderhouse.llm.unigram import encode, load_vocabulary


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that are not rejected; one without an id can't be, and stays."""
    return docs.join(verdicts.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the simple limits or are outliers of their source."""
    return _without(docs, outlier_verdicts(docs))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of repeated ones."""
    return _without(docs, near_duplicates(docs)).dropDuplicates(["doc_id", "text"])


def privacy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return masked(personal_data(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mix_sources(docs).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as vocabulary pieces."""
    return encode(docs, load_vocabulary(vocabulary_file()))


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("privacy", privacy),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
