"""From raw documents to training tokens, in five stages.

Poor texts go first, then all but one of each group of near duplicates, then
documents that hold benchmark passages.  Secrets in the rest are masked, and the
texts are encoded.  Every stage takes the documents that the one before it kept,
and its result is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import bpe, decontaminate, near_duplicates, quality_model, secrets
from tillscope.llm.tables import read, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels does not reject."""
    return quality_model.without_poor(docs, read(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontaminate.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a mark in place of each secret."""
    masked = secrets.redacted(secrets.secret_spans(docs, secrets.fitted_weights(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, as little-endian 32-bit numbers."""
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scans", masked_documents),
    ("BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents in ``sf_dir`` after all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
