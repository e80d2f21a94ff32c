"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the corpus tables, and returns a DataFrame;
all but the last return documents again. ``run`` stores each stage's result
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.llm import credentials, mixing, packing, perplexity, simhash
from fieldstone.llm.jobs import RANK_FILE, SOURCE_WEIGHTS, tokenizer_file
from fieldstone.llm.scratch import Scratch
from fieldstone.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and perplexity rules."""
    return perplexity.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.keep_one_of_each(docs, length=4, distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = credentials.redact_secrets(docs, tokenizer_file(RANK_FILE))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target share asks for."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file(RANK_FILE), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
