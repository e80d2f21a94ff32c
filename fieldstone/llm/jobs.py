"""The package's jobs over the corpus tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.llm import (credentials, embeddings, importance, mixing, packing, passages, perplexity, simhash, site_quality, surrogates,
                           toxicity)
from fieldstone.sources.tables import read_table

SOURCE_WEIGHTS = [1, 2, 3]
SURROGATE_KEY = "corpus-surrogates"  # a production run passes a secret of its own to the operator
RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sizes(read_table(spark, base, "documents"), SOURCE_WEIGHTS)


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every secret in every document, as character spans."""
    return credentials.secret_spans(read_table(spark, base, "documents"), tokenizer_file(RANK_FILE))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return embeddings.near_duplicates(read_table(spark, base, "embeddings"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts, perplexity and verdict for every document."""
    return perplexity.quality_verdicts(read_table(spark, base, "documents"))


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learnt from the confirmed toxic ones among the labelled."""
    return toxicity.toxicity_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def site_quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's section in its language."""
    return site_quality.judge(read_table(spark, base, "documents"), read_table(spark, base, "labels"), F.col("source"), F.col("lang"))


def personal_data_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, base, "documents"), SURROGATE_KEY)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """A place in a training sequence of 2048 tokens for every piece of every document."""
    return packing.pack(read_table(spark, base, "documents"), tokenizer_file(RANK_FILE))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occur earlier in the corpus."""
    return passages.remove_repeats(read_table(spark, base, "documents"), digests=True)


def target_resampling(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words resemble the benchmark's."""
    return importance.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
