"""Corpus table access and settings shared by the queries and the pipeline."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.mixing import MixConfig, source_names
from tallyflow.llm.tokens import Vocabulary
from tallyflow.llm.toxicity import ToxicityModel, fit_toxicity
from tallyflow.sources.tables import get_table_path

SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the stored labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir), labels)


def build_training_mix(docs: DataFrame) -> MixConfig:
    """Build a mix of 1.5x the corpus word count, with source weights cycling through 3, 1, 2."""
    return MixConfig(
        dict(zip(source_names(docs), cycle(SOURCE_WEIGHTS))), volume=1.5, epochs=2
    )


def file_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary used for token files, which encodes text losslessly."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def packing_vocabulary() -> Vocabulary:
    """Load the word-level vocabulary used for packed sequences."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)
