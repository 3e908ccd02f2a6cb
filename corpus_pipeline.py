"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
The first four stages preserve the input columns, including extra columns with any name. They
process texts of any length without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm import settings
from tallyflow.llm.jaccard_join import drop_near_duplicates
from tallyflow.llm.mixing import mix_documents
from tallyflow.llm.packing import split_into_pieces, pack
from tallyflow.llm.secret_scan import redact_secrets
from tallyflow.llm.settings import SEQUENCE_TOKENS
from tallyflow.plans.staging import ScratchTables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the stored labels and drop the documents it predicts to be toxic.

    Rows are scored on text only, with null treated as empty. A score of 0.5 or more is toxic.
    """
    return settings.train_toxicity_model(spark, sf_dir).keep_clean(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Duplicate ids are reduced to one row. All rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the text and update ``n_chars`` for the modified rows.

    No rows are dropped, and null text stays null.
    """
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each at most twice with its id.

    Null is treated as a separate source. Texts with no words are dropped, and identical rows are
    sampled together.
    """
    return mix_documents(docs, settings.build_training_mix(docs), shard=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token ids and position in a sequence.

    Every row is packed, so a repeated document appears twice. Null text yields only the end token.
    """
    chunks = split_into_pieces(
        docs, settings.packing_vocabulary(), SEQUENCE_TOKENS, id_bytes=2
    )
    return pack(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, persisting each output until the next stage has read it."""
    docs = settings.read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchTables(spark) as scratch_tables:
        for _, stage in cleaning_stages:
            docs = scratch_tables.advance(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
