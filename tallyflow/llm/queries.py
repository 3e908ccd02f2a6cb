"""Queries that apply each corpus operator to its full input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import settings
from tallyflow.llm.jaccard_join import similarity_classes
from tallyflow.llm.mixing import plan_mix
from tallyflow.llm.packing import split_into_pieces, pack
from tallyflow.llm.settings import SEQUENCE_TOKENS, read_corpus_table
from tallyflow.llm.sharding import SlotMap
from tallyflow.llm.span_dedup import remove_repeated_spans
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.llm.vector_search import quantize, top_inner_products
from tallyflow.plans.sizing import repartition_if_small
from tallyflow.plans.staging import scratch_path


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), "doc_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th embedding by inner product, quantized to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, shingle count and link count."""
    return similarity_classes(read_corpus_table(spark, data_dir)).drop("n_rows")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight size-balanced shards, with its position as ``slot``."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    slot_map = SlotMap(spark, scratch_path(spark, "slot-map"))
    return slot_map.place(records, slot_map.rebalance(records, shards=8)).selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, and their shards."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, settings.build_training_mix(docs)).selectExpr(
        *("doc_id", "size", "source_size", "target"),
        "size * size(copies) AS taken",
        "copies.shard AS shards",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, settings.file_vocabulary()
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = settings.train_toxicity_model(spark, data_dir).score(
        _texts(spark, data_dir)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select(
        "doc_id", settings.is_held_out().alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its checksum and its position in a training sequence."""
    pieces = split_into_pieces(
        _texts(spark, data_dir), settings.packing_vocabulary(), SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed ranges."""
    return remove_repeated_spans(_texts(spark, data_dir))
