"""Store a corpus as one token id stream in patched frame-of-reference (PFOR) blocks.

The stream is partitioned into shards, and each shard into frames of whole documents. A frame holds
its blocks (see ``patched_blocks``), their start offsets, and the ids and lengths of its documents.
Frames are rows in uncompressed Parquet files under ``frames``, one file per shard, so that Spark
commits them exactly once on any file system. The ``shards`` table records each shard's offset in
the stream and is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import (
    ColumnBatch,
    binary_array,
    select_id_and_text,
    map_partitions,
    lengths_to_offsets,
    iter_chunk_slices,
)
from tallyflow.llm.patched_blocks import decode_ids, encode_blocks
from tallyflow.llm.tokens import Vocabulary

IDS_PER_FRAME = 65_536
# Readers load a whole row group at a time and skip row groups outside the requested range.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, shards: int | None = None
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids to a new directory.

    Documents are ordered by ``doc_id`` (nulls first), then by text; duplicates are kept. A null or
    empty text produces only ``end_id``, and a long text extends its frame instead of being split.
    Other columns are dropped, and empty input produces an empty stream. ``shards`` defaults to
    ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
    )
    schema = (
        "shard int, start long, stop long, doc_ids array<long>, lengths array<long>, "
        "block_starts array<int>, blocks binary"
    )
    frames_df = map_partitions(sorted_df, partial(_encode_shard, vocabulary), schema)
    frames_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        f"{path}/frames", compression="none"
    )

    sizes_df = (
        spark.read.parquet(f"{path}/frames")
        .groupBy("shard")
        .agg(F.max("stop").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes_df.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(_read_frames(spark, path), _decode_documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read tokens ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping frame.

    Only blocks that overlap the range are decoded, and shards outside it are not read.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for frame in _iter_frames(batches):
            frame_start = frame["start"].as_py()
            overlap_start = max(start, frame_start)
            overlap_stop = min(stop, frame["stop"].as_py())
            ids = _decode_frame_ids(
                frame, overlap_start - frame_start, overlap_stop - frame_start
            )
            yield {"start": [overlap_start], "ids": [ids.tobytes()]}

    shards_df = spark.read.parquet(f"{path}/shards")
    overlapping_df = shards_df.filter(
        (F.col("shard_start") < stop) & (F.expr("shard_start + size") > start)
    )
    in_shard_range = F.col("shard").between(
        *overlapping_df.agg(F.min("shard"), F.max("shard")).first()
    )
    overlaps_range = F.greatest("start", F.lit(start)) < F.least("stop", F.lit(stop))
    frames_df = _read_frames(spark, path).filter(in_shard_range & overlaps_range)
    return map_partitions(frames_df, decode_range, "start long, ids binary")


def _encode_shard(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    tokens_written = 0
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        ids, offsets = vocabulary.encode(docs["text"])
        frame_start_rows = np.flatnonzero(
            np.diff(offsets[:-1] // IDS_PER_FRAME, prepend=-1)
        )
        for start_row, stop_row in pairwise([*frame_start_rows, len(docs)]):
            blocks, block_starts = encode_blocks(
                ids[offsets[start_row] : offsets[stop_row]]
            )
            yield {
                "shard": docs["shard"][:1],
                "start": [tokens_written + offsets[start_row]],
                "stop": [tokens_written + offsets[stop_row]],
                "doc_ids": [docs["doc_id"][start_row:stop_row].to_pylist()],
                "lengths": [np.diff(offsets[start_row : stop_row + 1])],
                "block_starts": [block_starts.astype(np.int32)],
                "blocks": [blocks],
            }
        tokens_written += len(ids)


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read the frames, converting ``start`` and ``stop`` from shard offsets to stream offsets."""
    frames_df, shards_df = (
        spark.read.parquet(f"{path}/{table}") for table in ("frames", "shards")
    )
    stream_offsets = {
        name: F.col("shard_start") + F.col(name) for name in ("start", "stop")
    }
    # The shards table is small enough to broadcast: one row per task that wrote frames.
    return frames_df.join(F.broadcast(shards_df), "shard").withColumns(stream_offsets)


def _iter_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (frame for batch in batches for frame in batch.to_struct_array())


def _decode_frame_ids(frame: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    return decode_ids(
        frame["blocks"].as_py(), frame["block_starts"].values.to_numpy(), start, stop
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for frame in _iter_frames(batches):
        offsets = lengths_to_offsets(frame["lengths"].values.to_numpy())
        yield {
            "doc_id": frame["doc_ids"].values,
            "start": frame["start"].as_py() + offsets[:-1],
            "n_tokens": frame["lengths"].values,
            "ids": binary_array(_decode_frame_ids(frame, 0, offsets[-1]), offsets),
        }
