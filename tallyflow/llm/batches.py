"""Helpers for passing rows to Python workers as Arrow arrays in size-bounded chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Arrays derived from a text chunk use a few dozen times as much memory as the chunk itself.
MAX_CHUNK_BYTES = 2 * 1024 * 1024

ColumnBatch = dict[str, object]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def configure_worker_imports(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    search_paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        filter(None, dict.fromkeys(search_paths))
    )


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks of about ``max_bytes``.

    Individual texts are never split, so a chunk may exceed the limit by at most its last text.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches.

    ``func`` must yield dicts of column name to values that match ``schema``.
    """
    configure_worker_imports(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of rows, sized by the string or binary column ``text_col``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch[text_col])
        )

    return map_partitions(df, process_chunks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded.

    Groups are far more expensive to process than their byte size suggests, so the partition count
    is set explicitly to prevent adaptive query execution from coalescing them into a few tasks.
    """
    return _apply_to_groups(
        df.repartition(get_shuffle_partitions(df), *keys), keys, func, schema
    )


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Like ``map_groups``, but assign integer ``bucket`` values to partitions round-robin."""
    partitioned_df = df.repartitionById(get_shuffle_partitions(df), "bucket")
    return _apply_to_groups(partitioned_df, ["bucket"], func, schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    configure_worker_imports(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(func(group), arrow_schema)
        if group.nbytes > MAX_CHUNK_BYTES:
            _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _release_memory() -> None:
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain each worker's
    # peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets`` (in elements, not bytes)."""
    buffers = [
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
