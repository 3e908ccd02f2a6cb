"""Filter documents by id, broadcasting the ids when they fit to avoid shuffling the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hashed relation with this many 64-bit keys takes under 200 MB.
MAX_BROADCAST_IDS = 4_000_000


def _prepare_join_ids(ids_df: DataFrame) -> DataFrame:
    ids = ids_df.select("doc_id")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``ids_df``, which is evaluated twice."""
    ids = _prepare_join_ids(ids_df).alias("listed")
    return docs.alias("docs").join(
        ids, F.expr("docs.doc_id = listed.doc_id"), "left_semi"
    )


def exclude_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is null or not in ``ids_df``, which is evaluated twice."""
    ids = _prepare_join_ids(ids_df).alias("listed")
    return docs.alias("docs").join(
        ids, F.expr("docs.doc_id = listed.doc_id"), "left_anti"
    )
