"""End-to-end tests for the corpus pipeline. Any insults and passwords are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    generate_text,
)

EXTRA_COLUMNS = ("score", "component_id", "redacted", "shard", "length")
DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
    "n_chars": "bigint",
    **dict.fromkeys(EXTRA_COLUMNS, "string"),
}


def make_document_row(doc_id: int | None, text: str | None) -> tuple:
    source = ("a", "b", "c", None)[(doc_id or 0) % 4]
    return (
        doc_id,
        text,
        source,
        len(text) if text else None,
        *["extra"] * len(EXTRA_COLUMNS),
    )


def write_input_tables(data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
