"""Schemas and validation rules for the two source CSV datasets."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.delimited import parse_field
from tallyflow.operators.quality import first_failed_rule, split_valid_invalid
from tallyflow.plans.staging import with_columns_once
from tallyflow.sources.csv_files import csv_lines

# The schema of each dataset's files. Fields are matched by position.
DATASET_SCHEMAS = {
    "logs": {
        "user_id": "bigint",
        "content_id": "bigint",
        "user_action": "string",
        "event_time": "timestamp",
        "device": "string",
        "user_region": "string",
        "session_id": "string",
    },
    "metadata": {
        "content_id": "bigint",
        "title": "string",
        "category": "string",
        "length_s": "int",
        "artist": "string",
    },
}
LINE_ID_SCHEMA = {"file_id": "bigint", "line_no": "bigint"}
QUARANTINE_SCHEMA = {
    **LINE_ID_SCHEMA,
    "dataset": "string",
    "reason": "string",
    "raw_line": "string",
}


def validate_lines(files_df: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate a dataset's records, setting ``reason`` and ``raw_line`` on invalid ones."""
    schema = DATASET_SCHEMAS[dataset]
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(schema)}

    def all_fields_parse(*dtypes: str) -> Column:
        col_names = [name for name, dtype in schema.items() if dtype in dtypes]
        checks = [
            (raw_fields[name] == "") | F.col(name).isNotNull() for name in col_names
        ]
        return reduce(operator.and_, checks, F.lit(True))

    reason = first_failed_rule(
        {
            "field_count": F.size("fields") == len(schema),
            "bad_number": all_fields_parse("int", "bigint"),
            "bad_time": all_fields_parse("timestamp"),
        }
    )
    parsed_df = with_columns_once(
        csv_lines(files_df.filter(F.col("dataset") == dataset)),
        **{
            name: parse_field(raw_fields[name], dtype) for name, dtype in schema.items()
        },
    )
    return parsed_df.withColumn("reason", reason).selectExpr(
        *[name for name in files_df.columns if name != "file_bytes"],
        "line_no",
        *schema,
        "reason",
        "IF(reason IS NULL, NULL, raw_text) AS raw_line",
    )


def get_valid_records(files_df: DataFrame, dataset: str) -> DataFrame:
    """Return the records that match the dataset's schema, with their file ID and line number."""
    valid_df, _ = split_valid_invalid(validate_lines(files_df, dataset))
    return valid_df.select(*LINE_ID_SCHEMA, *DATASET_SCHEMAS[dataset])


def get_invalid_lines(files_df: DataFrame, dataset: str) -> DataFrame:
    """Return the raw lines that fail validation, each with the first rule it failed."""
    _, invalid_df = split_valid_invalid(validate_lines(files_df, dataset))
    return invalid_df.select(*QUARANTINE_SCHEMA)
