"""Extract matches between two teams from zip archives and export them as CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.delimited import decode_text, split_fields, split_records
from tallyflow.functions.names import deduplicate_names
from tallyflow.jobs.cricket.rivalry import (
    MATCH_HEADERS,
    DEFAULT_TEAMS,
    Teams,
    is_match_between,
)
from tallyflow.operators.relate import union_by_name
from tallyflow.plans.sizing import MIN_SPLIT_BYTES
from tallyflow.plans.staging import materialize, run_concurrently, with_columns_once
from tallyflow.schemas import CRICKET_DELIVERIES, CRICKET_MATCHES, Schema
from tallyflow.sinks.files import write_csv, write_table
from tallyflow.sources.archives import csv_member_files, extract_archives
from tallyflow.sources.csv_files import csv_records, fits_header, with_typed_fields

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveMember:
    """The file name, schema and column headers of a CSV archive member.

    A file is rejected if its header row is missing any of the required ``keys``.
    """

    name: str
    schema: Schema
    headings: Mapping[str, str]
    keys: tuple[str, ...]

    def records(self, member_parts: DataFrame) -> DataFrame:
        """Parse this member from all archives into typed records.

        ``skipped`` holds the raw text of records with the wrong field count. ``undeclared`` maps
        any extra headers in a record's source file to their values.
        """
        declared_headers = [*self.headings.values()]
        records = csv_records(
            csv_member_files(self._parts(member_parts, True), self.name),
            declared_headers,
        )
        extra_headers = F.array_except("header", F.lit(["", *declared_headers]))
        extra_values = F.transform(
            extra_headers, lambda name: F.get("fields", _get_header_index(name))
        )
        has_extra_headers = F.expr("header_size > size(array_remove(places, -1))")
        return (
            with_typed_fields(records, self.schema)
            .withColumn("skipped", F.when(~fits_header(), F.col("raw_text")))
            .withColumn(
                "undeclared",
                F.when(
                    has_extra_headers, F.map_from_arrays(extra_headers, extra_values)
                ),
            )
            .select("file_id", "member_name", "skipped", "undeclared", *self.schema)
        )

    def problems(self, member_parts: DataFrame, records: DataFrame) -> DataFrame:
        """Return this member's errors: files missing a required header, and malformed records."""
        invalid_files = self._parts(member_parts.filter("part_no = 0"), False)
        malformed_records = records.filter("skipped IS NOT NULL").withColumnRenamed(
            "skipped", "raw_text"
        )
        errors_by_type = {
            "missing_headings": invalid_files,
            "field_count": malformed_records,
        }
        errors = union_by_name(
            [
                df.withColumn("problem", F.lit(error_type))
                for error_type, df in errors_by_type.items()
            ]
        )
        return errors.select("file_id", "problem", "member_name", "raw_text")

    def export(self, records: DataFrame, path: str) -> None:
        """Write valid records as CSV, including any undeclared columns they contain."""
        valid_records = records.filter("skipped IS NULL")
        header_rows = (
            valid_records.select(F.explode(F.map_keys("undeclared")))
            .distinct()
            .collect()
        )
        extra_headers = sorted(header for (header,) in header_rows)
        extra_columns = [
            F.nullif(F.col("undeclared")[header], F.lit("")) for header in extra_headers
        ]
        headers = deduplicate_names([*self.headings.values(), *extra_headers])
        write_csv(
            valid_records.select(*self.schema, *extra_columns).toDF(*headers), path
        )

    def _parts(self, member_parts: DataFrame, with_keys: bool) -> DataFrame:
        matching_parts = member_parts.filter(F.col("member_name") == self.name)
        first_record = F.get(split_records(decode_text(F.col("csv_header"))), 0)
        missing_keys = F.array_except(
            F.lit([*self.keys]), split_fields(F.col("first_record"))
        )
        has_keys = F.size(missing_keys).eqNullSafe(0)
        return with_columns_once(matching_parts, first_record=first_record).filter(
            has_keys == with_keys
        )


def _get_header_index(header_name: Column) -> Column:
    return F.array_position("header", header_name).cast("int") - 1


# Archive members containing the match and ball-by-ball data.
MATCHES_MEMBER = ArchiveMember(
    "ODI_Match_info.csv", CRICKET_MATCHES, MATCH_HEADERS, ("id", "team1", "team2")
)
DELIVERIES_MEMBER = ArchiveMember(
    "ODI_Match_Data.csv",
    CRICKET_DELIVERIES,
    {n: n for n in CRICKET_DELIVERIES},
    ("match_id",),
)


def unpack_archives(archives: DataFrame, output: str) -> DataFrame:
    """Unpack all archives into the ``members`` table and return it.

    Small Parquet row groups let multiple tasks parse a large member in parallel.
    """
    write_options = {"parquet.block.size": MIN_SPLIT_BYTES}
    return write_table(extract_archives(archives), f"{output}/members", **write_options)


def _parse_match_records(member_parts: DataFrame, teams: Teams) -> DataFrame:
    return materialize(
        MATCHES_MEMBER.records(member_parts).filter(
            F.isnotnull("skipped") | is_match_between(teams)
        )
    )


def export_matches(
    archives: DataFrame, output: str, teams: Teams = DEFAULT_TEAMS
) -> None:
    """Write only the ``matches`` output of ``extract_rivalry``, without storing or parsing deliveries."""
    MATCHES_MEMBER.export(
        _parse_match_records(extract_archives(archives), teams), f"{output}/matches"
    )


def extract_rivalry(
    archives: DataFrame, output: str, teams: Teams = DEFAULT_TEAMS
) -> DataFrame:
    """Export the teams' ``matches`` and ``deliveries``; return each match with its delivery count.

    Unreadable archives, members missing required headers and records with the wrong field count
    are skipped and reported in the ``problems`` table.
    """
    member_parts = unpack_archives(archives, output)

    # Parse each member once, materializing only the rows needed for export or error reporting.
    match_records = _parse_match_records(member_parts, teams)
    matches = match_records.filter("skipped IS NULL")
    rivalry_match_ids = matches.selectExpr("match_id", "true AS is_wanted").distinct()
    flagged_deliveries = DELIVERIES_MEMBER.records(member_parts).join(
        rivalry_match_ids, "match_id", "left"
    )
    delivery_records = materialize(
        flagged_deliveries.filter("skipped IS NOT NULL OR is_wanted")
    )

    error_dfs = [
        member_parts.filter("status = 'unreadable'").selectExpr(
            "file_id", "status AS problem"
        ),
        MATCHES_MEMBER.problems(member_parts, match_records),
        DELIVERIES_MEMBER.problems(member_parts, delivery_records),
    ]
    error_count, *_ = run_concurrently(
        archives.sparkSession,
        lambda: write_table(union_by_name(error_dfs), f"{output}/problems").count(),
        partial(MATCHES_MEMBER.export, match_records, f"{output}/matches"),
        partial(DELIVERIES_MEMBER.export, delivery_records, f"{output}/deliveries"),
    )
    log.info(
        "Skipped %d archives, members and records; see %s/problems", error_count, output
    )

    deliveries = delivery_records.filter("skipped IS NULL")
    delivery_counts = deliveries.groupBy("match_id").agg(
        F.count("*").alias("deliveries")
    )
    output_columns = [
        "file_id",
        "match_id",
        "match_date",
        "team1",
        "team2",
        "winner",
        "venue",
        "deliveries",
    ]
    return (
        matches.join(delivery_counts, "match_id", "left")
        .fillna({"deliveries": 0})
        .select(*output_columns)
    )
