"""Tests for fingerprints: sums of paragraph hashes that can be compared and updated without the text."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import fingerprints
from tallyflow.llm.fingerprints import (
    combine_fingerprints,
    fingerprint,
    fingerprint_similarity,
    subtract,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
)


def reference_fingerprint(text: str | None) -> str:
    lanes = [0] * 80
    for paragraph in filter(None, (text or "").split("\n")):
        digest = struct.unpack(">16I", hashlib.sha512(paragraph.encode()).digest())
        for lane, value in [*enumerate(digest), (16 + digest[0] % 64, digest[1] | 1)]:
            lanes[lane] += value
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def fingerprint_paragraphs(*paragraphs: object):
    return fingerprint(F.lit("\n".join(map(str, paragraphs))))


def test_fingerprints_match_reference_without_shuffle_or_python_udf(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a\n\na\nb\n", generate_text(1, 50_000)]),
        (None, "x"),
        (None, "x"),
    ]
    result_df = fingerprints.with_fingerprints(
        make_documents_df(spark, rows, "fingerprint", "lanes")
    )
    assert_rows_equal(
        result_df, [(*row, reference_fingerprint(row[1]), "extra") for row in rows]
    )
    plan = get_physical_plan(
        fingerprints.with_fingerprints(spark.range(9).toDF("text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert fingerprints.with_fingerprints(make_documents_df(spark, [])).isEmpty()


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    checks = [
        fingerprint_paragraphs("a", "b", "c") == fingerprint_paragraphs("c", "a", "b"),
        fingerprint_paragraphs("a", "b") != fingerprint_paragraphs("a", "b", "a"),
        combine_fingerprints(
            fingerprint_paragraphs("a"), fingerprint_paragraphs("b", "a")
        )
        == fingerprint_paragraphs("a", "a", "b"),
        subtract(fingerprint_paragraphs("a", "b", "c"), fingerprint_paragraphs("b"))
        == fingerprint_paragraphs("a", "c"),
        combine_fingerprints(
            subtract(fingerprint_paragraphs("a"), fingerprint_paragraphs("b")),
            fingerprint_paragraphs("b"),
        )
        == fingerprint_paragraphs("a"),
        combine_fingerprints(F.lit(None), fingerprint_paragraphs("a"))
        == fingerprint_paragraphs("a"),
    ]
    assert list(spark.range(1).select(checks).first()) == [True] * len(checks)


def test_similarity_approximates_paragraph_jaccard_index(spark):
    candidates = [
        fingerprint_paragraphs(*range(20)),
        fingerprint_paragraphs(*range(2, 22)),
        fingerprint_paragraphs(*range(10, 30)),
        fingerprint_paragraphs(*range(20, 40)),
        fingerprint_paragraphs(),
    ]
    similarities = (
        spark.range(1)
        .select(
            *[
                fingerprint_similarity(fingerprint_paragraphs(*range(20)), candidate)
                for candidate in candidates
            ]
        )
        .first()
    )
    expected_partial = [
        pytest.approx(jaccard, abs=0.15) for jaccard in (18 / 22, 10 / 30)
    ]
    assert list(similarities) == [1, *expected_partial, 0, 0]
    assert (
        spark.range(1)
        .select(
            fingerprint_similarity(fingerprint_paragraphs(), fingerprint_paragraphs())
        )
        .first()[0]
        == 1
    )


def test_apply_edits_matches_fingerprint_of_edited_text(spark):
    original_df = fingerprints.with_fingerprints(
        make_documents_df(spark, [(1, "a\nb\nc"), (2, "same")])
    )
    edits = [
        (1, "d", "a"),
        (1, None, "b"),
        (1, "e\ne", None),
        (3, "new", None),
        (None, "x", None),
    ]
    schema = {"doc_id": "bigint", "inserted": "string", "deleted": "string"}
    updated_df = fingerprints.apply_edits(original_df, make_df(spark, schema, edits))
    edited_texts = {1: "c\nd\ne\ne", 2: "same", 3: "new"}
    assert_rows_equal(
        updated_df,
        [
            (doc_id, reference_fingerprint(text))
            for doc_id, text in edited_texts.items()
        ],
    )
