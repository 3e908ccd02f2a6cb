"""Multiset hashes of a document's paragraphs, using only built-in column expressions.

Each paragraph is hashed to a vector of 80 integers (lanes), and a fingerprint is the hex-encoded
sum of these vectors modulo 2**32 (Bellare and Micciancio, "A new paradigm for collision-free
hashing", 1997). Fingerprints are therefore independent of paragraph order and can be updated
incrementally: inserting or deleting a paragraph doesn't require reading the others.

The first 16 lanes of a vector are the paragraph's SHA-512 digest. The other 64 are sparse: the
digest selects one lane to set, so an edit leaves most of them unchanged.
``fingerprint_similarity`` compares these sparse lanes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DENSE_LANES = 16
SPARSE_LANES = 64
LANES = DENSE_LANES + SPARSE_LANES
LANE_DIGITS = 8
MODULUS = 16**LANE_DIGITS


def split_paragraphs(text: Column) -> Column:
    """Split text on line feeds and drop empty strings. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text. Null or empty text yields all zeros.

    Texts have equal fingerprints if they contain the same paragraphs the same number of times.
    """
    digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.sha2(paragraph, 512)
    )
    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), LANES), _add_digest, _encode
    )


def combine_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of both inputs' paragraphs combined. Null is treated as all zeros."""
    return _encode(
        F.zip_with(_decode(left), _decode(right), lambda a, b: (a + b) % MODULUS)
    )


def subtract(base: Column, removed: Column) -> Column:
    """Return the fingerprint of ``base`` without the paragraphs of ``removed``."""
    return _encode(
        F.zip_with(_decode(base), _decode(removed), lambda a, b: F.pmod(a - b, MODULUS))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of non-zero sparse lanes that match, or 1 for equal fingerprints.

    This approximates the Jaccard similarity of the paragraphs when there are fewer paragraphs than
    lanes, and underestimates it for longer documents. Documents with no common paragraph score 0.
    """
    sparse_lanes = (
        F.slice(_decode(value), DENSE_LANES + 1, SPARSE_LANES)
        for value in (left, right)
    )
    lane_matches = F.array_compact(
        F.zip_with(*sparse_lanes, lambda a, b: F.when(a + b > 0, a == b))
    )
    match_ratio = F.try_divide(
        F.size(F.array_remove(lane_matches, False)), F.size(lane_matches)
    )
    return F.coalesce(match_ratio, F.lit(1.0))


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a column with the ``fingerprint`` of each row's untruncated text, without a shuffle.

    Duplicate rows and rows with a null id are fingerprinted too, and empty input yields empty
    output. Other columns are preserved, but an existing ``output_col`` is overwritten.
    """
    return docs.withColumn(output_col, fingerprint(F.col(text_col).cast("string")))


def apply_edits(fingerprints: DataFrame, edits: DataFrame) -> DataFrame:
    """Incrementally update fingerprints (``doc_id``, ``fingerprint``) without reading the documents.

    Each edit has a ``doc_id`` and the ``inserted`` and ``deleted`` paragraphs as strings, either of
    which may be null. A document may have any number of edits, in any order; they are partially
    aggregated before the shuffle. Edits are upserted, so an unknown id creates a new document.
    Edits with a null id are ignored.
    """
    delta = _decode(
        subtract(fingerprint(F.col("inserted")), fingerprint(F.col("deleted")))
    )
    lane_sums = [
        F.sum(F.col("lanes")[lane].cast("decimal(20)")) % MODULUS
        for lane in range(LANES)
    ]
    deltas_df = (
        edits.filter("doc_id IS NOT NULL")
        .select("doc_id", delta.alias("lanes"))
        .groupBy("doc_id")
        .agg(_encode(F.array(*lane_sums).cast("array<long>")).alias("change"))
    )
    joined_df = fingerprints.select("doc_id", "fingerprint").join(
        deltas_df, "doc_id", "full"
    )
    updated = combine_fingerprints(F.col("fingerprint"), F.col("change"))
    return joined_df.select("doc_id", updated.alias("fingerprint"))


def _parse_lane(hex_string: Column, lane: Column | int) -> Column:
    # Substring takes constant time on binary, but has to scan a string from the start.
    lane_hex = F.substring(
        hex_string.cast("binary"), F.lit(lane) * LANE_DIGITS + 1, LANE_DIGITS
    )
    return F.conv(lane_hex.cast("string"), 16, 10).cast("long")


def _add_digest(total: Column, digest: Column) -> Column:
    dense_lanes = F.array(*[_parse_lane(digest, lane) for lane in range(DENSE_LANES)])
    padding = F.array_repeat(
        F.lit(0).cast("long"), (_parse_lane(digest, 0) % SPARSE_LANES).cast("int")
    )
    # Force the sparse lane's value to be odd so that repeating a paragraph never wraps it to zero.
    vector = F.concat(
        dense_lanes, padding, F.array(_parse_lane(digest, 1).bitwiseOR(1))
    )
    return F.zip_with(total, vector, lambda a, b: F.coalesce((a + b) % MODULUS, a))


def _encode(lanes: Column) -> Column:
    hex_lanes = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), LANE_DIGITS, "0"))
    return F.lower(F.array_join(hex_lanes, ""))


def _decode(hex_string: Column) -> Column:
    hex_or_zeros = F.coalesce(hex_string, F.lit("0" * LANES * LANE_DIGITS))
    lanes = F.regexp_extract_all(hex_or_zeros, F.lit(f".{{{LANE_DIGITS}}}"), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("long"))
