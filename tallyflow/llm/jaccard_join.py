"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see ``parity``).

1. Deduplicate documents with identical shingle sets, so exact duplicates are never compared.
2. Join the sketches on cell value within their size bands. A sketch with more unique cells than
   its band's allowance has no match in that band, which prunes most documents.
3. Apply prefix filtering to the remaining sketches, keeping the rarest allowance + 1 cells. By the
   pigeonhole principle, two similar documents share one of these.
4. Group documents that share such cells around a hub document. Those within half the maximum
   distance of the hub (its core) are all similar to each other by the triangle inequality, so a
   large cluster of near-duplicates needs only one comparison per document.
5. Compare all other pairs at a hub in tiles of bounded size. The Hamming distance between bit
   sketches prunes most pairs, and the rest are verified against the shingle sets.

Pairs are never materialized: each tile emits per-document match counts and a spanning forest.
The result is exact unless two 64-bit shingle hashes collide.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.names import column
from tallyflow.llm.batches import (
    ColumnBatch,
    select_id_and_text,
    map_groups,
    map_text_chunks,
    get_shuffle_partitions,
)
from tallyflow.llm.parcels import ItemArrays, BucketRouter
from tallyflow.llm.parity import SketchBands, bit_sketches, hamming_distances
from tallyflow.llm.selection import filter_by_ids, exclude_by_ids
from tallyflow.llm.words import mix_hash64, shingle_sets
from tallyflow.operators.components import connected_components
from tallyflow.plans.staging import ScratchTables, materialize

SHINGLES_PER_BUCKET = 3_000_000
# A text chunk has enough cells to put several dozen in each of this many packed shuffle rows.
ENVELOPES_PER_CHUNK = 4096
SHINGLES_PER_TILE_SIDE = 1_000_000
# Split a hub's documents even if they fit in one task, so their pairs are compared in parallel.
DOCUMENTS_PER_TILE_SIDE = 64
MAX_SIDES_FOR_BALANCE = 32

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _ShingleConfig:
    width: int
    bands: SketchBands

    def sets(self, docs: pa.RecordBatch) -> list[np.ndarray]:
        return shingle_sets(docs["text"], self.width)


def similarity_classes(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its
    connected component), ``n_links`` (the number of other ids it matches directly) and ``n_rows``.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words is a single
    shingle; a text that is null or has no words has no shingles and matches nothing. Texts are
    never truncated, and the threshold is inclusive. Rows with a null id are ignored. The ``n_rows``
    rows that share an id count as one document; if their texts differ, the one whose shingle set
    has the minimum digest is used.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    config = _ShingleConfig(
        shingle_size, SketchBands(Fraction(threshold).limit_denominator(10**6))
    )
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")

    with ScratchTables(docs.sparkSession) as scratch:
        stage = scratch.add
        summaries = stage(_summarize_shingle_sets(texts, config))
        representatives = stage(_select_representatives(summaries))
        candidates = stage(_filter_candidates(texts, representatives, config))
        shingles = stage(_build_candidate_shingles(candidates, texts, config))
        doc_hubs = stage(_assign_hubs(shingles, config.bands, stage))
        core_members = stage(_find_core_members(doc_hubs, shingles, config.bands))
        tiles = _assign_tiles(doc_hubs, core_members, shingles, stage)
        verify = partial(_verify_tile, config.bands)
        schema = "doc_id long, root long, partners long"
        tile_edges = map_groups(tiles, ["hub", "low_side", "high_side"], verify, schema)
        edges = stage(tile_edges.union(_build_core_edges(core_members, stage)))

        components = connected_components(
            edges.selectExpr("doc_id AS one", "root AS other")
        )
        match_counts = edges.groupBy("doc_id").agg(F.sum("partners").alias("partners"))
        classes = (
            representatives.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            .join(match_counts, "doc_id", "left")
            .selectExpr(
                "digest",
                "coalesce(component, doc_id) AS component_id",
                "coalesce(partners, 0) + copies - 1 AS n_links",
            )
        )
        return materialize(
            summaries.join(
                stage(classes.filter("n_links > 0")), "digest", "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the minimum id in each of the ``similarity_classes``, with all columns.

    Rows that share an id are deduplicated to one. Rows with a null id or no words match nothing.
    """
    classes = similarity_classes(docs, shingle_size, threshold)
    unique_docs = exclude_by_ids(
        docs, classes.filter("doc_id != component_id OR n_rows > 1")
    )
    duplicate_ids = classes.filter("doc_id = component_id AND n_rows > 1")
    if duplicate_ids.isEmpty():
        return unique_docs
    row = F.struct(*map(column, docs.columns))
    selected_row = F.min_by(row, F.xxhash64(row.cast("string"))).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(selected_row)
        .select("row.*")
    )


def _summarize_shingle_sets(texts: DataFrame, config: _ShingleConfig) -> DataFrame:
    """Compute the size, digest and per-band allowances of each document's shingle set."""

    def summarize_batch(docs: pa.RecordBatch) -> ColumnBatch:
        sets = config.sets(docs)
        return {
            "doc_id": docs["doc_id"],
            "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
            "n_shingles": [len(tokens) for tokens in sets],
            "allowances": [config.bands.allowances(len(tokens)) for tokens in sets],
        }

    schema = (
        "doc_id long, digest binary, n_shingles long, allowances map<tinyint, long>"
    )
    return (
        map_text_chunks(texts, summarize_batch, schema)
        .groupBy("doc_id")
        .agg(
            F.min("digest").alias("digest"),
            F.min_by("n_shingles", "digest").alias("n_shingles"),
            F.min_by("allowances", "digest").alias("allowances"),
            F.count("*").alias("n_rows"),
            F.sum("n_shingles").alias("all_shingles"),
        )
    )


def _select_representatives(summaries: DataFrame) -> DataFrame:
    """Return the minimum id and the number of ids for each distinct non-empty shingle set."""
    return (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("allowances").alias("allowances"),
            F.min_by("n_rows", "doc_id").alias("n_rows"),
            F.sum("all_shingles").alias("all_shingles"),
        )
    )


def _filter_candidates(
    texts: DataFrame, representatives: DataFrame, config: _ShingleConfig
) -> DataFrame:
    """Return the representatives that may have a match, with their candidate ``bands``."""
    num_buckets = (
        representatives.agg(F.sum("all_shingles")).first()[0] or 0
    ) // SHINGLES_PER_BUCKET + 1
    router = BucketRouter(
        max(num_buckets, get_shuffle_partitions(texts)), ENVELOPES_PER_CHUNK
    )
    # Shuffle the cells by value, then shuffle their counts by document.
    packed_schema = partial(router.schema, doc_id="long", band="tinyint")
    cells = map_text_chunks(
        texts, partial(_emit_sketch_cells, config, router), packed_schema(key="int")
    )
    partial_counts = router.deliver(
        cells, partial(_count_unique_cells, router), packed_schema(own="int")
    )
    unique_counts = router.deliver(
        partial_counts, _sum_by_sketch, "doc_id long, band tinyint, own int"
    )
    sketches = representatives.select(
        "*", F.explode("allowances").alias("band", "allowance")
    )
    # Counts for a duplicate id may come from several texts, so they can't be used to prune it.
    return (
        sketches.join(unique_counts, ["doc_id", "band"], "left")
        .filter("coalesce(own, 0) <= allowance OR n_rows > 1")
        .groupBy("doc_id", "digest", "copies")
        .agg(F.collect_list("band").alias("bands"))
    )


def _emit_sketch_cells(
    config: _ShingleConfig, router: BucketRouter, docs: pa.RecordBatch
) -> ColumnBatch:
    """Pack the distinct sketch cell values of a batch of documents for the shuffle.

    A value shared by several documents in the batch is emitted once, with band -1, so that
    frequent values don't skew their buckets. Within a bucket, values are keyed by 32 bits; a
    collision only makes both values appear shared.
    """
    sketch_metadata = []
    sketches = [np.empty(0, np.uint64)]
    for doc_id, tokens in zip(docs["doc_id"].to_pylist(), config.sets(docs)):
        for band in config.bands.allowances(len(tokens)):
            sketches.append(config.bands.wide_sketch(tokens, band))
            sketch_metadata.append((doc_id, band, len(sketches[-1])))
    doc_ids, bands, widths = np.array(sketch_metadata, np.int64).reshape(-1, 3).T
    values = np.concatenate(sketches)
    bands = bands.astype(np.int8).repeat(widths)

    order = np.argsort(values)
    is_duplicate = np.diff(values[order]) == 0
    bands[order[:-1][is_duplicate]] = -1
    distinct_rows = np.delete(np.arange(len(values)), order[1:][is_duplicate])
    columns = {
        "doc_id": doc_ids.repeat(widths),
        "band": bands,
        "key": values.astype(np.int32),
    }
    return router.pack(
        values[distinct_rows],
        {name: array[distinct_rows] for name, array in columns.items()},
    )


def _count_unique_cells(router: BucketRouter, cells: ItemArrays) -> ColumnBatch:
    """Count the values in a bucket that are unique to each sketch, and pack the counts by document."""
    keys = cells["key"]
    doc_ids = cells["doc_id"]
    bands = cells["band"]
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    is_unique = bands >= 0
    is_unique[order[1:][is_duplicate]] = is_unique[order[:-1][is_duplicate]] = False
    unique_cells = {
        "doc_id": doc_ids[is_unique],
        "band": bands[is_unique],
        "own": is_unique[is_unique],
    }
    counts = _sum_by_sketch(unique_cells)
    return router.pack(mix_hash64(counts["doc_id"].view(np.uint64)), counts)


def _sum_by_sketch(counts: ItemArrays) -> ItemArrays:
    grouped = pa.table(counts).group_by(["doc_id", "band"], use_threads=False)
    sums = grouped.aggregate([("own", "sum")])
    keys = {name: sums[name].to_numpy() for name in ("doc_id", "band")}
    return {**keys, "own": sums["own_sum"].to_numpy().astype(np.int32)}


def _build_candidate_shingles(
    candidates: DataFrame, texts: DataFrame, config: _ShingleConfig
) -> DataFrame:
    def serialize_shingles(docs: pa.RecordBatch) -> ColumnBatch:
        sets = config.sets(docs)
        return {
            "doc_id": docs["doc_id"],
            "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
            "size": [len(tokens) for tokens in sets],
            "shingles": [tokens.tobytes() for tokens in sets],
        }

    schema = "doc_id long, digest binary, size long, shingles binary"
    shingles = map_text_chunks(
        filter_by_ids(texts, candidates), serialize_shingles, schema
    )
    join_keys = ["doc_id", "digest"]
    return shingles.dropDuplicates(join_keys).join(candidates, join_keys).drop("digest")


def _unpack_shingle_sets(packed_sets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in packed_sets.to_pylist()]


def _assign_hubs(
    shingles: DataFrame, bands: SketchBands, stage: Materializer
) -> DataFrame:
    """Assign ``hubs`` to each document that may have a match. Similar documents share a hub."""

    def compute_cells(docs: pa.RecordBatch) -> ColumnBatch:
        sketches = [
            (doc_id.as_py(), tokens, band)
            for doc_id, tokens, doc_bands in zip(
                docs["doc_id"], _unpack_shingle_sets(docs["shingles"]), docs["bands"]
            )
            for band in doc_bands.as_py()
        ]
        return {
            "doc_id": [doc_id for doc_id, _, _ in sketches],
            "band": [band for _, _, band in sketches],
            "allowance": [
                bands.allowances(len(tokens))[band] for _, tokens, band in sketches
            ],
            "cells": [
                bands.wide_sketch(tokens, band).view("i8")
                for _, tokens, band in sketches
            ],
        }

    schema = "doc_id long, band tinyint, allowance long, cells array<long>"
    cells = map_text_chunks(shingles, compute_cells, schema, "shingles").selectExpr(
        "doc_id", "band", "size(cells) - allowance AS needed", "explode(cells) AS cell"
    )
    cell_stats = cells.groupBy("cell").agg(
        F.count("*").alias("uses"), F.min("doc_id").alias("anchor")
    )

    # Prefix filter: a match shares at least `needed` cells, so skip the `needed - 1` most frequent.
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("uses"), "anchor"
    )
    doc_anchors = stage(
        cells.join(stage(cell_stats.filter("uses > 1")), "cell")
        .groupBy("doc_id", "band", "needed", "uses", "anchor")
        .agg(F.sum(F.count("*")).over(frequency_window).alias("reached"))
        .filter("reached >= needed")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    ).selectExpr("doc_id", "array_min(anchors) AS least", "explode(anchors) AS anchor")

    # Near-duplicates share many anchors. Merge these to avoid replicating a document to each one.
    anchor_hubs = stage(doc_anchors.groupBy("anchor").agg(F.min("least").alias("hub")))
    return (
        doc_anchors.join(anchor_hubs, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_set("hub").alias("hubs"))
    )


def _find_core_members(
    doc_hubs: DataFrame, shingles: DataFrame, bands: SketchBands
) -> DataFrame:
    """Return the documents within half the maximum Jaccard distance of their lowest-id ``hub``."""
    max_difference = SketchBands((1 + bands.threshold) / 2).most_difference

    def filter_core_members(docs: pa.RecordBatch) -> ColumnBatch:
        is_core = [
            len(np.setxor1d(doc_set, hub_set, assume_unique=True))
            <= max_difference(len(doc_set) + len(hub_set))
            for doc_set, hub_set in zip(
                _unpack_shingle_sets(docs["shingles"]),
                _unpack_shingle_sets(docs["hub_shingles"]),
            )
        ]
        return {
            name: docs[name].filter(is_core) for name in ("doc_id", "hub", "copies")
        }

    doc_hub_pairs = (
        doc_hubs.selectExpr("doc_id", "array_min(hubs) AS hub")
        .join(shingles.drop("bands"), "doc_id")
        .join(shingles.selectExpr("doc_id AS hub", "shingles AS hub_shingles"), "hub")
    )
    return map_text_chunks(
        doc_hub_pairs,
        filter_core_members,
        "doc_id long, hub long, copies long",
        "shingles",
    )


def _build_core_edges(core_members: DataFrame, stage: Materializer) -> DataFrame:
    """Build each core's edges and match counts without comparisons, since all its members match."""
    totals = stage(core_members.groupBy("hub").agg(F.sum("copies").alias("total")))
    with_totals = core_members.join(totals, "hub")
    return with_totals.selectExpr("doc_id", "hub AS root", "total - copies AS partners")


def _assign_tiles(
    doc_hubs: DataFrame,
    core_members: DataFrame,
    shingles: DataFrame,
    stage: Materializer,
) -> DataFrame:
    """Hash-partition each hub's documents into sides, and replicate each side to its tiles.

    Core sides are numbered after the non-core (``rim``) sides and are paired only with those.
    """

    def count_sides(condition: Column) -> Column:
        sides_for_memory = F.ceil(
            F.sum(F.when(condition, F.col("size"))) / SHINGLES_PER_TILE_SIDE
        )
        sides_for_balance = F.ceil(F.count_if(condition) / DOCUMENTS_PER_TILE_SIDE)
        return F.greatest(
            sides_for_memory, F.least(sides_for_balance, F.lit(MAX_SIDES_FOR_BALANCE))
        )

    hub_members = (
        doc_hubs.withColumn("hub", F.explode("hubs"))
        .join(core_members.selectExpr("doc_id", "hub AS home"), "doc_id", "left")
        .join(shingles, "doc_id")
    )
    is_core = F.expr("hub <=> home")
    doc_hash = F.xxhash64("doc_id")
    side_counts = hub_members.groupBy("hub").agg(
        count_sides(~is_core).alias("rim"),
        count_sides(is_core).alias("core"),
        F.count("*").alias("documents"),
    )
    side = F.when(is_core, F.col("rim") + F.pmod(doc_hash, "core")).otherwise(
        F.pmod(doc_hash, "rim")
    )
    max_paired_side = F.col("rim") - 1 + F.when(is_core, 0).otherwise(F.col("core"))
    return (
        hub_members.join(stage(side_counts.filter("documents > 1 AND rim > 0")), "hub")
        .withColumn("side", side)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), max_paired_side)))
        .selectExpr(
            "hub",
            "least(side, facing) AS low_side",
            "greatest(side, facing) AS high_side",
            *("side", "doc_id", "copies", "shingles"),
            "filter(hubs, other -> other < hub) AS earlier_hubs",
        )
    )


def _verify_tile(bands: SketchBands, tile: pa.Table) -> ColumnBatch:
    """Find the matching pairs between a tile's two sides, or within the side of a diagonal tile.

    Returns each matched document with the ``root`` of its connected component in the tile and its
    match count (``partners``), including exact duplicates of its matches. A pair that shares
    several hubs is counted only at the one with the lowest id.
    """
    tile = tile.sort_by("side")
    sets = _unpack_shingle_sets(tile["shingles"])
    sizes = np.array([len(tokens) for tokens in sets])
    doc_ids, copies, sides = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "side")
    )
    earlier_hubs = [frozenset(hubs) for hubs in tile["earlier_hubs"].to_pylist()]
    low_end = np.searchsorted(sides, tile["low_side"][0].as_py(), "right")
    high_start = np.searchsorted(sides, tile["high_side"][0].as_py())

    sketches = bit_sketches(sets)
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), np.cumsum(sizes[:-1]))
    in_probe = np.zeros(len(encoded.dictionary), bool)
    roots = doc_ids.copy()
    match_counts = np.zeros(len(sets), np.int64)

    for probe in range(low_end):
        start = max(probe + 1, high_start)
        max_diffs = bands.most_difference(sizes + sizes[probe])
        is_candidate = (
            hamming_distances(sketches[probe], sketches[start:]) <= max_diffs[start:]
        )
        is_candidate &= abs(sizes[start:] - sizes[probe]) <= max_diffs[start:]
        candidates = [
            i
            for i in np.flatnonzero(is_candidate) + start
            if earlier_hubs[probe].isdisjoint(earlier_hubs[i])
        ]
        if not candidates:
            continue
        in_probe[shingle_ids[probe]] = True
        hits = in_probe[
            np.concatenate([shingle_ids[candidate] for candidate in candidates])
        ]
        in_probe[shingle_ids[probe]] = False
        overlaps = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = np.compress(
            sizes[probe] + sizes[candidates] - 2 * overlaps <= max_diffs[candidates],
            candidates,
        )
        match_counts[probe] += copies[matches].sum()
        match_counts[matches] += copies[probe]
        roots_to_merge = np.append(roots[matches], roots[probe])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    has_match = match_counts > 0
    return {
        "doc_id": doc_ids[has_match],
        "root": roots[has_match],
        "partners": match_counts[has_match],
    }
