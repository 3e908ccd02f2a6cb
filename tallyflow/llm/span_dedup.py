"""Deduplicate passages across a corpus using sliding spans of sentences.

A span starts at every sentence. Spans are hashed and grouped across the corpus, and a sentence is
removed if it belongs to a span that occurred earlier in the same or another document. Text without
punctuation, such as a transcript, is also split into content-defined clauses using winnowing
(Schleimer, Wilkerson and Aiken, SIGMOD 2003).
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.names import deduplicate_names
from tallyflow.llm.batches import (
    ColumnBatch,
    configure_worker_imports,
    map_text_chunks,
    lengths_to_offsets,
    sanitize_text,
)
from tallyflow.plans.staging import ScratchTables, materialize

# A sentence ends at a newline, or at terminal punctuation followed by whitespace. Chinese and
# Japanese punctuation needs no whitespace. Trailing whitespace belongs to the preceding sentence.
SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*\s)\s*""")
WORD = re.compile(r"\S+")

Span = tuple[int, int, bytes]


@dataclass(frozen=True)
class SpanRule:
    """Span length settings. A span covers ``sentences`` sentences, with two exceptions.

    It is extended until it has ``least_words`` words, because a few short sentences can repeat by
    chance. It ends early at ``ample_words`` words, so passages of a few long sentences also match.

    When sentences are long, a duplicate of more than ``run_on_words`` words may still contain no
    such span. Within a sentence of that length, spans therefore also slide over clauses of at most
    ``clause_words`` words. When a sentence and the following span together reach that length, half
    that many words on each side of the sentence boundary form a flanking span. With the defaults,
    two texts that share 51 consecutive words, with the same line breaks, always share a span.
    """

    sentences: int = 3
    least_words: int = 20
    ample_words: int = 30
    run_on_words: int = 50
    clause_words: int = 8

    def __post_init__(self) -> None:
        if min(self.sentences, self.ample_words) < 1:
            raise ValueError("A span has at least one sentence and one word")
        if not 1 <= self.clause_words <= self.run_on_words:
            raise ValueError(
                "A clause has at least one word, and no more than run_on_words"
            )

    def spans(self, text: str) -> list[Span]:
        """Return each span's start, end and 128-bit whitespace-normalized hash, sorted by start."""
        boundaries = sorted(
            {0, *(match.end() for match in SENTENCE_END.finditer(text)), len(text)}
        )
        sentences = _words_between(text, boundaries)
        stops = self._stops(sentences)
        spans = [
            *_iter_sliding_spans(boundaries, sentences, stops),
            *self._flanks(text, boundaries, sentences, stops),
        ]
        for (start, end), sentence in zip(pairwise(boundaries), sentences):
            if len(sentence) > self.run_on_words:
                clause_boundaries = self._clause_edges(text, start, end)
                clauses = _words_between(text, clause_boundaries)
                spans += _iter_sliding_spans(
                    clause_boundaries, clauses, self._stops(clauses)
                )
        return sorted(spans)

    def _stops(self, sentences: list[list[str]]) -> list[int]:
        """Return the exclusive end index of each sentence's span, out of range if text runs out."""
        word_offsets = lengths_to_offsets(
            [_effective_word_count(sentence) for sentence in sentences]
        )
        min_stops = np.searchsorted(word_offsets, word_offsets[:-1] + self.least_words)
        max_stops = np.searchsorted(word_offsets, word_offsets[:-1] + self.ample_words)
        default_stops = np.arange(len(sentences)) + self.sentences
        return np.minimum(np.maximum(default_stops, min_stops), max_stops).tolist()

    def _flanks(
        self,
        text: str,
        boundaries: list[int],
        sentences: list[list[str]],
        stops: list[int],
    ) -> Iterator[Span]:
        width = max(self.run_on_words // 2, self.least_words, 1)
        word_offsets = list(accumulate(map(len, sentences), initial=0))

        def get_char_offset(word_idx: int) -> int:
            sentence_idx = bisect_right(word_offsets, word_idx) - 1
            if word_idx == word_offsets[sentence_idx]:
                return boundaries[sentence_idx]
            start, end = boundaries[sentence_idx : sentence_idx + 2]
            return end - len(
                text[start:end].split(maxsplit=word_idx - word_offsets[sentence_idx])[
                    -1
                ]
            )

        for sentence_start, sentence_end, stop in zip(
            word_offsets, word_offsets[1:], stops[1:]
        ):
            next_span_end = word_offsets[min(stop, len(sentences))]
            if next_span_end - sentence_start <= self.run_on_words:
                continue
            for first_word in (sentence_end - width, sentence_end):
                if sentence_start <= first_word <= next_span_end - width:
                    start, end = get_char_offset(first_word), get_char_offset(
                        first_word + width
                    )
                    yield start, end, _digest(text[start:end].split())

    def _clause_edges(self, text: str, start: int, end: int) -> list[int]:
        """Split before the minimum-hash word of each window, so boundaries are context-independent."""
        words = list(WORD.finditer(text, start, end))
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(word[0].encode()) for word in words], np.uint64
        )
        windows = sliding_window_view(hashes, self.clause_words)
        split_indices = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
        return sorted({start, *(words[i].start() for i in split_indices), end})


def _iter_sliding_spans(
    boundaries: list[int], sentences: list[list[str]], stops: list[int]
) -> Iterator[Span]:
    normalized = [" ".join(sentence) for sentence in sentences]
    for first, stop in enumerate(stops):
        if stop <= len(sentences) and sentences[first]:
            yield boundaries[first], boundaries[stop], _digest(normalized[first:stop])


def _digest(parts: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(parts).encode())


def _words_between(text: str, boundaries: list[int]) -> list[list[str]]:
    return [text[start:end].split() for start, end in pairwise(boundaries)]


def _effective_word_count(words: list[str]) -> int:
    """Count words, treating two characters as one word in scripts written without spaces."""
    if words and words[-1][-1] in "。！？":
        return sum(map(len, words)) // 2
    return len(words)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences of duplicate spans from each row's ``text``.

    Adds ``removed``, the ``start`` and ``end`` code point offsets of each range removed from the
    original text, and ``removed_chars``. The first occurrence of a span is kept, ordered by
    ``doc_id`` and then by position. A fully duplicated document becomes empty, unless it is shorter
    than a span.

    Null and empty texts are unchanged, and long texts are processed whole. Rows with a null id are
    treated as one document that sorts last. Rows with the same id are never deduplicated against
    each other, and identical rows get identical results. Empty input returns an empty result.
    Other columns are preserved unless their names collide with the added columns.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    text_hash = F.xxhash64(sanitize_text())
    texts = docs.select(
        rank.alias("rank"), text_hash.alias("identity"), sanitize_text().alias("text")
    )
    schema = "rank long, identity long, high long, low long, start int, end int, is_echo boolean"
    *_, result_col = deduplicate_names([*docs.columns, "found"])
    with ScratchTables(docs.sparkSession) as scratch:
        # Materialize the spans: they are read twice, and hashing costs far more than storing them.
        spans = scratch.add(
            map_text_chunks(texts, partial(_extract_spans, rule), schema)
        )
        duplicate_hashes = (
            spans.groupBy("high", "low")
            .agg(F.min("rank").alias("first_rank"), F.count("*").alias("uses"))
            .filter("uses > 1")
        )
        # Materialize the duplicate hashes: AQE splits the skewed partition of a very common span
        # only when the other side of the join is a plain table.
        removals = materialize(
            spans.join(scratch.add(duplicate_hashes), ["high", "low"])
            .filter("is_echo OR rank > first_rank")
            .groupBy("rank", "identity")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        ).select(F.struct("*").alias(result_col))

    configure_worker_imports(docs.sparkSession)
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts,
        "text string, removed array<struct<start: int, end: int>>",
    )
    result = F.col(result_col)
    return (
        docs.join(
            removals, (rank == result.rank) & (text_hash == result.identity), "left"
        )
        .withColumn(
            result_col,
            remove_spans_udf(F.when(result.isNotNull(), sanitize_text()), result.spans),
        )
        .withColumns(
            {
                "text": F.coalesce(result.text, "text"),
                "removed": result.removed,
                "removed_chars": F.aggregate(
                    result.removed,
                    F.lit(0).cast("long"),
                    lambda acc, span: acc + span.end - span.start,
                ),
            }
        )
        .drop(result_col)
    )


def _extract_spans(rule: SpanRule, docs: pa.RecordBatch) -> ColumnBatch:
    """Extract all spans from a batch of documents."""
    digests, span_fields = [], []
    for row_idx, text in enumerate(docs["text"].to_pylist()):
        for is_internal_repeat, spans in enumerate(
            _split_internal_repeats(rule.spans(text))
        ):
            for start, end, digest in spans:
                digests.append(digest)
                span_fields += (row_idx, start, end, is_internal_repeat)
    hash_high, hash_low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    row_indices, starts, ends, is_internal_repeat = (
        np.array(span_fields, np.int32).reshape(-1, 4).T
    )
    return {
        "rank": docs["rank"].take(row_indices),
        "identity": docs["identity"].take(row_indices),
        "high": hash_high,
        "low": hash_low,
        "start": starts,
        "end": ends,
        "is_echo": is_internal_repeat > 0,
    }


def _split_internal_repeats(spans: list[Span]) -> tuple[Iterable[Span], list[Span]]:
    """Split a document's spans into first occurrences and repeats within that document.

    Internal repeats are removed regardless of other documents, so overlapping or adjacent ones are
    merged into one span with the hash of the first. A document that keeps repeating the same
    passage therefore adds only two rows to the shuffle.
    """
    first_occurrences: dict[bytes, Span] = {}
    repeats: list[Span] = []
    for span in spans:
        start, end, digest = span
        if first_occurrences.setdefault(digest, span)[0] == start:
            continue
        if repeats and start <= repeats[-1][1]:
            start, previous_end, digest = repeats.pop()
            end = max(end, previous_end)
        repeats.append((start, end, digest))
    return first_occurrences.values(), repeats


def _merge_overlapping_spans(spans: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, doc_spans in zip(texts, spans):
        text, ranges = text.as_py(), _merge_overlapping_spans(doc_spans.as_py() or ())
        retained_parts = (
            text[end:start]
            for (_, end), (start, _) in pairwise([(0, 0), *ranges, (None, None)])
        )
        results.append(("".join(retained_parts) if ranges else None, ranges))
    range_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(range_type)})
    )
