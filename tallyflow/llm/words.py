"""Word splitting and shingling. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.llm.batches import lengths_to_offsets

WORD = r"[^\x20\x09-\x0D]+"
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: each word's index in ``vocabulary`` and its source row."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into dictionary-encoded words so each distinct word is processed only once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy()
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 hash mix in which every input bit affects all output bits."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad after each text so that shingles do not cross text boundaries.
    counts = np.bincount(words.rows, minlength=len(texts))
    starts = lengths_to_offsets(counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[np.arange(len(words.codes)) + width * words.rows] = word_hashes[
        words.codes
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles = (
            shingles * ODD_MULTIPLIER + padded_hashes[offset : offset + len(shingles)]
        )
    shingles = mix_hash64(shingles)

    sets = []
    for start, count in zip(starts.tolist(), counts.tolist()):
        ordered = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets
