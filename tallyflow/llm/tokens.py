"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each word."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyflow.llm.batches import binary_array, flatten_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
# Per-worker cache limit (over a million words); the cache persists across jobs. Words first seen
# after it fills up tend to be rarer, and are re-encoded in each chunk of text.
MOST_REMEMBERED_BYTES = 48 * 1024 * 1024
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 200
WORDS_PER_CHUNK = 65_536

# Encodes differently word by word than as a whole, unless the tokenizer splits at our boundaries.
PROBE_TEXT = "It's 3.5,  isn't it?\nÉté e\u0301 ΣΑΣ.\n\n  x\t y\u00a0  \u3000z...\r\nend, <a b>. "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, sent to the executors, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> Vocabulary:
        """Load a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """Caching encoder that works word by word if that matches whole-text encoding on a probe."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        self._by_word = True
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(words.dictionary.cast(pa.binary()))
        ids, word_offsets = flatten_bytes(encoded.take(words.indices))
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        return ids.view(ID_TYPE), offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing cache misses. Words must be distinct."""
        cache = self._remembered
        # Arrow rehashes the second array on every call, so it must be the smaller one.
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(new_words)

        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), MAX_CACHED_WORD_LENGTH
        )
        if is_cacheable.true_count and cache.nbytes < MOST_REMEMBERED_BYTES:
            new_entries = pa.table({"word": new_words, "ids": new_ids}).filter(
                is_cacheable
            )
            self._remembered = _append_rows(cache, new_entries.cast(cache.schema))

        cached_ids = cache["ids"].filter(word_indices.is_valid()).cast(new_ids.type)
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [np.empty(0, ID_TYPE)]
        token_counts = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = texts[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            np.add.at(token_counts, start + np.array(encoding.word_ids, np.int64), 1)
        return binary_array(np.concatenate(ids), lengths_to_offsets(token_counts))


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _append_rows(table: pa.Table, rows: pa.Table) -> pa.Table:
    """Append rows, copying only the last partial chunk to avoid doubling the table's memory use."""
    tail_start = len(table) - len(table) % WORDS_PER_CHUNK
    tail = pa.concat_tables([table[tail_start:], rows]).combine_chunks()
    return pa.concat_tables([table[:tail_start], tail])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets at which common pre-tokenizers always split.

    A boundary precedes a space or newline that starts a run of whitespace, and a period or comma
    that follows an ASCII letter. Ambiguous positions are not marked.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    two_back = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    # Lead bytes 0xC3 to 0xDF encode U+00C0 to U+07FF, a range that contains no whitespace.
    after_non_space = (previous > 0x20) & (previous < 0x7F) | (two_back >= 0xC3) & (
        two_back <= 0xDF
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary[2:-1] = is_space & after_non_space | is_punctuation & after_letter
    return is_boundary
