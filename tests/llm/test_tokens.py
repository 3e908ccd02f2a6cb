"""Test that the per-worker encoder cache never affects the resulting token IDs."""

from itertools import pairwise

import pyarrow as pa
import pytest

from tallyflow.llm import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, generate_text


@pytest.mark.parametrize("most_bytes", [0, 4_000, 10**9])
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_independent_of_cache_size(monkeypatch, file, most_bytes):
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_BYTES", most_bytes)
    monkeypatch.setattr(tokens, "WORDS_PER_CHUNK", 64)
    tokens._get_encoder.cache_clear()
    vocabulary = tokens.Vocabulary.load(file, end_id=0)

    first_batch = [generate_text("first", 300), "long" * 50]
    for texts in (
        first_batch,
        [""],
        EDGE_CASE_TEXTS[1:],
        *([generate_text(n, 200)] for n in range(5)),
        first_batch,
    ):
        ids, offsets = vocabulary.encode(pa.array(texts))
        encoded = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert encoded == reference_token_ids(file, texts, end_id=0)
