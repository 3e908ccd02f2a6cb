"""Test that token IDs match the reference tokenizer and round-trip through token files."""

import json
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import patched_blocks, token_files
from tallyflow.llm.patched_blocks import decode_ids, encode_blocks
from tallyflow.llm.tokens import Tokenizer, Vocabulary
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)

CHARACTERS = "aZé9'.,!=Σİ漢🙂 \n\t\r\x1c\x85\xa0\u0301\u0338\u2003"
FRAGMENTS = [*CHARACTERS, "'s", "  ", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=40)


def encode_to_id_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    vocabulary = Vocabulary.load(file, end_id=7)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=20))
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    def assert_encodings_match(texts):
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_to_id_lists(vocabulary, texts) == [
            [*ids, 7] for ids in expected_ids
        ]

    assert_encodings_match()


def test_falls_back_to_full_text_encoding_when_tokenizer_does_not_split_on_words():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json", end_id=0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(definition), end_id=0)
    text = generate_text(1, 120)
    expected_ids = Tokenizer.from_str(vocabulary.definition).encode(text).ids
    assert encode_to_id_lists(vocabulary, [text, ""]) == [[*expected_ids, 0], [0]]


@given(st.integers(1, 700), st.integers(0, 32), st.floats(0, 0.3), st.data())
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_block_encoding_round_trips_any_range(count, bits, outlier_rate, data):
    rng = np.random.default_rng(count)
    ids = rng.integers(2**bits, size=count) + rng.integers(
        2**32 - 2**bits + 1
    ) * (count % 2)
    ids = np.where(
        rng.random(count) < outlier_rate, rng.integers(2**32, size=count), ids
    )
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    blocks = encode_blocks(ids)
    assert decode_ids(*blocks, 0, count).tolist() == ids.tolist()
    assert decode_ids(*blocks, start, stop).tolist() == ids[start:stop].tolist()


def test_patches_outliers_without_increasing_block_bit_width():
    ids = 40_000 + np.arange(256) % 8
    ids[[3, 77]] = 50_000
    data, block_starts = encode_blocks(ids)
    assert np.frombuffer(data, patched_blocks.HEADER_DTYPE, 1).tolist() == [
        (40_000, 3, 2, 2)
    ]
    assert block_starts.tolist() == [0, 7 + 3 * 16 + 2 * (1 + 2)]
    assert len(data) == block_starts[1] + 7 + 3 * 16


def test_reads_documents_and_token_ranges_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        *(generate_text(n, 700) for n in range(150)),
    ]
    rows = [(None, "no id"), (-5, "a"), (-5, "b"), (-5, "b"), *enumerate(texts)]
    output_dir = str(tmp_path / "tokens")
    docs_df = make_documents_df(spark, rows[::-1], "shard", "start")
    token_files.write_token_files(
        docs_df, output_dir, Vocabulary.load("byte_bpe_50k.json", 0), shards=3
    )

    expected_ids = reference_token_ids(
        "byte_bpe_50k.json", [text for _, text in rows], end_id=0
    )
    stored_rows = collect_rows(
        token_files.read_token_files(spark, output_dir).orderBy("start")
    )
    assert stored_rows == [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, expected_ids), initial=0), expected_ids
        )
    ]
    stream = np.fromiter(chain(*expected_ids), "<u4")
    for start, stop in [
        (5, 6),
        (1_000, len(stream) - 1_000),
        (9, 9),
        (len(stream), 10**9),
    ]:
        parts = sorted(
            collect_rows(token_files.read_token_range(spark, output_dir, start, stop))
        )
        assert b"".join(part for _, part in parts) == stream[start:stop].tobytes()


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 0)
    token_files.write_token_files(make_documents_df(spark, []), output_dir, vocabulary)
    assert token_files.read_token_files(spark, output_dir).isEmpty()
