"""Test that packing preserves all tokens, respects capacity and beats best-fit decreasing."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyflow.llm.grouping_ga import Island
from tallyflow.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from tallyflow.llm.tokens import Vocabulary
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    validate_and_count_sequences,
    make_documents_df,
    reference_token_ids,
    generate_text,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def make_adversarial_lengths(num_bins: int) -> np.ndarray:
    """Return lengths that exactly fill `num_bins` bins of size 1,000 but pack poorly greedily."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, num_bins)
    small = rng.integers(250, (1_000 - large) // 2)
    return np.concatenate([large, small, 1_000 - large - small])


def test_crossover_inherits_well_filled_bin_and_offspring_stay_valid():
    island = Island(make_adversarial_lengths(30), 1_000, np.random.default_rng(1))
    for _ in range(20):
        receiver, donor = island.founder(0.0), island.founder(0.5)
        child = island.crossover(receiver, donor)
        loads = island.loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        donor_bins = {tuple(np.flatnonzero(donor == n)) for n in well_filled}
        assert donor_bins & {tuple(np.flatnonzero(child == n)) for n in set(child)}
        for packing in (child, island.mutate(child)):
            assert (
                0 < island.loads(packing).min() <= island.loads(packing).max() <= 1_000
            )


def test_genetic_algorithm_beats_best_fit_decreasing(spark):
    lengths = make_adversarial_lengths(60)
    greedy_bin_count = (
        Island(lengths, 1_000, np.random.default_rng(0)).founder(0.0).max() + 1
    )
    pieces_df = make_df(spark, {"length": "bigint"}, zip(lengths.tolist()))
    assert (
        60
        <= validate_and_count_sequences(
            pack(pieces_df, 1_000, EvolutionConfig(children=150)), 1_000
        )
        <= 63
        < greedy_bin_count
    )


def test_splits_only_oversized_documents_and_preserves_all_tokens(spark):
    texts = [*EDGE_CASE_TEXTS, "the " * 63, "the " * 64, generate_text(0, 20_000)]
    texts += [generate_text(n, n) for n in range(99)]
    rows = [*enumerate(texts), (None, "no id"), (3, EDGE_CASE_TEXTS[3])]
    expected = [
        (doc_id, start // 64, start, np.array(ids[start : start + 64], "<u2").tobytes())
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(TOKENIZER_FILE, [text for _, text in rows], 1)
        )
        for start in range(0, len(ids), 64)
    ]
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows, "length"),
        Vocabulary.load(TOKENIZER_FILE, 1),
        64,
        id_bytes=2,
    )
    packed_df = pack(pieces_df, 64, EvolutionConfig(pool_pieces=50))
    assert_rows_equal(packed_df.select("doc_id", "piece", "start", "ids"), expected)

    num_tokens = sum(len(ids) // 2 for *_, ids in expected)
    assert validate_and_count_sequences(packed_df, 64) <= num_tokens / 64 + 8
    unpacked = Counter()
    for _, doc_ids, lengths, ids in collect_rows(assemble_sequences(packed_df)):
        for doc_id, length, end in zip(doc_ids, lengths, accumulate(lengths)):
            unpacked[doc_id, ids[2 * (end - length) : 2 * end]] += 1
    assert unpacked == Counter((doc_id, ids) for doc_id, *_, ids in expected)


def test_leaves_invalid_lengths_unassigned_and_preserves_extra_columns(spark):
    pieces_df = make_df(
        spark, {"length": "bigint"}, zip([5, 5, 5, 5, 10, None, 0, -1, 11, 2**40])
    )
    extra_columns = dict.fromkeys(
        ("piece_key", "key", "pool", "offset"), F.lit("extra")
    )
    packed_df = pack(pieces_df.withColumns(extra_columns), 10)
    assert validate_and_count_sequences(packed_df.dropna(), 10) == 3
    unassigned_df = packed_df.filter(
        "sequence_id IS NULL AND offset IS NULL AND piece_key = 'extra'"
    )
    assert_rows_equal(unassigned_df.select("length"), zip([None, 0, -1, 11, 2**40]))


def test_empty_input_produces_no_sequences(spark):
    assert pack(
        split_into_pieces(
            make_documents_df(spark, []), Vocabulary.load(TOKENIZER_FILE, 1), 64
        ),
        64,
    ).isEmpty()


def test_raises_when_token_id_overflows_byte_width(spark):
    with pytest.raises(PythonException, match="does not fit"):
        split_into_pieces(
            make_documents_df(spark, [(1, "zebra")]),
            Vocabulary.load(TOKENIZER_FILE, 1),
            64,
            1,
        ).collect()
