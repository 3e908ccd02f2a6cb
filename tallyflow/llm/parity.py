"""Parity sketches for sets of hashed tokens.

A sketch is an array of cells, and each token is XORed into the cell selected by its hash. Tokens
shared by two sets cancel out, so the Hamming distance between two sketches (the number of cells in
which they differ) is at most the size of the sets' symmetric difference. If the sketches have more
cells than the maximum size of that difference, they must match in at least one cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np

from tallyflow.llm.words import mix_hash64

# Adding cells beyond the minimum required by the pigeonhole principle lets a join skip the most
# frequent keys, which come from empty cells and cells that contain only boilerplate.
EXTRA_CELL_RATIO = Fraction(2, 5)
EXTRA_CELLS = 16


@dataclass(frozen=True)
class SketchBands:
    """Sketch size bands for a Jaccard threshold. Band ``b`` covers sets of up to ``2**b`` tokens.

    Two sets are compared in the band of the larger one, so each set is sketched for its own band
    and for the bands of any larger sets it could match.
    """

    threshold: Fraction

    def most_difference(self, total_size):
        """Return the maximum symmetric difference of two similar sets with this combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def allowances(self, size: int) -> dict[int, int]:
        """Map each band of a set to the maximum Hamming distance of a match in that band."""
        if not size:
            return {}
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        bands = range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1)
        return {
            band: self.most_difference(size + min(max_match_size, 2**band))
            for band in bands
        }

    def wide_sketch(self, tokens: np.ndarray, band: int) -> np.ndarray:
        """Build a sketch of sorted tokens with 64-bit cells, whose values are used as join keys.

        Each cell has a distinct seed, so equal keys imply the same cell of the same band.
        """
        lower_bounds, seeds = _build_cell_layout(
            band, self.most_difference(2 ** (band + 1))
        )
        prefix_xor = np.zeros(len(tokens) + 1, np.uint64)
        np.bitwise_xor.accumulate(tokens, out=prefix_xor[1:])
        cell_prefixes = prefix_xor[np.searchsorted(tokens, lower_bounds)]
        return (
            seeds ^ cell_prefixes ^ np.concatenate([cell_prefixes[1:], prefix_xor[-1:]])
        )


@lru_cache(maxsize=64)
def _build_cell_layout(band: int, max_difference: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's lower hash bound and its seed (the value of the empty cell)."""
    num_cells = int(max_difference * (1 + EXTRA_CELL_RATIO)) + 1 + EXTRA_CELLS
    indices = np.arange(num_cells, dtype=np.uint64)
    return indices * np.uint64(2**64 // num_cells), mix_hash64(
        indices + np.uint64((band + 1) << 48)
    )


def bit_sketches(token_sets: list[np.ndarray]) -> np.ndarray:
    """Build a sketch of one-bit cells for each set, packed into 64-bit words.

    All sketches have the same width, about 8 cells per token of the average set.
    """
    sizes = [len(tokens) for tokens in token_sets]
    num_words = sum(sizes) // (8 * len(token_sets)) + 1
    bits = np.concatenate(token_sets) % np.uint64(64 * num_words)
    word_indices = np.repeat(np.arange(len(token_sets)) * num_words, sizes) + (
        bits >> np.uint64(6)
    ).astype(int)
    sketches = np.zeros(len(token_sets) * num_words, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (bits & np.uint64(63)))
    return sketches.reshape(len(token_sets), num_words)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each bit sketch in ``others``."""
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)
