"""Dense features for the toxicity model, computed from the text alone."""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.words import split_words

FEATURES = (
    "log_words",
    "word_density",
    "word_peak",
    "word_evidence",
    "word_variety",
    "stem_density",
    "stem_peak",
    "stem_evidence",
    "stem_variety",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi vous votre
    tú usted ustedes vosotros
    """.split()
# Maps characters used to evade word filters to the letters they replace.
LEETSPEAK_MAP = dict("0o 1i 3e 4a 5s 7t @a $s !i".split())
PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
OBFUSCATION_PATTERN = r"\pL[0-9@$!*#]+\pL"
ELONGATION_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
STEM_LENGTH = 4


class NormalizedWords(NamedTuple):
    """Lexicon terms for distinct words: the normalized form and the hyphen-suffixed stem."""

    plain: pa.Array
    stems: pa.Array
    is_obfuscated: pa.Array


def normalize_words(words: pa.Array) -> NormalizedWords:
    """Lowercase the words, strip surrounding punctuation and reverse leetspeak substitutions."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(
        normalized, f"{OBFUSCATION_PATTERN}|{ELONGATION_PATTERN}"
    )
    deobfuscated = normalized.filter(is_obfuscated)
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    normalized = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)
    stems = pc.utf8_replace_slice(normalized, STEM_LENGTH, 2**31 - 1, "-")
    return NormalizedWords(normalized, stems, is_obfuscated)


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, with one row of ``weights`` in [0, 1] per lexicon variant."""

    terms: pa.Array
    weights: np.ndarray

    def features(self, texts: pa.Array, editions: np.ndarray) -> np.ndarray:
        """Compute a row of ``FEATURES`` per full text, using its lexicon variant in ``editions``."""
        vocabulary, codes, rows = split_words(texts)
        normalized, stems, is_obfuscated = normalize_words(vocabulary)
        word_counts = np.bincount(rows, minlength=len(texts))
        divisor = np.maximum(word_counts, 1)

        def sum_per_text(
            values: np.ndarray, positions: np.ndarray | slice
        ) -> np.ndarray:
            return np.bincount(rows[positions], values, len(texts))

        def max_per_text(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(texts))
            np.maximum.at(maxima, rows[positions], values)
            return maxima

        def expand_to_words(values: pa.Array) -> np.ndarray:
            return values.to_numpy(zero_copy_only=False)[codes]

        def mean_per_text(values: pa.Array) -> np.ndarray:
            return sum_per_text(expand_to_words(values), slice(None)) / divisor

        is_second_person = pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS))
        feature_values = {
            "log_words": np.log1p(word_counts),
            "second_person_rate": mean_per_text(is_second_person),
            "capitals_rate": mean_per_text(
                pc.match_substring_regex(vocabulary, r"\p{Lu}\p{Lu}")
            ),
            "punctuation_rate": mean_per_text(
                pc.match_substring_regex(vocabulary, r"\pP")
            ),
            "exclamation_rate": mean_per_text(pc.count_substring(vocabulary, "!")),
            "obfuscation_rate": mean_per_text(is_obfuscated),
        }
        for kind, terms in (("stem", stems), ("word", normalized)):
            term_indices = expand_to_words(pc.index_in(terms, self.terms).fill_null(-1))
            hits = np.flatnonzero(term_indices >= 0)
            weights = self.weights[editions[rows[hits]], term_indices[hits]]
            _, first_indices = np.unique(
                rows[hits] * len(vocabulary) + codes[hits], return_index=True
            )
            feature_values[f"{kind}_density"] = sum_per_text(weights, hits) / divisor
            feature_values[f"{kind}_peak"] = max_per_text(weights, hits)
            feature_values[f"{kind}_evidence"] = sum_per_text(weights**2, hits)
            feature_values[f"{kind}_variety"] = sum_per_text(
                weights[first_indices] ** 2, hits[first_indices]
            )

        pronouns = np.flatnonzero(expand_to_words(is_second_person))
        feature_values["second_person_proximity"] = max_per_text(
            weights * _inverse_distance_to_nearest(hits, pronouns, rows), hits
        )
        return np.column_stack([feature_values[name] for name in FEATURES])


def _inverse_distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance, in words, to the nearest target in the same text."""
    if not len(targets):
        return np.zeros(len(positions))
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    in_same_text = rows[neighbours] == rows[positions]
    return (in_same_text / np.maximum(abs(neighbours - positions), 1)).max(axis=0)
