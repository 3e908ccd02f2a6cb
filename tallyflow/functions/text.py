"""Helpers for cleaning, tokenising and searching free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches from "http" or "www" up to the next whitespace character.
URL_PATTERN = r"(?:http|www)\P{IsWhite_Space}+"

# Matches a run of letters, numbers, underscores and apostrophes, excluding leading apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
DIGITS_ONLY_PATTERN = r"\A\p{Nd}+\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_links(text: Column) -> Column:
    """Remove all URLs from the text."""
    return F.regexp_replace(text, URL_PATTERN, "")


def count_links(text: Column) -> Column:
    """Count the URLs in the text."""
    return F.regexp_count(text, F.lit(URL_PATTERN))


def nullify_missing_markers(text: Column, markers: Sequence[str]) -> Column:
    """Replace text that exactly matches a missing-value marker with null."""
    return F.when(~text.isin(*markers), text)


def extract_raw_tokens(text: Column) -> Column:
    """Extract tokens in order, excluding URLs and without normalising them."""
    return F.regexp_extract_all(remove_links(text), F.lit(TOKEN_PATTERN), 0)


def without_possessive(token: Column) -> Column:
    """Strip a trailing possessive ``'s`` or ``'S`` from the token."""
    is_possessive = token.endswith("'s") | token.endswith("'S")
    return F.when(is_possessive, F.left(token, F.length(token) - 2)).otherwise(token)


def tokens(text: Column) -> Column:
    """Return lowercase tokens in order, dropping URLs, digit-only tokens and possessive ``'s``."""
    lowercased = F.transform(extract_raw_tokens(text), lambda token: F.lower(token))
    normalised = F.transform(lowercased, without_possessive)
    return F.filter(normalised, lambda token: ~token.rlike(DIGITS_ONLY_PATTERN))


def singular(word: Column) -> Column:
    """Strip a trailing "s" unless the word ends in "ss"."""
    is_plural = word.endswith("s") & ~word.endswith("ss")
    return F.when(is_plural, F.left(word, F.length(word) - 1)).otherwise(word)
